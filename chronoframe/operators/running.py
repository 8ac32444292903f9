"""Keyed running aggregates: one output per input row, in a per-key order.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task, and event feeds routinely have a key holding a large share of all
rows.  These operators use a two-level prefix instead:

1. rows are cut into ``(key, bucket)`` groups, where ``bucket`` is a coarse,
   order-preserving function of the order (for example the arrival minute);
2. a small summary holds one partial aggregate per group, and an exclusive
   running aggregate over the summary gives each group its *carry* from all
   earlier buckets of the key;
3. a running window inside each ``(key, bucket)`` group finishes the job, and
   the carry is combined in.

Only associative aggregates are supported (sum, count, min, max, and
min/max of structs, which covers first/last/arg-max rows).  The summary and
the facts are both partitioned by ``(key, bucket)``, so the carry join and
the in-bucket window share one shuffle of the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoframe.session import bounded_broadcast

_PARTIAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def arrival_bucket(ts: Column, seconds: int = 60) -> Column:
    """Order-preserving bucket of a timestamp: whole periods of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def number_bucket(value: Column, width: int) -> Column:
    """Order-preserving bucket of an integer: ``floor(value / width)``."""
    return F.floor(value / F.lit(width))


def keyed_running(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    bucket: Column | str,
    aggs: dict[str, tuple[str, Column]],
    exclusive: bool = False,
    peers: bool = False,
) -> DataFrame:
    """Add running aggregates per ``key`` in ``order``.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind one of
    ``sum``, ``count``, ``max``, ``min``.  ``bucket`` must not decrease along
    ``order`` within a key.  With ``exclusive`` the current row is left out
    (aggregates over strictly earlier rows; null, or 0 for counts, when none).
    With ``peers`` rows that are equal in ``order`` share one result, which
    then doesn't depend on how they happen to be sorted.

    ``bucket`` can also name a column made by :func:`with_time_buckets`.  Then
    only keys with several buckets are summarized, and the result stays
    partitioned by ``key`` and that column, so later scans and groupings by
    them don't shuffle the rows again.
    """
    key = list(key)
    named = isinstance(bucket, str)
    slot = bucket if named else "_bkt"
    staged = df if named else df.withColumn(slot, bucket)

    several = staged.where(F.col(slot) > 0) if named else staged
    summary = several.groupBy(*key, slot).agg(
        *[_PARTIAL[kind](expr).alias(f"_p_{name}") for name, (kind, expr) in aggs.items()]
    )
    earlier = Window.partitionBy(*key).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *key,
        slot,
        *[_MERGE[kind](f"_p_{name}").over(earlier).alias(f"_c_{name}") for name, (kind, _) in aggs.items()],
    )

    upper = -1 if exclusive else Window.currentRow
    within = Window.partitionBy(*key, slot).orderBy(*order)
    within = (within.rangeBetween if peers else within.rowsBetween)(Window.unboundedPreceding, upper)
    values = {}
    for name, (kind, expr) in aggs.items():
        inner = _PARTIAL[kind](expr).over(within)
        c = F.col(f"_c_{name}")
        if kind in ("sum", "count"):
            combined = F.coalesce(c, F.lit(0)) + F.coalesce(inner, F.lit(0))
            if kind == "sum":
                combined = F.when(c.isNull() & inner.isNull(), F.lit(None)).otherwise(combined)
        elif kind == "max":
            combined = F.greatest(c, inner)
        else:
            combined = F.least(c, inner)
        values[name] = combined
    out = staged.join(carry, [*key, slot], "left").withColumns(values)
    return out.drop(*[f"_c_{n}" for n in aggs], *([] if named else [slot]))


def keyed_sequence_number(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], bucket: Column, name: str = "seq_no"
) -> DataFrame:
    """Number rows 1, 2, ... per key in ``order`` (ties broken arbitrarily but consistently)."""
    return keyed_running(df, key, order, bucket, {name: ("count", F.lit(1))}).withColumn(
        name, F.col(name).cast("bigint")
    )


def keyed_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    bucket: Column | str,
    value: Column | None,
    name: str,
) -> DataFrame:
    """Value of the previous row of the same key in ``order`` (null for the first row).

    The previous row is the arg-max of the order among strictly earlier rows,
    which is associative, so it runs through :func:`keyed_running`.  With None
    as ``value`` it is the order itself, a struct of ``o0``, ``o1`` and so on.
    """
    order_fields = [o.alias(f"o{i}") for i, o in enumerate(order)]
    marker = F.struct(*order_fields) if value is None else F.struct(*order_fields, value.alias("v"))
    out = keyed_running(df, key, order, bucket, {"_prev": ("max", marker)}, exclusive=True)
    return out.withColumn(name, F.col("_prev" if value is None else "_prev.v")).drop("_prev")


def with_time_buckets(
    df: DataFrame,
    key: Sequence[str],
    ts: str,
    rows_per_bucket: int = 200_000,
    name: str = "time_bucket",
    grain_seconds: int = 10,
) -> DataFrame:
    """Add ``name``, a time bucket that holds about ``rows_per_bucket`` rows of its key.

    Rows are counted per key and ``grain_seconds`` of time, and a key starts a
    new bucket each time its running total passes another ``rows_per_bucket``.
    Bursts, gaps and stray times therefore don't change the size of a bucket:
    it holds at most ``rows_per_bucket`` rows and one grain more.

    Keys whose rows fit in one bucket have bucket 0, and their times are not
    counted.  The buckets of other keys start at 1.  These keys are few, so the
    tables of keys and buckets are small and usually broadcast.  Without a
    ``key`` all rows are cut together, from bucket 0.
    """
    key = list(key)
    staged = df.withColumn("_grain", arrival_bucket(F.col(ts), grain_seconds))
    first = F.lit(0)
    counted = staged
    if key:
        large = staged.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_bucket)
        staged = staged.join(bounded_broadcast(large.select(*key, F.lit(1).alias("_first"))), key, "left")
        first = F.coalesce("_first", F.lit(0))
        counted = staged.where("_first = 1")
    earlier = Window.partitionBy(*key).orderBy("_grain").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    cuts = (
        counted.groupBy(*key, "_grain")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*key, "_grain", F.floor(before / F.lit(rows_per_bucket)).alias("_cut"))
        .where(F.col("_cut") > 0)
    )
    cut = staged.join(bounded_broadcast(cuts), [*key, "_grain"], "left")
    return cut.withColumn(name, F.coalesce("_cut", F.lit(0)) + first).drop("_grain", "_first", "_cut")
