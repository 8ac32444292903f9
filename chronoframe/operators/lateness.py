"""Watermarks and late data, computed as data.

A stream's watermark when row ``x`` arrives is derived from ``M(x)``: the
largest event time among rows that arrived strictly earlier.  Two exact forms
are provided.

* :func:`closing_times` answers "has the watermark passed time ``t`` before
  ``x`` arrived?" for times ``t`` on a grid (window ends plus a delay).  The
  earliest arrival of any row with event time ``>= t`` is the instant the
  watermark passed ``t``; the per-pane minimum of arrivals and a suffix
  minimum over panes give it for every grid point.  The summary has one row
  per time pane, so fact rows are never shuffled or sorted for it: they join
  the summary on their window end.

* :func:`prior_max` returns ``M(x)`` itself for every row, with a two-level
  prefix: a per-bucket maximum over buckets of arrival time (a small summary
  whose exclusive running maximum is the carry) and a within-bucket running
  maximum over strictly earlier arrivals.  Only rows of one arrival bucket
  meet in a task, so no task ever holds the whole stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoframe.operators.running import arrival_bucket, with_time_buckets
from chronoframe.session import bounded_broadcast


def pane_first_arrival(df: DataFrame, ts: Column, arrival: Column, step: int, shift: int = 0) -> DataFrame:
    """Earliest arrival per pane ``k = floor((ts - shift) / step)``.

    A row has ``ts >= k * step + shift`` exactly when its pane is ``>= k``.
    Partial aggregation happens before the shuffle, so the shuffle carries
    at most one row per pane per task.
    """
    return (
        df.select(F.floor((ts - F.lit(shift)) / F.lit(step)).alias("k"), arrival.alias("arrival"))
        .groupBy("k")
        .agg(F.min("arrival").alias("first_arrival"))
    )


def closing_times(panes: DataFrame, needed: DataFrame) -> DataFrame:
    """For each grid index ``k`` in ``needed``, the instant the watermark passed it.

    ``closes_at(k)`` is the minimum ``first_arrival`` over panes ``>= k``, or
    null when no row has an event time that far ahead (the grid point is never
    passed).  A row arriving at ``a`` is behind the watermark for ``k`` exactly
    when ``closes_at(k) < a``.

    Both inputs hold one row per time pane, not per event, so the suffix
    minimum runs over a summary whose size is bounded by the span of event
    time divided by the pane width.  The result is broadcast after a size check.
    """
    arrival_type = panes.schema["first_arrival"].dataType
    both = panes.select("k", "first_arrival", F.lit(False).alias("is_needed")).unionByName(
        needed.select(
            F.col("k").cast("long").alias("k"),
            F.lit(None).cast(arrival_type).alias("first_arrival"),
            F.lit(True).alias("is_needed"),
        )
    )
    suffix = Window.orderBy(F.col("k").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    table = (
        both.withColumn("closes_at", F.min("first_arrival").over(suffix))
        .where("is_needed")
        .select("k", "closes_at")
        .dropDuplicates(["k"])
    )
    return bounded_broadcast(table)


def is_on_time(arrival: Column, closes_at: Column) -> Column:
    """True when a row arriving at ``arrival`` is not behind the watermark."""
    return closes_at.isNull() | (arrival <= closes_at)


def prior_max(
    df: DataFrame,
    arrival: str,
    values: dict[str, Column],
    bucket_seconds: int | None = None,
    rows_per_bucket: int = 500_000,
) -> DataFrame:
    """Add, per row, the maximum of each value over rows that arrived strictly earlier.

    ``arrival`` names a timestamp column.  ``values`` maps output column names
    to expressions (use ``F.when`` to restrict a maximum to a subset of rows).
    Rows with equal arrival do not see each other.  Outputs are null when no
    earlier row qualifies.

    Without ``bucket_seconds`` the arrival buckets hold about
    ``rows_per_bucket`` rows each, however unevenly the rows arrive.
    """
    if bucket_seconds is None:
        staged = with_time_buckets(df, [], arrival, rows_per_bucket, "_bucket", grain_seconds=1)
    else:
        staged = df.withColumn("_bucket", arrival_bucket(F.col(arrival), bucket_seconds))
    staged = staged.withColumn("_arr_us", F.unix_micros(F.col(arrival)))
    for name, expr in values.items():
        staged = staged.withColumn(f"_v_{name}", expr)

    per_bucket = staged.groupBy("_bucket").agg(*[F.max(f"_v_{n}").alias(f"_b_{n}") for n in values])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = bounded_broadcast(
        per_bucket.select("_bucket", *[F.max(f"_b_{n}").over(before).alias(f"_c_{n}") for n in values])
    )

    within = Window.partitionBy("_bucket").orderBy("_arr_us").rangeBetween(Window.unboundedPreceding, -1)
    out = staged.join(carry, "_bucket", "left")
    for name in values:
        out = out.withColumn(name, F.greatest(F.col(f"_c_{name}"), F.max(f"_v_{name}").over(within)))
    return out.drop("_arr_us", "_bucket", *[f"_v_{n}" for n in values], *[f"_c_{n}" for n in values])


def tag_lateness(df: DataFrame, ts: str, arrival: str, delay: int) -> DataFrame:
    """Add ``watermark`` (``M(x) - delay - 1``) and ``is_late`` to every row.

    ``ts`` is a numeric event time and ``delay`` is in its unit.  A row is
    late when its time is below the watermark in force when it arrived.
    """
    out = prior_max(df, arrival, {"_prior": F.col(ts)})
    wm = F.col("_prior") - F.lit(delay) - F.lit(1)
    return (
        out.withColumn("watermark", wm)
        .withColumn("is_late", F.coalesce(F.col(ts) < F.col("watermark"), F.lit(False)))
        .drop("_prior")
    )
