"""Joins over time: window joins, interval joins, as-of joins.

All joins have an equality key.  Time conditions are turned into extra
equality keys wherever possible (window index, time bucket), so Spark plans
hash or sort-merge joins with a residual filter, and one hot key is spread
over its windows or buckets instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoframe.operators.running import arrival_bucket, keyed_previous, keyed_running
from chronoframe.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, materialize


def tumbling_join(left: DataFrame, right: DataFrame, key: str, lts: str, rts: str, size: int) -> DataFrame:
    """Pairs with equal key whose integer times fall in the same window ``[k*size, k*size+size)``.

    Returns both inputs' columns plus ``window_index``.
    """
    lw = left.withColumn("window_index", F.floor(F.col(lts) / F.lit(size)))
    rw = right.withColumn("window_index", F.floor(F.col(rts) / F.lit(size)))
    return lw.join(rw, [key, "window_index"], "inner")


def sliding_join(
    left: DataFrame, right: DataFrame, key: str, lts: str, rts: str, size: int, slide: int
) -> DataFrame:
    """Pairs with equal key per shared hopping window; a pair appears once per window it shares.

    ``window_end_index`` identifies the window ``[m*slide - size, m*slide)``.
    """
    n = size // slide

    def windows(df: DataFrame, ts: str) -> DataFrame:
        p = F.floor(F.col(ts) / F.lit(slide))
        return df.withColumn("window_end_index", F.explode(F.sequence(p + F.lit(1), p + F.lit(n))))

    return windows(left, lts).join(windows(right, rts), [key, "window_end_index"], "inner")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    lts: str,
    rts: str,
    lower: int,
    upper: int,
    bucket: int = 60,
) -> DataFrame:
    """Pairs with equal key and ``lts + lower <= rts <= lts + upper`` (bounds inclusive).

    The right side is keyed by ``floor(rts / bucket)``; each left row probes
    the buckets its interval touches, so a hot key joins bucket by bucket.
    """
    rb = right.withColumnRenamed(key, "_rkey").withColumn("_rb", F.floor(F.col(rts) / F.lit(bucket)))
    lb = left.withColumn(
        "_lb",
        F.explode(
            F.sequence(
                F.floor((F.col(lts) + F.lit(lower)) / F.lit(bucket)),
                F.floor((F.col(lts) + F.lit(upper)) / F.lit(bucket)),
            )
        ),
    )
    cond = (
        (F.col(key) == F.col("_rkey"))
        & (F.col("_lb") == F.col("_rb"))
        & F.col(rts).between(F.col(lts) + F.lit(lower), F.col(lts) + F.lit(upper))
    )
    return lb.join(rb, cond, "inner").drop("_lb", "_rb", "_rkey")


def session_ids(
    df: DataFrame,
    key: str,
    ts: str,
    gap: int,
    bucket_width: int = 3600,
    with_bounds: bool = True,
    bucket: str | None = None,
) -> DataFrame:
    """Assign per-key sessions over integer times: a gap of more than ``gap`` starts a new one.

    Adds ``session_no`` and, with ``with_bounds``, ``session_start`` (first
    time) and ``session_end`` (last time + gap).  The previous time and the running session number
    come from the two-level scan bucketed by ``bucket_width`` of time, so a
    key with a large share of the rows is not ordered in one task.  ``bucket``
    names a column made by ``with_time_buckets`` to use instead; both scans then
    share one shuffle of the rows.  For the bounds, the rows of a session meet in
    one task, partitioned by the key and ``session_no``, and rows without a key
    are left out.
    """
    order = [F.col(ts)]
    bucket = bucket or F.floor(F.col(ts) / F.lit(bucket_width))
    prev = keyed_previous(df, [key], order, bucket, F.col(ts), "_prev_time")
    starts = (F.col("_prev_time").isNull() | (F.col(ts) - F.col("_prev_time") > gap)).cast("int")
    numbered = keyed_running(prev.withColumn("_new", starts), [key], order, bucket, {"session_no": ("sum", F.col("_new"))}, peers=True)
    if not with_bounds:
        return numbered.drop("_prev_time", "_new")
    session = Window.partitionBy(key, "session_no")
    bounds = {"session_start": F.min(ts).over(session), "session_end": F.max(ts).over(session) + F.lit(gap)}
    return numbered.drop("_prev_time", "_new").where(F.col(key).isNotNull()).withColumns(bounds)


def asof_join_small_versions(
    facts: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    fact_time: Column,
    version_time: Column,
    tiebreak: Sequence[Column],
    take: dict[str, Column],
    how: str = "left",
    bucket_seconds: int = 86400,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame | None:
    """As-of join for a small version table: facts are never shuffled.

    Each version becomes a validity interval ``[version_time, next
    version_time)`` of its key (equal times keep the largest tiebreak).
    Closed intervals are cut into ``bucket_seconds`` buckets and broadcast;
    the latest, open-ended version of each key is broadcast as a second
    table.  A fact takes the version of its key whose interval holds its
    time, found by an equi-join on ``(key, bucket)``.  Returns None when the
    bucketed versions exceed ``max_rows``, so the caller can use
    :func:`asof_join` instead.
    """
    key = list(key)
    payload = F.struct(*[c.alias(n) for n, c in take.items()])
    ranked = versions.select(
        *[F.col(k) for k in key],
        F.unix_micros(version_time).alias("_vt"),
        F.struct(*[c.alias(f"_tb{i}") for i, c in enumerate(tiebreak)], payload.alias("p")).alias("_v"),
    )
    best = ranked.groupBy(*key, "_vt").agg(F.max("_v").alias("_v"))
    following = Window.partitionBy(*key).orderBy("_vt")
    intervals = best.withColumn("_to", F.lead("_vt").over(following))
    unit = bucket_seconds * 1_000_000
    closed = intervals.where(F.col("_to").isNotNull()).select(
        *key, "_vt", "_to", F.col("_v.p").alias("_p"),
        F.explode(F.sequence(F.floor(F.col("_vt") / F.lit(unit)), F.floor((F.col("_to") - F.lit(1)) / F.lit(unit)))).alias("_b"),
    )
    closed = materialize(closed)
    if closed.count() > max_rows:
        return None
    latest = bounded_broadcast(
        intervals.where(F.col("_to").isNull()).select(*[F.col(k).alias(f"_lk{i}") for i, k in enumerate(key)],
                                                      F.col("_vt").alias("_lvt"), F.col("_v.p").alias("_lp")),
        max_rows,
    )
    t = F.unix_micros(fact_time)
    staged = facts.withColumn("_t", t).withColumn("_fb", F.floor(F.col("_t") / F.lit(unit)))
    ck = [staged[k] == F.col(f"_ck{i}") for i, k in enumerate(key)]
    closed_b = F.broadcast(closed.select(*[F.col(k).alias(f"_ck{i}") for i, k in enumerate(key)], "_vt", "_to", "_p", "_b"))
    cond_closed = [*ck, staged["_fb"] == closed_b["_b"], closed_b["_vt"] <= staged["_t"], staged["_t"] < closed_b["_to"]]
    with_closed = staged.join(closed_b, cond_closed, "left")
    lk = [with_closed[k] == F.col(f"_lk{i}") for i, k in enumerate(key)]
    cond_latest = [*lk, latest["_lvt"] <= with_closed["_t"]] if key else [latest["_lvt"] <= with_closed["_t"]]
    joined = with_closed.join(latest, cond_latest, "left")
    matched = F.coalesce(F.col("_p"), F.col("_lp"))
    out = joined.withColumn("_match", matched)
    if how == "inner":
        out = out.where(F.col("_match").isNotNull())
    return out.select(*facts.columns, *[F.col(f"_match.{n}").alias(n) for n in take])


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    fact_time: Column,
    version_time: Column,
    tiebreak: Sequence[Column],
    take: dict[str, Column],
    how: str = "left",
    bucket_seconds: int = 3600,
    small_versions: bool = False,
) -> DataFrame:
    """Give each fact the latest version of its key valid at the fact's time.

    The version is the one with the largest ``(version_time, *tiebreak)``
    among versions with ``version_time <= fact_time``; a version exactly at
    the fact's time applies.  ``take`` names the version fields to add
    (null where no version applies; ``how="inner"`` drops those facts).

    Facts and versions are unioned and scanned per key in time order, with
    versions first at equal times; the running maximum of the version struct
    is the match.  The scan is the two-level prefix of
    :func:`~chronoframe.operators.running.keyed_running`, bucketed by hour
    of time, so neither a hot key nor a long history meets in one task and
    no fact-version pairs are ever formed.  With ``small_versions`` the
    broadcast plan of :func:`asof_join_small_versions` is tried first.
    """
    if small_versions:
        quick = asof_join_small_versions(facts, versions, key, fact_time, version_time, tiebreak, take, how)
        if quick is not None:
            return quick
    key = list(key)
    vstruct = F.struct(
        version_time.alias("_vt"),
        *[c.alias(f"_tb{i}") for i, c in enumerate(tiebreak)],
        *[c.alias(n) for n, c in take.items()],
    )
    ver = versions.select(*[F.col(k) for k in key], version_time.alias("_t"), F.lit(0).alias("_is_fact"), vstruct.alias("_ver"))
    vtype = ver.schema["_ver"].dataType
    fact_cols = [c for c in facts.columns]
    fct = facts.withColumn("_t", fact_time).withColumn("_is_fact", F.lit(1)).withColumn("_ver", F.lit(None).cast(vtype))
    both = fct.unionByName(ver, allowMissingColumns=True)
    scanned = keyed_running(
        both,
        key,
        [F.col("_t"), F.col("_is_fact")],
        arrival_bucket(F.col("_t"), bucket_seconds),
        {"_match": ("max", F.col("_ver"))},
    ).where(F.col("_is_fact") == 1)
    if how == "inner":
        scanned = scanned.where(F.col("_match").isNotNull())
    return scanned.select(*fact_cols, *[F.col(f"_match.{n}").alias(n) for n in take])
