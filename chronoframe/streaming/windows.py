"""Streaming forms of windowed aggregates and time-bounded joins.

Each declares event time and a watermark delay; Spark keeps per-window (or
per-row) state until the watermark passes its end and then emits the final
result once (append mode) and drops the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def windowed_aggregate_stream(
    df: DataFrame,
    ts: str,
    size: str,
    keys: Sequence[str],
    aggs: dict[str, Column],
    slide: str | None = None,
    delay: str = "0 seconds",
) -> DataFrame:
    """Tumbling (or hopping, with ``slide``) window aggregates, emitted once per closed window."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (
        df.withWatermark(ts, delay)
        .groupBy(w.alias("w"), *keys)
        .agg(*[c.alias(n) for n, c in aggs.items()])
        .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *aggs)
    )


def session_aggregate_stream(
    df: DataFrame, ts: str, gap: str, keys: Sequence[str], aggs: dict[str, Column], delay: str = "0 seconds"
) -> DataFrame:
    """Per-key sessions closed by ``gap`` without rows, emitted once the watermark passes their end."""
    return (
        df.withWatermark(ts, delay)
        .groupBy(*keys, F.session_window(ts, gap).alias("s"))
        .agg(*[c.alias(n) for n, c in aggs.items()])
        .select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), *aggs)
    )


def interval_join_stream(
    left: DataFrame,
    right: DataFrame,
    key: str,
    lts: str,
    rts: str,
    lower_seconds: int,
    upper_seconds: int,
    delay: str = "0 seconds",
) -> DataFrame:
    """Stream-stream join of rows with equal key and ``lts + lower <= rts <= lts + upper``.

    Both sides carry a watermark; the time bounds let Spark drop buffered
    rows of either side once no future row of the other side can match.
    """
    lw = left.withWatermark(lts, delay).alias("l")
    rw = right.withWatermark(rts, delay).alias("r")
    cond = (F.col(f"l.{key}") == F.col(f"r.{key}")) & F.col(f"r.{rts}").between(
        F.col(f"l.{lts}") + F.make_dt_interval(secs=F.lit(lower_seconds)),
        F.col(f"l.{lts}") + F.make_dt_interval(secs=F.lit(upper_seconds)),
    )
    return lw.join(rw, cond, "inner")


def cumulate_stream(
    df: DataFrame, ts: str, step_seconds: int, max_size: str, max_size_seconds: int, aggs: dict[str, Column],
    delay: str = "0 seconds",
) -> DataFrame:
    """Cumulating windows on a stream: each row counts in every later step end of its period.

    Rows are copied to the step ends after their own step (up to
    ``max_size / step`` copies) and grouped by the watermarked period window
    and the end, so a period's rows are emitted once the watermark passes
    the end of the period.
    """
    steps = max_size_seconds // step_seconds
    secs = F.unix_seconds(F.col(ts))
    first_end = F.floor(F.pmod(secs, F.lit(max_size_seconds)) / F.lit(step_seconds)) + F.lit(1)
    exploded = df.withWatermark(ts, delay).withColumn("_k", F.explode(F.sequence(first_end, F.lit(steps))))
    grouped = exploded.groupBy(F.window(ts, max_size).alias("w"), "_k").agg(*[c.alias(n) for n, c in aggs.items()])
    return grouped.select(
        F.col("w.start").alias("window_start"),
        (F.col("w.start") + F.make_dt_interval(secs=F.col("_k") * F.lit(step_seconds))).alias("window_end"),
        *aggs,
    )
