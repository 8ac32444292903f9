"""Time and count windows.

Time windows are half-open ``[start, end)``, aligned to the epoch, and a
window without rows gives no output.  Overlapping (hopping) windows are
counted per pane first: rows are aggregated per ``slide``-wide pane and only
the pane partials are copied into the ``size / slide`` windows that contain
them, so the copy factor applies to partial aggregates, not to rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chronoframe.operators.lateness import is_on_time


def window_bounds(end_index: Column, size: int, slide: int, unit_seconds: float = 1.0) -> list[Column]:
    """``window_start`` / ``window_end`` timestamps for a window whose end is ``end_index * slide``."""
    end = end_index * F.lit(slide)
    if unit_seconds == 1.0:
        return [
            F.timestamp_seconds(end - F.lit(size)).alias("window_start"),
            F.timestamp_seconds(end).alias("window_end"),
        ]
    return [
        F.timestamp_millis(end - F.lit(size)).alias("window_start"),
        F.timestamp_millis(end).alias("window_end"),
    ]


def sliding_counts(
    facts: DataFrame,
    keys: Sequence[str],
    ts: Column,
    size: int,
    slide: int,
    closing: DataFrame | None = None,
    arrival: Column | None = None,
    count_name: str = "cnt",
) -> DataFrame:
    """Row counts per hopping window and key, optionally dropping late rows.

    ``ts`` is an integer event time; ``size`` is a multiple of ``slide`` in
    the same unit.  A row with pane ``p = floor(ts / slide)`` lies in the
    windows whose end index ``m`` runs from ``p + 1`` to ``p + size / slide``.

    With ``closing`` (columns ``k``, ``closes_at`` from
    :func:`~chronoframe.operators.lateness.closing_times`, keyed by end
    index) a row counts in window ``m`` only if it arrived no later than
    ``closes_at(m)``.  Because ``closes_at`` never decreases with ``m``, a
    row on time for its first window is on time for all of them; those rows
    are aggregated per pane before being copied into windows.  Only the rare
    rows that are late for some window are copied one by one.

    Returns ``m``, the keys and ``count_name``.
    """
    n = size // slide
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    keys = list(keys)
    extra = [arrival.alias("_arr")] if arrival is not None else []
    staged = facts.select(*keys, F.floor(ts / F.lit(slide)).alias("p"), *extra)

    if closing is None:
        panes = staged.groupBy(*keys, "p").agg(F.count(F.lit(1)).alias("c"))
        return _expand_panes(panes, keys, n, count_name)

    first = closing.select(F.col("k").alias("_k1"), F.col("closes_at").alias("_c1"))
    tagged = staged.join(first, F.col("p") + F.lit(1) == F.col("_k1"), "left").withColumn(
        "_ok", is_on_time(F.col("_arr"), F.col("_c1"))
    )
    on_time = tagged.where("_ok").groupBy(*keys, "p").agg(F.count(F.lit(1)).alias("c"))
    expanded = _expand_panes(on_time, keys, n, count_name)

    partly = (
        tagged.where(~F.col("_ok"))
        .select(*keys, "_arr", F.explode(F.sequence(F.col("p") + F.lit(1), F.col("p") + F.lit(n))).alias("m"))
        .join(closing, F.col("m") == F.col("k"), "left")
        .where(is_on_time(F.col("_arr"), F.col("closes_at")))
        .groupBy("m", *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return expanded.unionByName(partly).groupBy("m", *keys).agg(F.sum(count_name).alias(count_name))


def _expand_panes(panes: DataFrame, keys: Sequence[str], n: int, count_name: str) -> DataFrame:
    """Copy per-pane partial counts into the ``n`` windows containing each pane."""
    return (
        panes.select(*keys, "c", F.explode(F.sequence(F.col("p") + F.lit(1), F.col("p") + F.lit(n))).alias("m"))
        .groupBy("m", *keys)
        .agg(F.sum("c").alias(count_name))
    )


def tumble(df: DataFrame, ts: str, size: str, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Aggregate per fixed window of ``size`` on timestamp column ``ts``."""
    return hop(df, ts, size, size, keys, aggs)


def hop(df: DataFrame, ts: str, size: str, slide: str, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Aggregate per hopping window of ``size`` every ``slide`` on timestamp ``ts``."""
    return (
        df.groupBy(F.window(ts, size, slide).alias("w"), *keys)
        .agg(*[c.alias(n) for n, c in aggs.items()])
        .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *aggs)
    )


def sessionize(df: DataFrame, ts: str, gap: str, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Aggregate per session of ``keys`` closed by ``gap`` without rows.

    A session spans ``[first ts, last ts + gap)``; rows exactly ``gap`` apart
    stay in one session.
    """
    return (
        df.groupBy(*keys, F.session_window(ts, gap).alias("s"))
        .agg(*[c.alias(n) for n, c in aggs.items()])
        .select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), *aggs)
    )


def cumulate(
    df: DataFrame,
    ts: str,
    step_seconds: int,
    max_size_seconds: int,
    partials: dict[str, Column],
    totals: dict[str, Callable[[WindowSpec], Column]],
) -> DataFrame:
    """Cumulating windows: one start per ``max_size`` period, ends every ``step``.

    Each period's windows ``[D, D + j * step)`` run from the step of its
    first row to the end of the period; steps without new rows repeat the
    running total.  ``partials`` are per-step aggregates; ``totals`` combine
    them over the running frame: each is a function of the window spec,
    for example ``lambda w: F.sum("p").over(w)``.
    Work per period is bounded by ``max_size / step`` rows.
    """
    steps_per_period = max_size_seconds // step_seconds
    secs = F.unix_seconds(F.col(ts))
    per_step = df.groupBy(
        F.floor(secs / F.lit(max_size_seconds)).alias("period"),
        F.floor(F.pmod(secs, F.lit(max_size_seconds)) / F.lit(step_seconds)).alias("step"),
    ).agg(*[c.alias(n) for n, c in partials.items()])
    first = per_step.groupBy("period").agg(F.min("step").alias("first_step"))
    grid = first.select(
        "period", F.explode(F.sequence(F.col("first_step"), F.lit(steps_per_period - 1))).alias("step")
    )
    running = Window.partitionBy("period").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(per_step, ["period", "step"], "left")
    return filled.select(
        F.timestamp_seconds(F.col("period") * F.lit(max_size_seconds)).alias("window_start"),
        F.timestamp_seconds(
            F.col("period") * F.lit(max_size_seconds) + (F.col("step") + F.lit(1)) * F.lit(step_seconds)
        ).alias("window_end"),
        *[f(running).alias(n) for n, f in totals.items()],
    )


def window_intervals(
    facts: DataFrame,
    keys: Sequence[str],
    ts: Column,
    size: int,
    slide: int,
    closing: DataFrame | None = None,
    arrival: Column | None = None,
) -> DataFrame:
    """Hopping-window counts as weighted intervals of window-end indices.

    Rows are counted per key and ``slide``-wide pane; a pane ``p`` count
    covers the windows whose end index runs from ``p + 1`` to ``p + size /
    slide``, returned as ``[m_from, m_to)`` with weight ``w``.  With
    ``closing`` (see :func:`sliding_counts`) a row late for its first
    windows contributes only from its first on-time window on; those rare
    rows are checked window by window.  Feed the result to
    :func:`~chronoframe.operators.ranking.interval_top_n`.
    """
    n = size // slide
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    keys = list(keys)
    extra = [arrival.alias("_arr")] if arrival is not None else []
    staged = facts.select(*keys, F.floor(ts / F.lit(slide)).alias("p"), *extra)

    def full(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "p").agg(F.count(F.lit(1)).alias("w")).select(
            *keys, (F.col("p") + F.lit(1)).alias("m_from"), (F.col("p") + F.lit(n + 1)).alias("m_to"), "w"
        )

    if closing is None:
        return full(staged)

    first = closing.select(F.col("k").alias("_k1"), F.col("closes_at").alias("_c1"))
    tagged = staged.join(first, F.col("p") + F.lit(1) == F.col("_k1"), "left").withColumn(
        "_ok", is_on_time(F.col("_arr"), F.col("_c1"))
    )
    partly = (
        tagged.where(~F.col("_ok"))
        .withColumn("_row", F.monotonically_increasing_id())
        .select("_row", *keys, "p", "_arr", F.explode(F.sequence(F.col("p") + F.lit(1), F.col("p") + F.lit(n))).alias("m"))
        .join(closing, F.col("m") == F.col("k"), "left")
        .where(is_on_time(F.col("_arr"), F.col("closes_at")))
        .groupBy("_row", *keys, "p")
        .agg(F.min("m").alias("m_from"))
        .select(*keys, "m_from", (F.col("p") + F.lit(n + 1)).alias("m_to"), F.lit(1).cast("long").alias("w"))
    )
    return full(tagged.where("_ok")).unionByName(partly)


def window_end_ranges(facts: DataFrame, ts: Column, slide: int, per_row: int) -> DataFrame:
    """Distinct end indices ``k`` of the hopping windows that rows fall in.

    A row in pane ``p`` lies in windows ``p + 1 .. p + per_row``.  Panes are
    merged into islands (gaps of at most ``per_row``) on the small table of
    distinct panes, and each island is expanded once, so no pane is copied
    ``per_row`` times just to be deduplicated.
    """
    panes = facts.select(F.floor(ts / F.lit(slide)).alias("p")).distinct()
    ordered = Window.orderBy("p")
    islands = (
        panes.withColumn("_prev", F.lag("p").over(ordered))
        .withColumn("_new", F.when(F.col("_prev").isNull() | (F.col("p") - F.col("_prev") > per_row), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("_island")
        .agg(F.min("p").alias("lo"), F.max("p").alias("hi"))
    )
    return islands.select(
        F.explode(F.sequence(F.col("lo") + F.lit(1), F.col("hi") + F.lit(per_row))).alias("k")
    )
