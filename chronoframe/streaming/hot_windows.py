"""Top items per sliding window of a stream, each window ranked once it has closed.

A row counts in the windows that were still open when it arrived.  Counts are
kept per range of windows, so a view isn't copied into each of its windows,
and a batch ranks only the windows that closed since the batch before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.operators.ranking import interval_top_n
from chronoframe.operators.windows import window_bounds
from chronoframe.streaming.arrivals import BatchTables, Progress, advance, open_windows, run_batches, with_earlier_top


class HotWindows:
    """Ranking of the keys of ``rows`` that fit ``counted``; all rows move the watermark, ``delay`` behind the latest ``ts``."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], ts: str, counted: Column, size: int, slide: int, delay: int, n: int = 3, count: str = "count") -> None:
        self.rows, self.keys, self.ts, self.counted = rows, list(keys), ts, counted
        self.size, self.slide, self.delay, self.n, self.count = size, slide, delay, n, count
        types = {f.name: f.dataType.simpleString() for f in rows.schema}
        columns = ", ".join(f"`{k}` {types[k]}" for k in self.keys)
        self.ranges, self.ranked = f"{columns}, m_from bigint, m_to bigint, w bigint", f"m bigint, rank int, {columns}, cnt bigint"

    def closed(self, progress: Progress) -> int | None:
        """Number of the last window that no later row can change."""
        return None if progress.earlier_top is None else (progress.earlier_top - self.delay) // self.slide

    def rank(self, ranges: DataFrame, after: int | None, last: int | None) -> DataFrame:
        """Top keys of the windows after ``after``, up to ``last``."""
        if after is not None:
            ranges = ranges.where(F.col("m_to") > after + 1).withColumn("m_from", F.greatest("m_from", F.lit(after + 1)))
        if last is not None:
            ranges = ranges.where(F.col("m_from") <= last).withColumn("m_to", F.least("m_to", F.lit(last + 1)))
        ranges = ranges.groupBy(*self.keys, "m_from", "m_to").agg(F.sum("w").alias("w"))
        return interval_top_n(ranges, self.keys, self.n, 4 * (self.size // self.slide))

    def step(self, batch: DataFrame, tables: BatchTables) -> Progress:
        progress = advance(batch, self.ts, tables.progress)
        timed = with_earlier_top(batch, self.ts, tables.progress).where(self.counted)
        spans = timed.withColumns(open_windows(self.ts, self.size, self.slide, self.delay)).where("m_from < m_to")
        tables.write("ranges", spans.groupBy(*self.keys, "m_from", "m_to").agg(F.count(F.lit(1)).alias("w")))
        ranges = tables.read("ranges", self.ranges).unionByName(tables.written("ranges", self.ranges))
        before, last = self.closed(tables.progress), self.closed(progress)
        due = ranges.where(F.lit(last is not None))
        tables.write("ranked", self.rank(due, before, last))
        return progress

    def run(self, root: str) -> None:
        """Take all rows not yet seen by ``root``, and write the ranking of every window that they close."""
        run_batches(self.rows, root, self.step)

    def closed_windows(self, spark: SparkSession, root: str) -> DataFrame:
        return self.bounded(BatchTables(spark, root).read("ranked", self.ranked))

    def open_windows(self, spark: SparkSession, root: str) -> DataFrame:
        """Ranking so far of the windows that are still open."""
        tables = BatchTables(spark, root)
        return self.bounded(self.rank(tables.read("ranges", self.ranges), self.closed(tables.progress), None))

    def bounded(self, ranked: DataFrame) -> DataFrame:
        return ranked.select(*window_bounds(F.col("m"), self.size, self.slide), "rank", *self.keys, F.col("cnt").alias(self.count))
