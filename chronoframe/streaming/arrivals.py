"""Streams in which every row is judged by what arrived before it.

Spark moves a query's own watermark once per micro-batch, so which late rows
count depends on how the input falls into batches.  Jobs built on this module
know for each row the largest event time that arrived earlier, and give the
same result for any batches.

Every micro-batch runs as an ordinary Spark job.  It writes its outputs, and
the state that later batches need, as tables in folders of its own, and counts
only once it stands in the log of finished batches.  A batch that breaks off
halfway runs again into new folders; one that had finished isn't repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.operators.lateness import prior_max

LOG = "batch bigint, run string, arrival bigint, earlier_top bigint, top bigint"


class Progress(NamedTuple):
    """Last arrival (epoch microseconds), and the largest event times before and up to it."""

    arrival: int | None = None
    earlier_top: int | None = None
    top: int | None = None


def largest(*values: int | None) -> int | None:
    return max((v for v in values if v is not None), default=None)


class BatchTables:
    """Tables under ``root`` as the finished micro-batches left them, with a place for the outputs of the next one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root, self.run = spark, root, uuid.uuid4().hex
        spark.createDataFrame([], LOG).write.mode("append").parquet(f"{root}/log")
        self.finished = spark.read.schema(LOG).parquet(f"{root}/log").orderBy("batch").collect()
        self.progress = Progress(*self.finished[-1][2:]) if self.finished else Progress()

    def write(self, name: str, rows: DataFrame, *partitions: str) -> None:
        rows.write.partitionBy(*partitions).parquet(f"{self.root}/{name}/run={self.run}")

    def written(self, name: str, schema: str) -> DataFrame:
        """What the current batch has written to ``name``."""
        return self._read(name, schema, [self.run])

    def read(self, name: str, schema: str, last: bool = False) -> DataFrame:
        """Rows of all finished batches, or of the ``last`` one only."""
        runs = [done["run"] for done in self.finished[-1 if last else 0 :]]
        return self._read(name, schema, runs) if runs else self.spark.createDataFrame([], schema)

    def _read(self, name: str, schema: str, runs: list[str]) -> DataFrame:
        table = f"{self.root}/{name}"
        return self.spark.read.schema(schema).option("basePath", table).parquet(*[f"{table}/run={run}" for run in runs]).drop("run")

    def finish(self, batch: int, progress: Progress) -> None:
        done = self.spark.createDataFrame([(batch, self.run, *progress)], LOG)
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/log")


def run_batches(rows: DataFrame, root: str, step: Callable[[DataFrame, BatchTables], Progress]) -> None:
    """Take all input of the stream ``rows`` that ``root`` has not seen yet through ``step``, batch by batch."""

    def take(batch: DataFrame, number: int) -> None:
        tables = BatchTables(batch.sparkSession, root)
        if all(done["batch"] != number for done in tables.finished):
            tables.finish(number, step(batch, tables))

    query = rows.writeStream.foreachBatch(take).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def with_earlier_top(rows: DataFrame, ts: str, held: Progress, arrival: str = "received_at") -> DataFrame:
    """Add ``earlier_top``: the largest ``ts`` of all rows, of this and earlier batches, that arrived before the row.

    Batches must follow each other in order of arrival; rows that arrived at one instant may lie in two of them.
    """
    out = prior_max(rows, arrival, {"earlier_top": F.col(ts)})
    if held.arrival is None:
        return out
    before = F.when(F.unix_micros(arrival) > held.arrival, F.lit(held.top)).otherwise(F.lit(held.earlier_top).cast("bigint"))
    return out.withColumn("earlier_top", F.greatest("earlier_top", before))


def advance(rows: DataFrame, ts: str, held: Progress, arrival: str = "received_at") -> Progress:
    """Progress of the stream after ``rows``."""
    at = F.unix_micros(arrival)
    last = largest(rows.agg(F.max(at)).first()[0], held.arrival)
    if last is None:
        return held
    earlier, top = rows.agg(F.max(F.when(at < last, F.col(ts))), F.max(ts)).first()
    held_earlier = held.top if held.arrival is not None and held.arrival < last else held.earlier_top
    return Progress(last, largest(earlier, held_earlier), largest(top, held.top))


def open_windows(ts: str, size: int, slide: int, delay: int) -> dict[str, Column]:
    """Sliding windows of a row that are open when it arrives, as numbers ``m_from`` to ``m_to`` (exclusive) of their ends.

    A window closes once some row is ``delay`` or more past its end.
    """
    pane = F.floor(F.col(ts) / slide)
    still_open = F.floor((F.col("earlier_top") - delay) / slide) + 1
    return {"m_from": F.greatest(pane + 1, still_open), "m_to": pane + 1 + size // slide}
