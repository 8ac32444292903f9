"""Streaming inserts into a registered table: several queries may feed one table.

A file-sink stream (``toTable``) keeps its commit log inside the table
folder, so two such queries on one table would skip each other's batch
numbers.  Each feeding query therefore appends its micro-batches with
``insertInto`` from ``foreachBatch`` and keeps its own checkpoint; a batch
replayed after a failure is appended again (at least once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def insert_stream(rows: DataFrame, table: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append a stream to the registered ``table``; with ``once`` process what is available and stop."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.insertInto(table)

    writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
