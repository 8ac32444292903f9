"""Streaming append of rows into a database table.

Each micro-batch (every ``interval``, 3 seconds by default) is written with
JDBC batches of ``batch_size`` rows and up to ``retries`` retries.  A
micro-batch replayed after a failure is appended again, so delivery is at
least once, like the batch form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chronoframe.sinks.jdbc import append_jdbc


def append_stream_to_db(
    rows: DataFrame,
    url: str,
    table: str,
    checkpoint_dir: str,
    properties: dict[str, str] | None = None,
    interval: str | None = "3 seconds",
    batch_size: int = 100,
    retries: int = 3,
) -> StreamingQuery:
    """Start the query; with ``interval=None`` it processes what is available and stops."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch, url, table, batch_size=batch_size, retries=retries, properties=properties)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(processingTime=interval).start() if interval else writer.trigger(availableNow=True).start()
