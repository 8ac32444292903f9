"""Streaming archive of the shop log as hourly text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def archive_stream(lines: DataFrame, path: str, checkpoint_dir: str, roll: str = "1 minute") -> StreamingQuery:
    """Write ``(bucket, value)`` lines into one folder per bucket, a new part file every ``roll``.

    The file sink's commit log makes the output exactly once: after a
    restart no line is lost or written twice.
    """
    return (
        lines.select("bucket", "value")
        .writeStream.format("text")
        .partitionBy("bucket")
        .option("path", path)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=roll)
        .start()
    )
