"""Copy a topic to another topic exactly once across failures and restarts.

The source is replayable (files with offsets) and its positions are
recorded in the checkpoint at every micro-batch; the target is a file sink
whose commit log lists exactly the files of completed batches.  Readers of
the target go through that log, so they see only committed output, and a
restart re-runs an unfinished batch into the same batch id without
duplicating committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.sources.tables import stream_table


def relay(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == topic).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value"
    )


def run_relay(
    spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, topic: str = "browse",
    interval: str | None = None,
) -> None:
    """Relay every message of ``topic`` not yet copied; with ``interval`` keep running with that trigger."""
    writer = (
        relay(stream_table(spark, source_dir, "topic_messages", 1), topic)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    query = writer.trigger(processingTime=interval).start() if interval else writer.trigger(availableNow=True).start()
    if not interval:
        query.awaitTermination()


def read_committed(spark: SparkSession, target_dir: str) -> DataFrame:
    """The relayed messages that belong to committed batches."""
    return spark.read.parquet(target_dir)
