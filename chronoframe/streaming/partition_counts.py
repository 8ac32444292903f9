"""Running message counts per topic partition in checkpointed streaming state."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

from chronoframe.sources.tables import stream_table

OUTPUT_SCHEMA = "topic string, partition int, offset bigint, count_so_far bigint"


def _count(key, batches: Iterator, state) -> Iterator:
    import pandas as pd

    seen = state.get[0] if state.exists else 0
    rows = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="mergesort")
    rows["count_so_far"] = seen + pd.RangeIndex(1, len(rows) + 1)
    state.update((int(seen + len(rows)),))
    yield rows[["topic", "partition", "offset", "count_so_far"]]


def partition_counts(messages: DataFrame) -> DataFrame:
    """Per (topic, partition) the running count of messages in offset order.

    The count so far is the state of each partition key; a micro-batch's
    rows of one partition are numbered in offset order after it.
    """
    return messages.select("topic", "partition", "offset").groupBy("topic", "partition").applyInPandasWithState(
        _count, OUTPUT_SCHEMA, "count long", "append", GroupStateTimeout.NoTimeout
    )


def run_partition_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str) -> None:
    """Count all messages not yet seen by the checkpoint into the Parquet folder ``out_dir``."""
    from chronoframe.session import session_setting, ship_package, state_partitions

    ship_package(spark)
    with session_setting(spark, "spark.sql.shuffle.partitions", state_partitions(spark)):
        query = (
            partition_counts(stream_table(spark, source_dir, "topic_messages", 1))
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
