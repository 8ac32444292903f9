"""Topic sinks.

Without a broker, a topic is a folder of Parquet files with Kafka's
``key`` / ``value`` columns; on a cluster with Spark's Kafka connector the
same frames go to ``df.write.format("kafka")`` unchanged.  Delivery is at
least once, so every message can carry a stable id that readers use to drop
repeats (:func:`with_message_id`, :func:`drop_repeats`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_message_id(df: DataFrame, content: Sequence[str], name: str = "message_id") -> DataFrame:
    """Attach an id that is the same on every retry and distinct for exact repeats.

    The id hashes the message content with its occurrence number among
    identical messages, so a re-sent batch reproduces the same ids while two
    equal input rows stay two messages.
    """
    occurrence = F.row_number().over(Window.partitionBy(*content).orderBy(*content))
    return df.withColumn(
        name, F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in content],
                                 occurrence.cast("string")), 256)
    )


def kafka_messages(df: DataFrame) -> DataFrame:
    """``key`` and ``value`` as text, and every other column as a header of its name; null columns give no header."""
    others = [c for c in df.columns if c not in ("key", "value")]
    headers = [F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))) for c in others]
    carried = [F.array_compact(F.array(*headers)).alias("headers")] if headers else []
    return df.select(F.col("key").cast("string"), F.col("value").cast("string"), *carried)


def write_topic(df: DataFrame, path: str, kafka_options: dict[str, str] | None = None) -> None:
    """Append messages (``key``, ``value`` and any headers, such as a message id) to a topic.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) the
    frame goes through Spark's Kafka sink; otherwise it is appended to the
    topic folder ``path``.
    """
    if kafka_options:
        kafka_messages(df).write.format("kafka").options(**kafka_options).save()
        return
    df.write.mode("append").parquet(path)


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def drop_repeats(messages: DataFrame, id_col: str = "message_id") -> DataFrame:
    """Keep one message per id (the reader side of at-least-once delivery)."""
    return messages.dropDuplicates([id_col])
