"""Fixed schemas of the event feeds and a reader that applies them.

Nothing is inferred from the data: every feed is read with its declared
schema, so a file with a drifted type fails fast instead of silently changing
a job's result.  Parquet readers prune to the columns a job selects and push
its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # shop behaviour log: one row per user action
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, "
    "ts_s BIGINT, received_at TIMESTAMP",
    # ad clicks
    "ad_click_log": "user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts_s BIGINT, "
    "received_at TIMESTAMP",
    # order lifecycle events
    "order_log": "order_id BIGINT, event_type STRING, tx_id STRING, ts_s BIGINT, "
    "received_at TIMESTAMP",
    # payment provider receipts
    "receipt_log": "tx_id STRING, pay_channel STRING, ts_s BIGINT, received_at TIMESTAMP",
    # water-level sensor readings
    "sensor_readings": "sensor_id STRING, ts_ms BIGINT, vc INT, received_at TIMESTAMP",
    # auction bids
    "bids": "bid_time TIMESTAMP, price DECIMAL(10,2), item STRING",
    # orders priced in a foreign currency
    "currency_orders": "order_id STRING, price DECIMAL(32,2), currency STRING, order_time TIMESTAMP",
    # exchange-rate versions
    "rate_history": "currency STRING, rate DECIMAL(32,2), update_time TIMESTAMP, line_no BIGINT",
    # dump of message topics
    "topic_messages": "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, "
    "msg_ts TIMESTAMP",
    # app marketing events
    "app_events": "user_id BIGINT, behavior STRING, channel STRING, ts_ms BIGINT",
    # lines of text files
    "text_lines": "file STRING, line_no BIGINT, line STRING",
    # student records as a changelog
    "student_info": "id STRING, name STRING, age INT, sex STRING, clazz STRING, updated_at TIMESTAMP",
    # order line items (the columns the jobs use)
    "lineitem": "l_orderkey BIGINT, l_quantity DOUBLE, l_extendedprice DOUBLE, l_returnflag STRING",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read feed ``name`` stored as Parquet under folder ``base``."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of feed ``name`` as a stream."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_feed(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read feed ``name`` under folder ``base`` as a stream, be it one file or a folder that grows.

    Spark streams from folders and patterns, not from single files; this pattern fits one name only.
    """
    return stream_table(spark, f"{base.rstrip('/')}/{name}.[p]arquet", name, max_files_per_trigger)
