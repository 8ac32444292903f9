"""Jobs that write, maintain and query catalog objects: databases, tables, partitions, views, functions.

Every job works on objects with a fresh name per run, so runs never touch
each other's tables, and nothing that a job did not create is dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.session import configure
from chronoframe.sources.tables import read_table, table_path

DATABASE = "chronoframe_store"


def _suffix() -> str:
    return uuid.uuid4().hex[:10]


def ensure_database(spark: SparkSession, name: str = DATABASE) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} COMMENT 'event analytics tables'")
    return name


def managed_sensor_table(spark: SparkSession, base: str, database: str = DATABASE) -> DataFrame:
    """Write all readings to a managed ORC table with a comment and properties, list it, read it back."""
    configure(spark)
    db = ensure_database(spark, database)
    name = f"sensor_readings_{_suffix()}"
    spark.sql(
        f"""CREATE TABLE {db}.{name} (sensor_id STRING, ts_ms BIGINT, vc INT, received_at TIMESTAMP)
            USING orc COMMENT 'water-level readings'
            TBLPROPERTIES ('feed' = 'sensor_readings', 'time_unit' = 'ms')"""
    )
    read_table(spark, base, "sensor_readings").write.insertInto(f"{db}.{name}")
    listed = {t.name for t in spark.catalog.listTables(db)}
    if name not in listed:
        raise RuntimeError(f"table {db}.{name} missing from the catalog listing")
    return spark.table(f"{db}.{name}")


MANAGED_SENSOR_TABLE_SQL = "SELECT sensor_id, ts_ms, vc, received_at FROM sensor_readings"


def partitioned_sensor_table(spark: SparkSession, base: str, database: str = DATABASE) -> DataFrame:
    """Maintain a reading table partitioned by (year, month) and return its partitions with sizes.

    Writes all readings, rewrites the first month with a dynamic overwrite
    (only that partition is replaced), adds and drops a partition by spec,
    and lists partitions.  Returns one row per partition with its readings.
    """
    configure(spark)
    db = ensure_database(spark, database)
    name = f"{db}.readings_by_month_{_suffix()}"
    spark.sql(
        f"""CREATE TABLE {name} (sensor_id STRING, ts_ms BIGINT, vc INT, received_at TIMESTAMP, year INT, month INT)
            USING parquet PARTITIONED BY (year, month)"""
    )
    instant = F.timestamp_millis(F.col("ts_ms"))
    readings = read_table(spark, base, "sensor_readings").select(
        "sensor_id", "ts_ms", "vc", "received_at", F.year(instant).alias("year"), F.month(instant).alias("month")
    )
    readings.write.insertInto(name)

    first = readings.agg(F.min(F.struct("year", "month")).alias("m")).collect()[0].m
    if first is not None:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            readings.where((F.col("year") == first.year) & (F.col("month") == first.month)).write.insertInto(
                name, overwrite=True
            )
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (year = 1970, month = 1)")
    listed = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    if "year=1970/month=1" not in listed:
        raise RuntimeError("added partition missing from the listing")
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (year = 1970, month = 1)")
    return spark.table(name).groupBy("year", "month").agg(F.count(F.lit(1)).alias("readings"))


PARTITIONED_SENSOR_TABLE_SQL = """
SELECT CAST(year(make_timestamp(ts_ms * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts_ms * 1000)) AS INTEGER) AS month, count(*) AS readings
FROM sensor_readings GROUP BY ALL
"""


def stored_view_ops(spark: SparkSession, base: str, database: str = DATABASE) -> DataFrame:
    """Create, alter, rename, look up, list and drop stored views over the readings.

    Returns the contents of the final (altered and renamed) view: readings
    and highest level per sensor.
    """
    configure(spark)
    db = ensure_database(spark, database)
    s = _suffix()
    source = f"parquet.`{table_path(base, 'sensor_readings')}`"
    spark.sql(f"CREATE VIEW {db}.sensor_counts_{s} AS SELECT sensor_id, count(*) AS readings FROM {source} GROUP BY sensor_id")
    spark.sql(
        f"""ALTER VIEW {db}.sensor_counts_{s} AS
            SELECT sensor_id, count(*) AS readings, max(vc) AS max_vc FROM {source} GROUP BY sensor_id"""
    )
    spark.sql(f"ALTER VIEW {db}.sensor_counts_{s} RENAME TO {db}.sensor_stats_{s}")
    views = {r.viewName for r in spark.sql(f"SHOW VIEWS IN {db} LIKE 'sensor_*_{s}'").collect()}
    if views != {f"sensor_stats_{s}"} or not spark.catalog.tableExists(f"{db}.sensor_stats_{s}"):
        raise RuntimeError(f"unexpected views {views}")
    spark.sql(f"CREATE VIEW {db}.scratch_{s} AS SELECT 1 AS one")
    spark.sql(f"DROP VIEW {db}.scratch_{s}")
    return spark.table(f"{db}.sensor_stats_{s}")


STORED_VIEW_OPS_SQL = "SELECT sensor_id, count(*) AS readings, max(vc) AS max_vc FROM sensor_readings GROUP BY sensor_id"


def named_function_ops(spark: SparkSession, base: str, database: str = DATABASE) -> DataFrame:
    """Create, alter, look up, list and drop named SQL functions, and use one over the readings.

    Returns every reading with the level band computed by the stored function.
    """
    configure(spark)
    db = ensure_database(spark, database)
    s = _suffix()
    fn = f"{db}.level_band_{s}"
    spark.sql(f"CREATE FUNCTION {fn}(level INT) RETURNS STRING RETURN CASE WHEN level > 10 THEN 'high' ELSE 'low' END")
    spark.sql(
        f"""CREATE OR REPLACE FUNCTION {fn}(level INT) RETURNS STRING
            RETURN CASE WHEN level IS NULL THEN 'unknown' WHEN level < 0 THEN 'fault'
                        WHEN level > 500 THEN 'flood' WHEN level > 10 THEN 'high' ELSE 'low' END"""
    )
    if not spark.catalog.functionExists(fn):
        raise RuntimeError(f"function {fn} not found")
    listed = {f.name for f in spark.catalog.listFunctions(db)}
    if f"level_band_{s}" not in listed:
        raise RuntimeError("function missing from the listing")
    spark.sql(f"CREATE FUNCTION {db}.scratch_{s}(x INT) RETURNS INT RETURN x + 1")
    spark.sql(f"DROP FUNCTION {db}.scratch_{s}")
    source = f"parquet.`{table_path(base, 'sensor_readings')}`"
    return spark.sql(f"SELECT sensor_id, ts_ms, vc, {fn}(vc) AS band FROM {source}")


NAMED_FUNCTION_OPS_SQL = """
SELECT sensor_id, ts_ms, vc, CASE WHEN vc IS NULL THEN 'unknown' WHEN vc < 0 THEN 'fault'
       WHEN vc > 500 THEN 'flood' WHEN vc > 10 THEN 'high' ELSE 'low' END AS band
FROM sensor_readings
"""


def behavior_insert_into(spark: SparkSession, base: str, database: str = DATABASE) -> DataFrame:
    """Two queries feed one registered table: SQL inserts page views, the DataFrame API purchases."""
    configure(spark)
    db = ensure_database(spark, database)
    s = _suffix()
    target = f"{db}.shop_actions_{s}"
    spark.sql(f"CREATE TABLE {target} (user_id BIGINT, item_id BIGINT, behavior STRING, ts_s BIGINT) USING parquet")
    log = read_table(spark, base, "user_behavior")
    log.createOrReplaceTempView(f"shop_log_{s}")
    spark.sql(
        f"INSERT INTO {target} SELECT user_id, item_id, behavior, ts_s FROM shop_log_{s} WHERE behavior = 'pv'"
    )
    log.where(F.col("behavior") == "buy").select("user_id", "item_id", "behavior", "ts_s").write.insertInto(target)
    spark.catalog.dropTempView(f"shop_log_{s}")
    return spark.table(target)


BEHAVIOR_INSERT_INTO_SQL = (
    "SELECT user_id, item_id, behavior, ts_s FROM user_behavior WHERE behavior = 'pv' OR behavior = 'buy'"
)
