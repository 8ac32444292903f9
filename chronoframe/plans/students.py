"""Student records kept as a changelog (``student_info``): current view and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.session import configure, work_dir
from chronoframe.sinks.daily import finished_loads, merge_load
from chronoframe.sinks.keyvalue import upsert_snapshot
from chronoframe.sources.tables import read_table


def _records(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "student_info")


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Current contents of a primary-key table: per key the row with the largest ``order``.

    ``max_by`` is a plain aggregate, so partial aggregation collapses a
    frequently updated key before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r")).select(key, "_r.*")


def latest_student_view(spark: SparkSession, base: str) -> DataFrame:
    """The latest record per student id; null fields of the latest record are kept."""
    return latest_per_key(_records(spark, base), "id", "updated_at").select(
        "id", "name", "age", "sex", "clazz", "updated_at"
    )


LATEST_STUDENT_VIEW_SQL = """
SELECT DISTINCT id, name, age, sex, clazz, updated_at FROM (
  SELECT *, max(updated_at) OVER (PARTITION BY id) AS mx FROM student_info) WHERE updated_at = mx
"""


def student_info_upsert(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Upsert records into a wide-column table keyed by id, attributes packed in one ``info`` family.

    Records without a class are dropped before writing.  Each run writes a
    new snapshot of the table (the previous snapshot unioned with the
    updates, last write per id winning) and returns it read back.
    """
    kept = _records(spark, base).where(F.col("clazz").isNotNull())
    packed = kept.select(
        "id", F.struct("name", "age", "sex", "clazz").alias("info"), "updated_at"
    )
    snapshot = upsert_snapshot(None, packed, "id", "updated_at")
    path = table_path or work_dir(spark, "student-table")
    snapshot.select("id", "info", "updated_at").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("id", "info")


STUDENT_INFO_UPSERT_SQL = """
SELECT DISTINCT id, {'name': name, 'age': age, 'sex': sex, 'clazz': clazz} AS info FROM (
  SELECT *, max(updated_at) OVER (PARTITION BY id) AS mx FROM student_info WHERE clazz IS NOT NULL)
WHERE updated_at = mx
"""


def merge_student_days(records: DataFrame, root: str) -> None:
    """Merge each day's records that have a class into the student table under ``root``, one load per day in order.

    Of several records of an id on one day, the last one counts.
    """
    fields = ["name", "age", "sex", "clazz"]
    kept = records.where(F.col("clazz").isNotNull()).withColumn("day", F.to_date("updated_at"))
    for (day,) in kept.select("day").distinct().orderBy("day").collect():
        last = F.max(F.struct("updated_at", *fields)).alias("r")
        merge_load(kept.where(F.col("day") == day).groupBy("id").agg(last).select("id", *[f"r.{f}" for f in fields]), "id", str(day), root)


def student_daily_merge(spark: SparkSession, base: str) -> DataFrame:
    """What each daily load into the student table inserted, changed and left as it was."""
    records, root = _records(spark, base), work_dir(spark, "student-merges")
    merge_student_days(records, root)
    return finished_loads(spark, root).select(F.col("load").cast("date").alias("day"), "inserted", "changed", "unchanged", "table_rows")


STUDENT_DAILY_MERGE_SQL = """
WITH d AS (SELECT *, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM student_info WHERE clazz IS NOT NULL),
l AS (SELECT DISTINCT ON (id, day) id, day, {'n': name, 'a': age, 's': sex, 'c': clazz} AS r FROM d
      ORDER BY id, day, updated_at DESC, name DESC NULLS LAST, age DESC NULLS LAST, sex DESC NULLS LAST, clazz DESC),
p AS (SELECT *, lag(r) OVER (PARTITION BY id ORDER BY day) AS before, row_number() OVER (PARTITION BY id ORDER BY day) AS k FROM l)
SELECT day, count(*) FILTER (WHERE k = 1) AS inserted,
       count(*) FILTER (WHERE k > 1 AND r IS DISTINCT FROM before) AS changed,
       count(*) FILTER (WHERE k > 1 AND r IS NOT DISTINCT FROM before) AS unchanged,
       CAST(sum(count(*) FILTER (WHERE k = 1)) OVER (ORDER BY day) AS BIGINT) AS table_rows
FROM p GROUP BY day
"""
