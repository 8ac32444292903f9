"""Key-value publishing: a hash of fields to values, last write wins.

Each publish writes a complete new snapshot folder of ``(field, value)``
rows; readers take the newest snapshot, so a half-written publish is never
visible and no row-by-row client runs inside tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_hash(df: DataFrame, path: str, field: str, value: str) -> None:
    """Write ``df`` as one hash snapshot: one row per field (fields must be unique)."""
    df.select(F.col(field).cast("string").alias("field"), F.col(value).cast("string").alias("value")) \
        .write.mode("errorifexists").parquet(path)


def read_hash(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def upsert_snapshot(previous: DataFrame | None, updates: DataFrame, key: str, order: str) -> DataFrame:
    """New snapshot of a keyed table: per key the row with the largest ``order`` wins.

    ``previous`` is the last snapshot (or None); both frames share a schema.
    """
    rows = updates if previous is None else previous.unionByName(updates)
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r")).select(key, "_r.*")
