"""Tables that are loaded day by day, where a repeated load changes nothing.

``replace_days`` suits tables of events: a load replaces the partitions of its
days.  ``merge_load`` suits tables of current records: every load writes a new
snapshot beside the old one, and counts only once it stands in the log of
finished loads.  A load that breaks off halfway is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOADS = "load string, snapshot string, inserted bigint, changed bigint, unchanged bigint, table_rows bigint"


def open_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, which is made empty if there is none."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def replace_days(rows: DataFrame, path: str, day: str = "day") -> None:
    """Write ``rows`` in place of all earlier rows of the same days; other days stay as they are.

    A day without any row in ``rows`` isn't touched.  Each day is written by as
    many tasks as hold its rows.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)


def finished_loads(spark: SparkSession, root: str) -> DataFrame:
    return open_table(spark, f"{root}/loads", LOADS)


def merge_load(updates: DataFrame, key: str, load: str, root: str) -> None:
    """Put ``updates``, one row per ``key``, into the keyed table under ``root``.

    Loads go by name, in rising order; one that is finished already is left
    out.  A row replaces the whole record of its key.  The log tells for each
    load how many records were new, changed and unchanged.
    """
    spark = updates.sparkSession
    before = {r["load"]: r["snapshot"] for r in finished_loads(spark, root).select("load", "snapshot").collect()}
    if load in before:
        return
    fields = [c for c in updates.columns if c != key]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in updates.schema)
    old = spark.read.schema(schema).parquet(before[max(before)]) if before else spark.createDataFrame([], schema)
    old, new = (side.select(key, F.struct(*fields).alias(name)) for side, name in ((old, "old"), (updates, "new")))
    outcome = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("changed")
    )
    merged = old.join(new, key, "full").select(key, F.coalesce("new", "old").alias("r"), outcome.alias("_outcome"))
    snapshot = f"{root}/snapshots/{uuid.uuid4().hex}"
    merged.select(key, "r.*", "_outcome").write.parquet(snapshot)
    counts = [F.count(F.when(F.col("_outcome") == o, 1)).alias(o) for o in ("inserted", "changed", "unchanged")]
    done = spark.read.parquet(snapshot).agg(*counts, F.count(F.lit(1)).alias("table_rows"))
    log = done.select(F.lit(load).alias("load"), F.lit(snapshot).alias("snapshot"), "*")
    log.coalesce(1).write.mode("append").parquet(f"{root}/loads")


def merged_table(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table after its last finished load."""
    last = finished_loads(spark, root).agg(F.max_by("snapshot", "load")).first()[0]
    return spark.read.parquet(last).drop("_outcome")
