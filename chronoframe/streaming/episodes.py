"""Unbroken runs of readings above an alarm level that is itself a stream.

A late reading can split or join runs, and so can a late alarm level.  Time is
therefore cut into buckets.  A batch computes the runs anew in the buckets that
its readings fall in or its levels apply to, and leaves all others alone.
Runs that reach the edge of a bucket are joined with their neighbours when the
episodes are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.session import bounded_broadcast
from chronoframe.streaming.arrivals import BatchTables, Progress, run_batches

READINGS = "sensor_id string, ts_ms bigint, vc int, bucket bigint, day bigint"
LEVELS = "at bigint, level bigint"
RUNS = "batch bigint, bucket bigint, sensor_id string, is_high boolean, start_ts_ms bigint, end_ts_ms bigint, readings bigint, peak_vc int, is_edge boolean"
RUN_COLUMNS = ["bucket", "sensor_id", "is_high", "start_ts_ms", "end_ts_ms", "readings", "peak_vc", "is_edge"]
DAY = 86_400_000


def levels_by_bucket(buckets: DataFrame, levels: DataFrame, width: int) -> DataFrame:
    """For each bucket, the alarm levels that apply in it: the last one before it, and all that start within it."""
    level = F.struct("at", "level", "is_new")
    latest = levels.groupBy("at").agg(F.max("level").alias("level"), F.max("is_new").alias("is_new"))
    both = buckets.select("bucket").unionByName(
        latest.select(F.floor(F.col("at") / (width * 1000)).alias("bucket"), level.alias("l")), allowMissingColumns=True
    )
    inside = both.groupBy("bucket").agg(F.collect_list("l").alias("inside"), F.max("l").alias("last"))
    before = F.max("last").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    return inside.select("bucket", F.concat("inside", F.array(before)).alias("levels"))


def high_runs(readings: DataFrame, levels: DataFrame) -> DataFrame:
    """Runs of high and of other readings per sensor and bucket; of the others, only those at a bucket's edge."""
    in_force = F.array_max(F.filter("levels", lambda e: e["at"] <= F.col("ts_ms") * 1000))["level"]
    keys = ["bucket", "sensor_id"]
    order = Window.partitionBy(*keys).orderBy("ts_ms", "vc")
    marked = readings.join(levels, "bucket").withColumn("is_high", F.col("vc") > F.coalesce(in_force, F.lit(0)))
    starts = (~F.col("is_high").eqNullSafe(F.lag("is_high").over(order))).cast("int")
    numbered = marked.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*keys, "run", "is_high").agg(
        F.min("ts_ms").alias("start_ts_ms"), F.max("ts_ms").alias("end_ts_ms"), F.count(F.lit(1)).alias("readings"), F.max("vc").alias("peak_vc")
    )
    is_edge = (F.col("run") == 1) | (F.col("run") == F.max("run").over(Window.partitionBy(*keys)))
    return runs.withColumn("is_edge", is_edge).where("is_high or is_edge")


def run_episodes(readings: DataFrame, levels: DataFrame, root: str, width: int = 600_000) -> None:
    """Take new ``readings`` and alarm ``levels`` (``effective_at``, ``level``) into the tables under ``root``.

    One task handles a sensor's readings of ``width`` milliseconds.
    """

    def step(batch: DataFrame, tables: BatchTables) -> Progress:
        bucket, day = F.floor(F.col("ts_ms") / width), F.floor(F.col("ts_ms") / DAY)
        new = batch.where("vc is not null").select("sensor_id", "ts_ms", "vc", bucket.alias("bucket"), day.alias("day"))
        tables.write("readings", new, "day")
        tables.write("levels", batch.where("level is not null").select("at", "level"))
        new, new_levels = tables.written("readings", READINGS), tables.written("levels", LEVELS)

        known = tables.read("levels", LEVELS).withColumn("is_new", F.lit(False)).unionByName(new_levels.withColumn("is_new", F.lit(True)))
        filled = tables.read("buckets", "bucket bigint, day bigint").withColumn("is_new", F.lit(False))
        reached = new.select("bucket", "day").distinct().withColumn("is_new", F.lit(True))
        buckets = filled.unionByName(reached).groupBy("bucket", "day").agg(F.max("is_new").alias("is_new"))
        changed = buckets.join(levels_by_bucket(buckets, known, width), "bucket").where(
            F.col("is_new") | F.exists("levels", lambda e: F.coalesce(e["is_new"], F.lit(False)))
        )
        changed = bounded_broadcast(changed.select("bucket", "day", "levels"))
        stored = tables.read("readings", READINGS).unionByName(new)
        runs = high_runs(stored.join(changed.select("bucket", "day"), ["bucket", "day"], "semi"), changed.select("bucket", "levels"))
        tables.write("runs", runs.select(F.lit(len(tables.finished)).cast("bigint").alias("batch"), *RUN_COLUMNS))
        tables.write("buckets", reached.select("bucket", "day"))
        return tables.progress

    rules = levels.select(F.unix_micros("effective_at").alias("at"), F.col("level").cast("bigint").alias("level"))
    rows = readings.select("sensor_id", "ts_ms", "vc").unionByName(rules, allowMissingColumns=True)
    run_batches(rows, root, step)


def current_episodes(spark: SparkSession, root: str) -> DataFrame:
    """One row per sensor and longest run of high readings."""
    runs = BatchTables(spark, root).read("runs", RUNS)
    latest = bounded_broadcast(runs.groupBy("bucket").agg(F.max("batch").alias("batch")))
    runs = runs.join(latest, ["bucket", "batch"])
    figures = ["start_ts_ms", "end_ts_ms", "readings", "peak_vc"]

    # Two runs of one bucket never belong together; runs of successive buckets do if both are high.
    order = Window.partitionBy("sensor_id").orderBy("bucket", "start_ts_ms", "end_ts_ms", "is_high")
    joins = F.col("is_high") & F.lag("is_high").over(order) & (F.lag("bucket").over(order) != F.col("bucket"))
    edges = runs.where("is_edge").withColumn("starts", (~F.coalesce(joins, F.lit(False))).cast("int"))
    numbered = edges.withColumn("episode", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.where("is_high").groupBy("sensor_id", "episode").agg(
        F.min("start_ts_ms").alias("start_ts_ms"), F.max("end_ts_ms").alias("end_ts_ms"), F.sum("readings").alias("readings"), F.max("peak_vc").alias("peak_vc")
    )
    return joined.select("sensor_id", *figures).unionByName(runs.where("is_high and not is_edge").select("sensor_id", *figures))
