"""Windows that give a first result, and give it again for every reading that comes late.

A window's first result is due once the watermark (largest time of any sensor
so far, less ``delay``) passes its end.  For ``lateness`` longer, each late
reading corrects it; readings later than that are put aside as lost.  Only
windows that can still change stay in state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.operators.windows import window_bounds
from chronoframe.streaming.arrivals import BatchTables, Progress, advance, run_batches, with_earlier_top

COUNTS = ["first_readings", "corrections", "vc_sum"]
WINDOWS = (
    "sensor_id string, w bigint, first_readings bigint, corrections bigint, vc_sum bigint, received_at timestamp, "
    "is_due boolean, is_result boolean, is_open boolean"
)
LOST = "sensor_id string, w bigint, ts_ms bigint, vc int, received_at timestamp"


def reached(top: Column, time: Column) -> Column:
    return F.coalesce(top >= time, F.lit(False))


def run_corrections(readings: DataFrame, root: str, size: int = 10_000, delay: int = 3_000, lateness: int = 2_000) -> None:
    """Take new readings into the tables ``windows`` and ``lost`` under ``root``.

    ``w`` numbers windows by their end, in units of ``size`` milliseconds.
    """
    due = F.col("w") * size + delay

    def step(batch: DataFrame, tables: BatchTables) -> Progress:
        progress = advance(batch, "ts_ms", tables.progress)
        timed = with_earlier_top(batch, "ts_ms", tables.progress).withColumn("w", F.floor(F.col("ts_ms") / size) + 1)
        is_late, is_lost = reached(F.col("earlier_top"), due), reached(F.col("earlier_top"), due + lateness)
        tables.write("lost", timed.where(is_lost).select("sensor_id", "w", "ts_ms", "vc", "received_at"))

        counted = timed.where(~is_lost).select(
            "sensor_id", "w", "ts_ms", "received_at", is_late.alias("is_late"),
            F.when(is_late, 0).otherwise(1).cast("bigint").alias("first_readings"),
            F.when(is_late, 1).otherwise(0).cast("bigint").alias("corrections"),
            F.col("vc").cast("bigint").alias("vc_sum"),
        )
        keys = ["sensor_id", "w"]
        held = tables.read("windows", WINDOWS, last=True).where("is_open").select(*keys, *COUNTS, "is_due")
        on_time = counted.where("not is_late").select(*keys, *COUNTS, F.lit(False).alias("is_due"))
        before = on_time.unionByName(held).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("is_due").alias("was_due"))

        steps = before.unionByName(counted.where("is_late").drop("is_late"), allowMissingColumns=True)
        order = Window.partitionBy(*keys).orderBy("received_at", "ts_ms", "vc_sum")
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        is_due = reached(F.lit(progress.earlier_top), due)
        can_change = ~reached(F.lit(progress.earlier_top), due + lateness)
        windows = steps.select(
            *keys, *[F.sum(c).over(so_far).alias(c) for c in COUNTS], "received_at", is_due.alias("is_due"),
            (F.col("received_at").isNotNull() | (is_due & ~F.col("was_due"))).alias("is_result"),
            (F.lead("w").over(order).isNull() & can_change).alias("is_open"),
        )
        tables.write("windows", windows.where("is_result or is_open"))
        return progress

    run_batches(readings, root, step)


def window_results(spark: SparkSession, root: str) -> DataFrame:
    """Every result given so far: the first one of a window, then one per correction."""
    return BatchTables(spark, root).read("windows", WINDOWS).where("is_result").select("sensor_id", "w", *COUNTS, "received_at")


def lost_readings(spark: SparkSession, root: str) -> DataFrame:
    return BatchTables(spark, root).read("lost", LOST)


def current_windows(spark: SparkSession, root: str, size: int = 10_000) -> DataFrame:
    """One row per sensor and window with any reading: what was counted at first, corrected and lost."""
    counts = F.struct((F.col("first_readings") + F.col("corrections")).alias("readings"), *COUNTS)
    seen = BatchTables(spark, root).read("windows", WINDOWS).select("sensor_id", "w", counts.alias("c"), F.lit(0).alias("lost"))
    lost = lost_readings(spark, root).select("sensor_id", "w", F.lit(1).alias("lost"))
    found = seen.unionByName(lost, allowMissingColumns=True).groupBy("sensor_id", "w").agg(F.max("c").alias("c"), F.sum("lost").alias("lost"))
    first, corrections = (F.coalesce(f"c.{c}", F.lit(0)).alias(c) for c in COUNTS[:2])
    return found.select("sensor_id", *window_bounds(F.col("w"), size, size, 0.001), first, corrections, "lost", "c.vc_sum")
