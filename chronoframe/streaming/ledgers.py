"""Current totals per key, kept in a query's checkpointed aggregation state.

Counts, sums and extremes don't depend on the order in which rows arrive, so
a late row simply updates its key.  A restart on the same checkpoint folder
carries on after the last committed batch: no row is missed or counted twice.
The state itself is the ledger and can be read back as a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.session import session_setting, state_partitions


def update_ledger(totals: DataFrame, checkpoint_dir: str) -> None:
    """Take all input not yet seen by the checkpoint into the state of the streaming aggregation ``totals``."""
    with session_setting(totals.sparkSession, "spark.sql.shuffle.partitions", state_partitions(totals.sparkSession)):
        query = (
            totals.writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def read_ledger(spark: SparkSession, checkpoint_dir: str, columns: Sequence[str]) -> DataFrame:
    """Keys and current totals held in the saved state of :func:`update_ledger`.

    The state names totals by their function, so ``columns`` gives the names of all keys and totals in order.
    No function may occur twice in ``totals``.
    """
    return spark.read.format("statestore").load(checkpoint_dir).select("key.*", "value.*").toDF(*columns)


PAYMENT_COLUMNS = ["tx_id", "side", "n_rows", "first_ts_s"]
LEVEL_COLUMNS = ["sensor_id", "vc", "readings"]


def payment_totals(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per transaction and side (``order`` or ``receipt``), the number of rows and the earliest time."""
    sides = [rows.select("tx_id", F.lit(side).alias("side"), "ts_s") for side, rows in (("order", orders), ("receipt", receipts))]
    return sides[0].unionByName(sides[1]).where("tx_id != ''").groupBy("tx_id", "side").agg(F.count(F.lit(1)), F.min("ts_s"))


def payment_statuses(ledger: DataFrame) -> DataFrame:
    """One row per transaction: what each side has, and which side is still missing, if any."""
    order, receipt = F.col("side") == "order", F.col("side") == "receipt"
    both = ledger.groupBy("tx_id").agg(
        F.coalesce(F.sum(F.when(order, F.col("n_rows"))), F.lit(0)).alias("order_events"),
        F.coalesce(F.sum(F.when(receipt, F.col("n_rows"))), F.lit(0)).alias("receipts"),
        F.min(F.when(order, F.col("first_ts_s"))).alias("first_order_ts_s"),
        F.min(F.when(receipt, F.col("first_ts_s"))).alias("first_receipt_ts_s"),
    )
    status = F.when(F.col("receipts") == 0, "no_receipt").when(F.col("order_events") == 0, "no_order").otherwise("matched")
    return both.withColumn("status", status)


def level_counts(readings: DataFrame) -> DataFrame:
    """How often each sensor has reported each level; a busy sensor is spread over its levels."""
    return readings.where("vc is not null").groupBy("sensor_id", "vc").agg(F.count(F.lit(1)).alias("readings"))


def level_profiles(counts: DataFrame, top: int = 3) -> DataFrame:
    """Readings, mean level, highest levels (equal ones repeated) and histogram of each sensor."""
    entries = F.sort_array(F.collect_list(F.struct("vc", "readings")))
    highest = F.slice(
        F.flatten(
            F.transform(
                F.slice(F.reverse("histogram"), 1, top),
                lambda e: F.array_repeat(e["vc"], F.least(e["readings"], F.lit(top)).cast("int")),
            )
        ),
        1,
        top,
    )
    total = F.sum("readings")
    return (
        counts.groupBy("sensor_id")
        .agg(
            total.alias("readings"),
            (F.sum(F.col("vc") * F.col("readings")) / total).alias("avg_vc"),
            entries.alias("histogram"),
        )
        .select("sensor_id", "readings", "avg_vc", highest.alias("top_vc"), "histogram")
    )
