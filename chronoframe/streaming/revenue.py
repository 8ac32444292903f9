"""Turnover per currency and hour from two streams: orders, and the exchange rates they are converted with.

An order takes the rate in force when it was placed, but that rate may arrive
later than the order, or be corrected.  So orders and rate versions both stay
in state.  A new order updates its hour; a new rate updates the hours of the
orders that it applies to, up to the next version.

The orders of a currency are dealt over several shards, each with all rates of
the currency, so that one currency with most of the orders is still spread.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from chronoframe.session import session_setting, ship_package, state_partitions

HOUR = 3_600_000_000
RESULT = "currency string, hour_start timestamp, shard int, version bigint, orders bigint, unrated bigint, revenue decimal(38,4)"


def converted(times: list[int], orders: list[int], prices: list[Decimal | None], rates: list[tuple[int, Decimal]]) -> tuple[int, int, Decimal | None]:
    """Orders, orders without a rate, and exact revenue of the rest.

    Orders placed at one time are given as their number and summed price;
    ``rates`` has (time, rate) in order of time.
    """
    starts = [at for at, _ in rates]
    unrated, revenue = 0, None
    with localcontext(prec=80):
        for at, count, price in zip(times, orders, prices, strict=True):
            version = bisect_right(starts, at)
            if not version:
                unrated += count
            elif price is not None:
                revenue = (revenue or 0) + price * rates[version - 1][1]
    return sum(orders), unrated, revenue


class RevenueLedger(StatefulProcessor):
    """State of one shard of a currency: its orders by hour, and all rate versions."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rates = handle.getMapState("rates", "at bigint", "line_no bigint, rate decimal(32,2)")
        self.hours = handle.getMapState("hours", "hour bigint", "times array<bigint>, orders array<bigint>, prices array<decimal(38,2)>")
        self.version = handle.getValueState("version", "number bigint")

    def handleInputRows(self, key: Any, rows: Iterator, timerValues: Any) -> Iterator:
        import pandas as pd

        new_rates: set[int] = set()
        new_orders: dict[int, dict[int, tuple[int, Decimal | None]]] = {}
        for part in rows:
            for at, line_no, amount in part.loc[part["is_rate"], ["at", "line_no", "amount"]].itertuples(index=False):
                known = self.rates.getValue((at,)) if self.rates.containsKey((at,)) else None
                if known is None or known[0] < line_no:
                    self.rates.updateValue((at,), (int(line_no), amount))
                    new_rates.add(at)
            for at, amount in part.loc[~part["is_rate"], ["at", "amount"]].itertuples(index=False):
                hour = new_orders.setdefault(at // HOUR, {})
                hour[at] = self.added(hour.get(at, (0, None)), 1, amount)

        for hour, placed in new_orders.items():
            if self.hours.containsKey((hour,)):
                for at, count, price in zip(*self.hours.getValue((hour,)), strict=True):
                    placed[at] = self.added(placed.get(at, (0, None)), count, price)
            times = sorted(placed)
            self.hours.updateValue((hour,), (times, [placed[t][0] for t in times], [placed[t][1] for t in times]))

        rates = sorted((k[0], v[1]) for k, v in self.rates.iterator())
        changed = set(new_orders)
        if new_rates:
            ends = {at: following for (at, _), (following, _) in zip(rates, [*rates[1:], (None, None)], strict=True)}
            spans = [(at, ends[at]) for at in new_rates]
            for (hour,) in list(self.hours.keys()):
                if any((hour + 1) * HOUR > at and (end is None or hour * HOUR < end) for at, end in spans):
                    changed.add(hour)
        if not changed:
            return
        number = (self.version.get()[0] if self.version.exists() else 0) + 1
        self.version.update((number,))
        found = [converted(*self.hours.getValue((hour,)), rates) for hour in sorted(changed)]
        yield pd.DataFrame(
            {
                "currency": key[0],
                "hour_start": pd.to_datetime([hour * HOUR for hour in sorted(changed)], unit="us"),
                "shard": key[1],
                "version": number,
                "orders": [f[0] for f in found],
                "unrated": [f[1] for f in found],
                "revenue": [f[2] for f in found],
            }
        )

    @staticmethod
    def added(held: tuple[int, Decimal | None], count: int, price: Decimal | None) -> tuple[int, Decimal | None]:
        with localcontext(prec=80):
            return held[0] + count, held[1] if price is None or price != price else price + (held[1] or 0)

    def close(self) -> None:
        pass


def revenue_changes(orders: DataFrame, rates: DataFrame, shards: int = 8) -> DataFrame:
    """New figures of every (currency, hour, shard) that a batch changes; larger versions replace smaller ones."""
    placed = orders.select(
        "currency",
        F.pmod(F.xxhash64("order_id"), F.lit(shards)).cast("int").alias("shard"),
        F.lit(False).alias("is_rate"),
        F.unix_micros("order_time").alias("at"),
        F.lit(0).cast("bigint").alias("line_no"),
        F.col("price").alias("amount"),
    )
    versions = rates.select(
        "currency",
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.lit(True).alias("is_rate"),
        F.unix_micros("update_time").alias("at"),
        "line_no",
        F.col("rate").alias("amount"),
    )
    return placed.unionByName(versions).groupBy("currency", "shard").transformWithStateInPandas(RevenueLedger(), RESULT, "append", "none")


def run_revenue(orders: DataFrame, rates: DataFrame, out_dir: str, checkpoint_dir: str, shards: int = 8) -> None:
    """Take all orders and rates not yet seen by the checkpoint, and append the changed figures to ``out_dir``."""
    spark = orders.sparkSession
    ship_package(spark)
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", state_partitions(spark)),
        session_setting(spark, "spark.sql.streaming.stateStore.providerClass", provider),
    ):
        query = (
            revenue_changes(orders, rates, shards)
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def current_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per currency and hour, from the latest figures of every shard."""
    figures = F.max(F.struct("version", "orders", "unrated", "revenue")).alias("f")
    latest = spark.read.schema(RESULT).parquet(out_dir).groupBy("currency", "hour_start", "shard").agg(figures)
    return latest.groupBy("currency", "hour_start").agg(
        F.sum("f.orders").alias("orders"), F.sum("f.unrated").alias("unrated"), F.sum("f.revenue").cast("decimal(38,4)").alias("revenue")
    )
