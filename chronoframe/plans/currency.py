"""Currency conversion: each order takes the exchange rate in force at its order time.

Rates form a versioned table keyed by currency; the version at or before
the order time with the latest ``update_time`` applies, and a correction
line (larger ``line_no``) wins over an earlier line with the same time.
The rate table is small and shared by all orders, so its validity
intervals are broadcast (after a size check) and orders are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.operators.joins import asof_join
from chronoframe.session import configure, work_dir
from chronoframe.sources.tables import read_table, stream_feed
from chronoframe.streaming.revenue import current_revenue, run_revenue


def _with_rates(spark: SparkSession, base: str, how: str) -> DataFrame:
    configure(spark)
    orders = read_table(spark, base, "currency_orders")
    rates = read_table(spark, base, "rate_history")
    return asof_join(
        orders, rates, ["currency"], F.col("order_time"), F.col("update_time"), [F.col("line_no")],
        {"rate": F.col("rate")}, how=how, small_versions=True,
    )


def currency_order_rates(spark: SparkSession, base: str) -> DataFrame:
    """Each order with the rate in force at its order time (null when none)."""
    return _with_rates(spark, base, "left").select("order_id", "price", "currency", "order_time", "rate")


CURRENCY_ORDER_RATES_SQL = """
SELECT o.order_id, o.price, o.currency, o.order_time,
       (SELECT r.rate FROM rate_history r WHERE r.currency = o.currency AND r.update_time <= o.order_time
        ORDER BY r.update_time DESC, r.line_no DESC LIMIT 1) AS rate
FROM currency_orders o
"""


def currency_order_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Orders converted with the rate in force (exact decimal ``price * rate``); orders without a rate drop out."""
    return _with_rates(spark, base, "inner").select(
        "order_id", "currency", "order_time", "rate", (F.col("price") * F.col("rate")).cast("decimal(38,4)").alias("amount")
    )


CURRENCY_ORDER_AMOUNTS_SQL = """
SELECT order_id, currency, order_time, rate, CAST(price * rate AS DECIMAL(38,4)) AS amount FROM (
""" + CURRENCY_ORDER_RATES_SQL + ") WHERE rate IS NOT NULL"


def hourly_currency_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Turnover per currency and hour, each order at the rate in force when it was placed, from two streams."""
    configure(spark)
    out, checkpoint = work_dir(spark, "currency-revenue"), work_dir(spark, "currency-revenue-checkpoint")
    run_revenue(stream_feed(spark, base, "currency_orders"), stream_feed(spark, base, "rate_history"), out, checkpoint)
    return current_revenue(spark, out)


HOURLY_CURRENCY_REVENUE_SQL = """
SELECT currency, date_trunc('hour', order_time) AS hour_start, count(*) AS orders,
       count(*) FILTER (WHERE rate IS NULL) AS unrated, sum(CAST(price * rate AS DECIMAL(38,4))) AS revenue
FROM (
""" + CURRENCY_ORDER_RATES_SQL + ") GROUP BY ALL"
