"""Streams whose current totals survive a restart and don't depend on the order of arrival."""

import pytest
from conftest import assert_same_bag
from pyspark.sql import functions as F

from chronoframe.plans import currency, orders, sensors
from chronoframe.session import work_dir
from chronoframe.sources.tables import read_table, stream_feed
from chronoframe.streaming.ledgers import (
    LEVEL_COLUMNS,
    PAYMENT_COLUMNS,
    level_counts,
    level_profiles,
    payment_totals,
    read_ledger,
    update_ledger,
    payment_statuses,
)
from chronoframe.streaming.revenue import current_revenue, run_revenue


def arrivals(spark, base, names, parts=3):
    """A folder that gets a part of every table at each step; parts and rows are in no particular order."""
    folder = work_dir(spark, "arrivals")
    for part in range(parts):
        for i, name in enumerate(names):
            table = read_table(spark, base, name)
            chosen = F.pmod(F.xxhash64(*table.columns, F.lit(i)), F.lit(parts)) == part
            table.where(chosen).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        yield folder


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (currency.hourly_currency_revenue, currency.HOURLY_CURRENCY_REVENUE_SQL),
        (orders.payment_reconciliation, orders.PAYMENT_RECONCILIATION_SQL),
        (sensors.sensor_level_profile, sensors.SENSOR_LEVEL_PROFILE_SQL),
    ],
)
def test_jobs_equal_sql(spark, sf001, odd, job, sql):
    assert assert_same_bag(job(spark, sf001), sf001, sql)
    assert_same_bag(job(spark, odd), odd, sql)


def test_revenue_is_corrected_when_rates_arrive_late(spark, sf0001):
    out, checkpoint = work_dir(spark, "revenue"), work_dir(spark, "revenue-checkpoint")
    for base in arrivals(spark, sf0001, ["currency_orders", "rate_history"]):
        run_revenue(stream_feed(spark, base, "currency_orders"), stream_feed(spark, base, "rate_history"), out, checkpoint, shards=2)
    assert_same_bag(current_revenue(spark, out), sf0001, currency.HOURLY_CURRENCY_REVENUE_SQL)


def test_payment_ledger_survives_restarts(spark, sf0001):
    checkpoint = work_dir(spark, "payments")
    for base in arrivals(spark, sf0001, ["order_log", "receipt_log"]):
        update_ledger(payment_totals(stream_feed(spark, base, "order_log"), stream_feed(spark, base, "receipt_log")), checkpoint)
    assert_same_bag(payment_statuses(read_ledger(spark, checkpoint, PAYMENT_COLUMNS)), sf0001, orders.PAYMENT_RECONCILIATION_SQL)


def test_level_profiles_survive_restarts(spark, sf0001):
    checkpoint = work_dir(spark, "levels")
    for base in arrivals(spark, sf0001, ["sensor_readings"]):
        update_ledger(level_counts(stream_feed(spark, base, "sensor_readings")), checkpoint)
    assert_same_bag(level_profiles(read_ledger(spark, checkpoint, LEVEL_COLUMNS)), sf0001, sensors.SENSOR_LEVEL_PROFILE_SQL)
