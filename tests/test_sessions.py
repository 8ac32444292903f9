"""Sessions by silence, also when sorts spill to disk."""

import functools

import pytest
from conftest import assert_same_bag
from pyspark.sql import functions as F

from chronoframe.operators.joins import session_ids
from chronoframe.operators.running import with_time_buckets
from chronoframe.plans import orders, sensors, shop
from chronoframe.session import session_setting, work_dir


SPILL = ["spark.sql.windowExec.buffer.spill.threshold", "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold"]


@pytest.mark.parametrize("job", [shop.user_session_stats, orders.order_receipt_match, sensors.sensor_ttl_last_value])
def test_rows_do_not_change_when_sorts_spill(spark, sf001, job):
    normal = sorted(map(str, job(spark, sf001).collect()))
    few = session_setting(spark, "spark.sql.shuffle.partitions", "4")
    with session_setting(spark, SPILL[0], "64"), session_setting(spark, SPILL[1], "64"), few:
        assert sorted(map(str, job(spark, sf001).collect())) == normal


def test_equal_readings_at_a_break(spark):
    """Made-up readings: two equal ones follow a long silence, so only the second remembers the first."""
    base = work_dir(spark, "readings")
    rows = [("a", 1000, 50, 0), ("a", 2000, 60, 30), ("a", 2000, 60, 30), ("a", 3000, 5, 31)]
    readings = spark.createDataFrame(rows, "sensor_id string, ts_ms long, vc int, s long")
    readings.select("sensor_id", "ts_ms", "vc", F.timestamp_seconds("s").alias("received_at")).write.parquet(f"{base}/sensor_readings.parquet")
    found = sensors.sensor_ttl_last_value(spark, base).orderBy("received_at", F.col("remembered").asc_nulls_first()).collect()
    assert [r["remembered"] for r in found] == [None, None, 60, 60]


def test_shop_sessions_equal_sql(spark, sf001):
    assert assert_same_bag(shop.user_session_stats(spark, sf001), sf001, shop.USER_SESSION_STATS_SQL)


def test_sensor_sessions_equal_sql(spark, sf001, odd):
    for base in sf001, odd:
        found = sensors.sensor_online_sessions(spark, base)
        assert assert_same_bag(found, base, sensors.SENSOR_ONLINE_SESSIONS_SQL)


def _readings(spark, rows):
    """A folder of made-up readings: sensor and arrival second."""
    base = work_dir(spark, "readings")
    readings = spark.createDataFrame(rows, "sensor_id string, s double").select(
        "sensor_id", F.lit(0).cast("long").alias("ts_ms"), F.lit(1).alias("vc"), F.timestamp_seconds("s").alias("received_at")
    )
    readings.coalesce(1).write.parquet(f"{base}/sensor_readings.parquet")
    return base


def test_long_sensor_sessions_cut_into_blocks_and_buckets(spark, monkeypatch):
    """The busiest ten seconds lie across the end of a block of windows, and buckets cut the session."""
    steady = [("a", float(s)) for s in range(6000, 14000, 4)]
    busy = [("a", s) for s in (9996.5, 9997.5, 9998.5, 9999.5, 10000.5, 10001.5, 10002.5, 10002.5, 10003.5)]
    rows = [*steady, *busy, *steady[:3], ("b", 5.0), ("b", 10.0), ("b", 15.5)]
    base = _readings(spark, rows)
    part = f"{base}/sensor_readings.parquet/*.parquet"
    sql = sensors.SENSOR_ONLINE_SESSIONS_SQL.replace("FROM sensor_readings", f"FROM read_parquet('{part}')")
    assert assert_same_bag(sensors.sensor_online_sessions(spark, base), base, sql) == 3
    small = functools.partial(with_time_buckets, rows_per_bucket=50)
    monkeypatch.setattr(sensors, "with_time_buckets", small)
    assert assert_same_bag(sensors.sensor_online_sessions(spark, base), base, sql) == 3


def test_readings_without_sensor_or_arrival(spark):
    rows = [(None, 1.0), (None, 2.0), ("a", None), ("a", None), ("a", 3.0)]
    found = sensors.sensor_online_sessions(spark, _readings(spark, rows)).collect()
    counts = {(r["sensor_id"], r["session_start"] is None, r["readings"], r["peak_readings"]) for r in found}
    assert counts == {(None, False, 2, 2), ("a", True, 2, 10), ("a", False, 1, 1)}


def test_session_scans_share_one_shuffle(spark):
    """Keys that fit one bucket need no summary of their buckets, and both scans read the same shuffle."""
    rows = spark.createDataFrame([("a", 1), ("a", 5), ("a", 50), ("b", 7)], "k string, t long")
    bucketed = with_time_buckets(rows.withColumn("at", F.timestamp_seconds("t")), ["k"], "at")
    found = session_ids(bucketed, "k", "t", 10, with_bounds=False, bucket="time_bucket")
    sessions = found.groupBy("k", "time_bucket", "session_no").count()
    assert sorted(map(tuple, sessions.collect())) == [("a", 0, 1, 2), ("a", 0, 2, 1), ("b", 0, 1, 1)]
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    rows_moved = [x for x in plan.split("== Initial Plan ==")[0].splitlines() if "Exchange hashpartitioning(k" in x]
    assert len(rows_moved) == 1, plan
