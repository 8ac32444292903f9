import pytest
from conftest import assert_same_bag

from chronoframe.plans import sensors as s

CASES = [
    (s.sensor_running_sum, s.SENSOR_RUNNING_SUM_SQL),
    (s.sensor_running_average, s.SENSOR_RUNNING_AVERAGE_SQL),
    (s.sensor_running_reduce, s.SENSOR_RUNNING_REDUCE_SQL),
    (s.sensor_running_max_first_row, s.SENSOR_RUNNING_MAX_FIRST_ROW_SQL),
    (s.sensor_running_max_row, s.SENSOR_RUNNING_MAX_ROW_SQL),
    (s.sensor_running_histogram, s.SENSOR_RUNNING_HISTOGRAM_SQL),
    (s.sensor_sum_changelog, s.SENSOR_SUM_CHANGELOG_SQL),
    (s.sensor_count_tumble, s.SENSOR_COUNT_TUMBLE_SQL),
    (s.sensor_count_slide, s.SENSOR_COUNT_SLIDE_SQL),
    (s.sensor_jump_alerts, s.SENSOR_JUMP_ALERTS_SQL),
    (s.sensor_ttl_last_value, s.SENSOR_TTL_LAST_VALUE_SQL),
    (s.sensor_keyed_timers, s.SENSOR_KEYED_TIMERS_SQL),
    (s.reading_lateness_tags, s.READING_LATENESS_TAGS_SQL),
    (s.late_sensor_readings, s.LATE_SENSOR_READINGS_SQL),
    (s.window_counts_with_lateness, s.WINDOW_COUNTS_WITH_LATENESS_SQL),
    (s.all_sensor_window_stats, s.ALL_SENSOR_WINDOW_STATS_SQL),
    (s.arrival_time_windows, s.ARRIVAL_TIME_WINDOWS_SQL),
    (s.sensor_window_reduce, s.SENSOR_WINDOW_REDUCE_SQL),
    (s.sensor_window_average, s.SENSOR_WINDOW_AVERAGE_SQL),
    (s.sensor_window_contents, s.SENSOR_WINDOW_CONTENTS_SQL),
    (s.window_top_levels, s.WINDOW_TOP_LEVELS_SQL),
    (s.filtered_group_sum, s.FILTERED_GROUP_SUM_SQL),
    (s.filtered_group_sum_api, s.FILTERED_GROUP_SUM_SQL),
    (s.sensor_top2_levels, s.SENSOR_TOP2_LEVELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert assert_same_bag(job(spark, base), base, sql) > 0


def test_changelog_applies_to_totals(spark, sf001):
    from collections import Counter

    from conftest import duck_rows, spark_rows

    applied = s.apply_changelog(s.sensor_sum_changelog(spark, sf001), "sensor_id", "reading_no", "vc_sum")
    want = duck_rows(sf001, "SELECT sensor_id, sum(vc) FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id")
    assert Counter(spark_rows(applied)) == Counter(want)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from collections import Counter

    from conftest import spark_rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Counter(spark_rows(s.sensor_ttl_last_value(spark, sf001)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = Counter(spark_rows(s.sensor_ttl_last_value(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and a


def test_prior_max_bucket_width_does_not_matter(spark, sf001):
    from collections import Counter

    from pyspark.sql import functions as F

    from conftest import spark_rows
    from chronoframe.operators.lateness import prior_max
    from chronoframe.sources.tables import read_table

    readings = read_table(spark, sf001, "sensor_readings")
    fine = prior_max(readings, "received_at", {"m": F.col("ts_ms")}, bucket_seconds=60)
    adaptive = prior_max(readings, "received_at", {"m": F.col("ts_ms")})
    assert Counter(spark_rows(fine)) == Counter(spark_rows(adaptive))


def test_running_values_do_not_depend_on_bucket_width(spark, sf001):
    from collections import Counter

    from pyspark.sql import functions as F

    from conftest import spark_rows
    from chronoframe.operators.running import arrival_bucket, keyed_running, with_time_buckets
    from chronoframe.sources.tables import read_table

    levels = read_table(spark, sf001, "sensor_readings").where("vc IS NOT NULL")
    aggs = {"s": ("sum", F.col("vc").cast("bigint")), "first": ("min", F.struct("received_at", "ts_ms"))}
    fine = keyed_running(levels, ["sensor_id"], s.reading_order(), arrival_bucket(F.col("received_at"), 60), aggs)
    bucketed = with_time_buckets(levels, ["sensor_id"], "received_at", rows_per_bucket=50)
    even = keyed_running(bucketed, ["sensor_id"], s.reading_order(), F.col("time_bucket"), aggs)
    assert Counter(spark_rows(fine.select("sensor_id", "ts_ms", "s", "first"))) == Counter(
        spark_rows(even.select("sensor_id", "ts_ms", "s", "first"))
    )


def test_bursts_and_stray_times_do_not_change_bucket_sizes(spark):
    from pyspark.sql import functions as F

    from chronoframe.operators.running import with_time_buckets

    # Made up for the test: one reading from 1970, a steady stream, and a burst of 40 readings a second.
    seconds = [0, *range(1_700_000_000, 1_700_020_000, 20), *[1_700_030_000 + i // 40 for i in range(4000)]]
    rows = spark.createDataFrame([("a", t) for t in seconds] + [("b", 5), (None, 7)], "k string, t long")
    times = rows.withColumn("at", F.timestamp_seconds("t"))
    buckets = with_time_buckets(times, ["k"], "at", rows_per_bucket=500).where("k = 'a'").groupBy("time_bucket")
    found = buckets.agg(F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("time_bucket").collect()
    assert sum(r["n"] for r in found) == len(seconds)
    assert len(found) >= 6 and max(r["n"] for r in found) <= 1000
    assert all(a["hi"] < b["lo"] for a, b in zip(found, found[1:]))
