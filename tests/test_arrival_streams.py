"""Streams judged row by row: the same result for any batches, also after a restart."""

import pytest
from conftest import assert_same_bag, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from chronoframe.plans import ads, sensors, shop, topics
from chronoframe.session import work_dir
from chronoframe.sources.tables import read_table, stream_feed
from chronoframe.streaming import ad_ranking, arrivals, corrections, episodes


def growing_feed(spark, base, name, grain="microsecond", parts=3):
    """A folder that gets the rows of a feed part by part, in order of arrival.

    With a coarse ``grain`` many rows arrive at one instant, and some instants are spread over two parts.
    """
    folder = work_dir(spark, "growing")
    rows = read_table(spark, base, name).withColumn("received_at", F.date_trunc(grain, "received_at"))
    rows.coalesce(1).write.parquet(f"{folder}/whole/{name}.parquet")
    numbered = rows.withColumn("part", F.ntile(parts).over(Window.orderBy("received_at"))).persist()
    for part in range(1, parts + 1):
        numbered.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        yield folder


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ads.top_ads_without_fraud, ads.TOP_ADS_WITHOUT_FRAUD_SQL),
        (sensors.sensor_window_corrections, sensors.SENSOR_WINDOW_CORRECTIONS_SQL),
        (topics.sensor_alert_episodes, topics.SENSOR_ALERT_EPISODES_SQL),
    ],
)
def test_jobs_equal_sql(spark, sf001, odd, job, sql):
    assert assert_same_bag(job(spark, sf001), sf001, sql)
    assert_same_bag(job(spark, odd), odd, sql)


def test_corrections_across_restarts(spark, sf0001):
    root = work_dir(spark, "corrections")
    for base in growing_feed(spark, sf0001, "sensor_readings", "second"):
        corrections.run_corrections(stream_feed(spark, base, "sensor_readings"), root)
    once = work_dir(spark, "corrections")
    corrections.run_corrections(stream_feed(spark, f"{base}/whole", "sensor_readings"), once)
    found = corrections.current_windows(spark, root)
    assert sorted(map(str, spark_rows(found))) == sorted(map(str, spark_rows(corrections.current_windows(spark, once))))
    assert found.agg(F.sum(F.col("first_readings") + F.col("corrections") + F.col("lost"))).first()[0] == read_table(spark, sf0001, "sensor_readings").count()
    # A window gives one more result for each correction, and its first one only once.
    results = corrections.window_results(spark, root).groupBy("sensor_id", "w").agg(
        F.count("received_at").alias("late"), F.max("corrections").alias("corrections"), F.count(F.when(F.col("received_at").isNull(), 1)).alias("first")
    )
    assert results.where("late <> corrections or first > 1").count() == 0


def test_ad_ranking_across_restarts(spark, sf0001):
    root = work_dir(spark, "ads")
    for base in growing_feed(spark, sf0001, "ad_click_log"):
        ad_ranking.run_ad_ranking(stream_feed(spark, base, "ad_click_log"), root)
    assert assert_same_bag(ad_ranking.current_ranking(spark, root), sf0001, ads.TOP_ADS_WITHOUT_FRAUD_SQL)
    late = ads.TOP_ADS_LATE_CLICKS_SQL.replace("ad_click_log", f"({ads.VALID_CLICKS_SQL})")
    assert assert_same_bag(ad_ranking.late_clicks(spark, root), sf0001, late)


def test_hot_items_are_written_once_when_their_window_closes(spark, sf0001):
    root, before = work_dir(spark, "items"), set()
    for base in growing_feed(spark, sf0001, "user_behavior"):
        ranking = shop.hot_items_as_they_close(stream_feed(spark, base, "user_behavior"))
        ranking.run(root)
        closed = spark_rows(ranking.closed_windows(spark, root))
        assert before < set(closed) and len(set(closed)) == len(closed)
        before = set(closed)
    assert_same_bag(ranking.closed_windows(spark, root).unionByName(ranking.open_windows(spark, root)), sf0001, shop.HOT_ITEMS_SQL)


def test_episodes_split_and_join_as_readings_and_levels_arrive(spark, sf0001):
    root, folder = work_dir(spark, "episodes"), work_dir(spark, "shuffled")
    for part in range(3):
        for name in "sensor_readings", "topic_messages":
            table = read_table(spark, sf0001, name)
            table.where(F.pmod(F.xxhash64(*table.columns), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        levels = topics.threshold_rules(stream_feed(spark, folder, "topic_messages"))
        episodes.run_episodes(stream_feed(spark, folder, "sensor_readings"), levels, root)
    assert assert_same_bag(episodes.current_episodes(spark, root), sf0001, topics.SENSOR_ALERT_EPISODES_SQL)


def test_a_broken_batch_is_run_again(spark, sf0001):
    root = work_dir(spark, "broken")
    feed = next(growing_feed(spark, sf0001, "sensor_readings", parts=1))

    def step(batch, tables, fail):
        tables.write("ids", batch.select("sensor_id"))
        if fail:
            raise ValueError("made-up failure")
        return tables.progress

    with pytest.raises(Exception, match="made-up failure"):
        arrivals.run_batches(stream_feed(spark, feed, "sensor_readings"), root, lambda b, t: step(b, t, True))
    for _ in range(2):
        arrivals.run_batches(stream_feed(spark, feed, "sensor_readings"), root, lambda b, t: step(b, t, False))
    found = arrivals.BatchTables(spark, root).read("ids", "sensor_id string")
    assert found.count() == read_table(spark, sf0001, "sensor_readings").count()
