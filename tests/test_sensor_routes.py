from collections import Counter

import pytest
from conftest import assert_same_bag, duck_rows, spark_rows

from chronoframe.plans import sensor_routes as r
from chronoframe.plans import sensors

CASES = [
    (r.sensor_level_routing, r.SENSOR_LEVEL_ROUTING_SQL),
    (r.sensor_parity_split, r.SENSOR_PARITY_SPLIT_SQL),
    (r.sensor_flat_map, r.SENSOR_FLAT_MAP_SQL),
    (r.sensor_single_event_match, r.SENSOR_SINGLE_EVENT_MATCH_SQL),
    (r.sensor_repeat_match, r.SENSOR_REPEAT_MATCH_SQL),
    (r.sensor_id_filter, r.SENSOR_ID_FILTER_SQL),
    (r.increment_until_ten, r.INCREMENT_UNTIL_TEN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert assert_same_bag(job(spark, base), base, sql) > 0


def test_iterated_steps_equal_the_single_pass(spark, odd):
    from pyspark.sql import functions as F

    from chronoframe.operators.routing import iterate

    seeds = r._readings(spark, odd).where("vc is not null").select("sensor_id", "ts_ms", F.col("vc").alias("value"))
    found = iterate(seeds, lambda rows: rows.withColumn("value", F.col("value") + 1), lambda rows: F.col("value") < 10)
    want = r.increment_until_ten(spark, odd).select("sensor_id", "ts_ms", "round", "value")
    assert Counter(spark_rows(found.select(*want.columns))) == Counter(spark_rows(want))


def test_predicate_forms_agree(spark, sf001):
    from chronoframe.operators.routing import filter_with

    df = r._readings(spark, sf001)
    a = Counter(spark_rows(filter_with(df, r.SensorIs(r.HOT_SENSOR))))
    b = Counter(spark_rows(filter_with(df, r.is_hot_sensor)))
    c = Counter(spark_rows(filter_with(df, lambda d: d.sensor_id == r.HOT_SENSOR)))
    assert a == b == c and sum(a.values()) > 0


@pytest.mark.parametrize("how", ["hash", "random", "round_robin", "single", "custom"])
def test_key_partitioning_laws(spark, sf001, how):
    out = r.sensor_key_partitioning(spark, sf001, how=how, n=8)
    rows = spark_rows(out)
    base = Counter(duck_rows(sf001, "SELECT sensor_id, ts_ms, vc, received_at FROM sensor_readings"))
    assert Counter(row[:4] for row in rows) == base
    parts = {}
    for row in rows:
        assert 0 <= row[4] < 8
        parts.setdefault(row[0], set()).add(row[4])
    if how in ("hash", "custom"):
        assert all(len(p) == 1 for p in parts.values())
    if how == "single":
        assert {row[4] for row in rows} == {0}


def test_level_warnings_and_main(spark, sf001):
    main, warnings = r.level_warning_outputs(spark, sf001)
    assert main.count() == duck_rows(sf001, "SELECT count(*) FROM sensor_readings")[0][0]
    want = duck_rows(sf001, "SELECT count(*) FROM sensor_readings WHERE vc > 10")[0][0]
    rows = warnings.collect()
    assert len(rows) == want and all(str(x.vc) in x.message for x in rows)


@pytest.mark.parametrize("rows_per_group", [200_000, 40])
def test_running_top3_brute_force(spark, odd, rows_per_group):
    rows = duck_rows(odd, "SELECT sensor_id, ts_ms, received_at, vc FROM sensor_readings WHERE vc IS NOT NULL "
                          "ORDER BY sensor_id, received_at, ts_ms, vc")
    held, want = {}, Counter()
    for sid, ts, rec, vc in rows:
        h = sorted(held.get(sid, []) + [vc], reverse=True)[:3]
        held[sid] = h
        want[(sid, ts, rec, tuple(h))] += 1
    assert Counter(spark_rows(sensors.sensor_running_top3(spark, odd, rows_per_group=rows_per_group))) == want


def test_custom_sink_round_trip(spark, sf001, tmp_path):
    got = Counter(spark_rows(r.custom_sink_hooks(spark, sf001, out=str(tmp_path / "sink"))))
    want = Counter(duck_rows(sf001, "SELECT sensor_id, ts_ms, vc, received_at FROM sensor_readings"))
    assert got == want


def test_per_task_setup_map_keeps_rows(spark, sf001):
    out = r.per_task_setup_map(spark, sf001)
    rows = out.collect()
    assert len(rows) == duck_rows(sf001, "SELECT count(*) FROM sensor_readings")[0][0]
    assert {x.band for x in rows if x.vc is not None and x.vc > 500} == {"flood"}


def test_shared_intermediate(spark, sf001):
    out = r.shared_intermediate_two_consumers(spark, sf001)
    kinds = {x.consumer for x in out.select("consumer").distinct().collect()}
    assert kinds == {"busiest_hours", "peak_levels"}


def test_lines_to_topic(spark, sf001, odd):
    for base in (sf001, odd):
        assert assert_same_bag(r.sensor_lines_to_topic(spark, base), base, r.SENSOR_LINES_TO_TOPIC_SQL) > 0


def test_kafka_messages_carry_their_id(spark):
    from chronoframe.sinks.topics import kafka_messages

    rows = spark.createDataFrame([("a", "1", "id-1"), ("b", "2", None)], "key string, value string, message_id string")
    found = [[(h["key"], bytes(h["value"])) for h in m["headers"]] for m in kafka_messages(rows).orderBy("key").collect()]
    assert found == [[("message_id", b"id-1")], []]
    assert kafka_messages(rows.drop("message_id")).columns == ["key", "value"]


def test_replayable_source_batch(spark, sf001, odd):
    for base in (sf001, odd):
        assert assert_same_bag(r.custom_replayable_source(spark, base), base, r.CUSTOM_REPLAYABLE_SOURCE_SQL) > 0


def test_replayable_source_stream_restarts(spark, sf001, tmp_path):
    import shutil

    from chronoframe.sources.feed import register
    from chronoframe.sources.tables import schema_of, table_path

    register(spark)
    feed = tmp_path / "feed"
    feed.mkdir()
    # a copy of the readings arrives as two files, the second after the first run
    src = table_path(sf001, "sensor_readings")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")

    def run_once():
        q = (spark.readStream.format("replayable_feed").schema(schema_of("sensor_readings"))
             .option("path", str(feed)).load()
             .writeStream.format("parquet").option("path", out).option("checkpointLocation", cp)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    shutil.copy(src, feed / "a.parquet")
    run_once()
    shutil.copy(src, feed / "b.parquet")
    run_once()
    # a third file sorts before the others
    shutil.copy(src, feed / "0.parquet")
    run_once()
    run_once()
    got = Counter(spark_rows(spark.read.parquet(out)))
    one = Counter(duck_rows(sf001, "SELECT sensor_id, ts_ms, vc, received_at FROM sensor_readings"))
    assert got == one + one + one
