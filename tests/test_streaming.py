import datetime as dt
import os
from collections import Counter

from conftest import spark_rows
from pyspark.sql import functions as F

from chronoframe.plans import shop
from chronoframe.sources.generate import generate_table, random_int, random_string
from chronoframe.sources.tables import schema_of
from chronoframe.sources.text import read_delimited, read_lines, read_whole_files
from chronoframe.streaming.hot_items import hot_items_stream


def test_hot_items_stream_agrees_with_batch(spark, tmp_path):
    # made-up in-order log: views of a few items over three hours, then a far-future sentinel view
    t0 = 1741000000 - 1741000000 % 3600
    rows = []
    for i in range(600):
        ts = t0 + i * 17
        rows.append((i % 7, (i * i) % 5, 1, "pv" if i % 4 else "cart", ts, dt.datetime.fromtimestamp(ts + 1, dt.timezone.utc)))
    sentinel = t0 + 86400
    rows.append((0, 99, 1, "pv", sentinel, dt.datetime.fromtimestamp(sentinel + 1, dt.timezone.utc)))
    base = str(tmp_path)
    folder = os.path.join(base, "user_behavior.parquet")
    df = spark.createDataFrame(rows, schema_of("user_behavior"))
    for k in range(4):
        df.where(F.col("ts_s") % 4 == k).orderBy("ts_s").coalesce(1).write.mode("append").parquet(folder)
    # the stream sees the files in any order, so feed it files that are each in time order and whole
    stream = spark.readStream.schema(schema_of("user_behavior")).option("maxFilesPerTrigger", 4).parquet(folder)
    q = hot_items_stream(stream).writeStream.format("memory").queryName("hot_stream").outputMode("append").start()
    q.processAllAvailable()
    q.stop()
    got = Counter(spark_rows(spark.table("hot_stream").where(F.col("window_end") <= F.timestamp_seconds(F.lit(t0 + 4 * 3600)))))
    want = Counter(spark_rows(shop.hot_items(spark, base).where(F.col("window_end") <= F.timestamp_seconds(F.lit(t0 + 4 * 3600)))))
    assert got == want and got


def test_text_readers(spark, tmp_path):
    d = tmp_path / "txt"
    d.mkdir()
    (d / "a.txt").write_text("x y\n\nz\n")
    (d / "b.csv").write_text("1,a\n2,b\n")
    assert [r.line for r in read_lines(spark, str(d / "a.txt")).collect()] == ["x y", "", "z"]
    rows = read_delimited(spark, str(d / "b.csv"), "n INT, w STRING").collect()
    assert [(r.n, r.w) for r in rows] == [(1, "a"), (2, "b")]
    whole = read_whole_files(spark, str(d / "a.txt")).collect()
    assert whole[0].content == "x y\n\nz\n" and whole[0].path.endswith("a.txt")


def test_generated_table_is_deterministic(spark):
    fields = {"v": lambda i: random_int(i, 1, 100, 7), "s": lambda i: random_string(i, 8, 7)}
    a = generate_table(spark, 1000, fields, partitions=3)
    b = generate_table(spark, 1000, fields, partitions=7)
    assert Counter(spark_rows(a)) == Counter(spark_rows(b))
    vals = [r.v for r in a.collect()]
    assert min(vals) >= 1 and max(vals) <= 100


def _feed_in_arrival_order(spark, base, table, tmp_path, parts=4):
    from chronoframe.sources.tables import read_table

    df = read_table(spark, base, table)
    folder = str(tmp_path / table)
    ordered = df.withColumn("_u", F.unix_micros("received_at"))
    cuts = ordered.approxQuantile("_u", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_u") > lo)
        if hi is not None:
            cond = cond & (F.col("_u") <= hi)
        ordered.where(cond).drop("_u").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_jump_alerts_stream_agrees_with_batch(spark, sf001, tmp_path):
    from chronoframe.plans import sensors
    from chronoframe.sources.tables import stream_table
    from chronoframe.streaming.alerts import jump_alerts_stream

    folder = _feed_in_arrival_order(spark, sf001, "sensor_readings", tmp_path)
    q = (jump_alerts_stream(stream_table(spark, folder, "sensor_readings", 1)).writeStream.format("memory")
         .queryName("jump_stream").outputMode("append").start())
    q.processAllAvailable()
    q.stop()
    assert Counter(spark_rows(spark.table("jump_stream"))) == Counter(spark_rows(sensors.sensor_jump_alerts(spark, sf001)))


def test_blacklist_stream_agrees_with_batch(spark, sf001, tmp_path):
    from chronoframe.plans import ads
    from chronoframe.sources.tables import stream_table
    from chronoframe.streaming.alerts import blacklist_stream

    folder = _feed_in_arrival_order(spark, sf001, "ad_click_log", tmp_path)
    q = (blacklist_stream(stream_table(spark, folder, "ad_click_log", 1), limit=5).writeStream.format("memory")
         .queryName("blacklist_stream").outputMode("append").start())
    q.processAllAvailable()
    q.stop()
    want = Counter(spark_rows(ads.ad_click_blacklist(spark, sf001, limit=5)))
    assert Counter(spark_rows(spark.table("blacklist_stream"))) == want


def _in_time_order(spark, base, table, ts_expr, tmp_path, parts=4):
    from chronoframe.sources.tables import read_table

    df = read_table(spark, base, table).withColumn("_t", ts_expr)
    cuts = df.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    folder = str(tmp_path / table)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_t") > lo)
        if hi is not None:
            cond = cond & (F.col("_t") <= hi)
        df.where(cond).drop("_t").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_window_and_session_streams_agree_with_batch(spark, sf001, tmp_path):
    from chronoframe.plans import bids
    from chronoframe.sources.tables import stream_table
    from chronoframe.streaming.windows import session_aggregate_stream, windowed_aggregate_stream

    folder = _in_time_order(spark, sf001, "bids", F.unix_seconds("bid_time").cast("double"), tmp_path)
    totals = {"total_price": F.sum("price").cast("decimal(20,2)"), "bids": F.count(F.lit(1))}
    # the data's stragglers arrive within a day, so a one-day delay admits every bid
    q1 = (windowed_aggregate_stream(stream_table(spark, folder, "bids", 1), "bid_time", "10 minutes", [], totals,
                                    delay="1 day").writeStream.format("memory").queryName("tumble_s")
          .outputMode("append").start())
    q2 = (session_aggregate_stream(stream_table(spark, folder, "bids", 1), "bid_time", "3 minutes", ["item"], totals,
                                   delay="1 day").writeStream.format("memory").queryName("session_s")
          .outputMode("append").start())
    for q in (q1, q2):
        q.processAllAvailable()
        q.stop()
    last = spark.table("tumble_s").agg(F.max("window_end")).collect()[0][0]
    got = Counter(spark_rows(spark.table("tumble_s")))
    want = Counter(spark_rows(bids.bid_tumble_totals(spark, sf001).where(F.col("window_end") <= F.lit(last))))
    assert got == want and got
    last = spark.table("session_s").agg(F.max("session_end")).collect()[0][0]
    got = Counter(spark_rows(spark.table("session_s")))
    want = Counter(spark_rows(bids.bid_sessions_per_lot(spark, sf001).where(F.col("session_end") <= F.lit(last))))
    assert got and got == want


def test_interval_join_stream_agrees_with_batch(spark, sf001, tmp_path):
    from chronoframe.plans import orders
    from chronoframe.sources.tables import stream_table
    from chronoframe.streaming.windows import interval_join_stream

    folder = _in_time_order(spark, sf001, "order_log", F.col("ts_s").cast("double"), tmp_path)
    log = stream_table(spark, folder, "order_log", 1).withColumn("t", F.timestamp_seconds("ts_s"))
    creates = log.where(F.col("event_type") == "create").select("order_id", F.col("t").alias("ct"))
    pays = log.where(F.col("event_type") == "pay").select("order_id", F.col("t").alias("pt"))
    joined = interval_join_stream(creates, pays, "order_id", "ct", "pt", -2, 2, delay="1 day").select(
        F.col("l.order_id").alias("order_id"), F.unix_seconds("ct").alias("create_ts_s"), F.unix_seconds("pt").alias("pay_ts_s")
    )
    q = joined.writeStream.format("memory").queryName("ij_s").outputMode("append").start()
    q.processAllAvailable()
    q.stop()
    assert Counter(spark_rows(spark.table("ij_s"))) == Counter(spark_rows(orders.order_pay_interval_join(spark, sf001)))


def test_partition_counts_continue_after_restart(spark, sf001, tmp_path):
    from chronoframe.plans import topics
    from chronoframe.sources.tables import read_table
    from chronoframe.streaming.partition_counts import run_partition_counts

    # offsets rise with broker time within a partition, so time-ordered files keep each partition in offset order
    msgs = read_table(spark, sf001, "topic_messages").withColumn("_t", F.unix_micros("msg_ts").cast("double"))
    cuts = msgs.approxQuantile("_t", [0.25, 0.5, 0.75], 0.0)
    bounds = [None] + cuts + [None]
    feed, out, cp = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "cp")
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_t") > lo)
        if hi is not None:
            cond = cond & (F.col("_t") <= hi)
        msgs.where(cond).drop("_t").coalesce(1).write.mode("append").parquet(feed)
        if i in (1, 3):
            run_partition_counts(spark, feed, out, cp)
    got = Counter(spark_rows(spark.read.parquet(out)))
    assert got == Counter(spark_rows(topics.partition_running_counts(spark, sf001))) and got


def _word_feed(spark, folder, parts=4):
    # made-up text lines for the test
    rows = [("notes/a.txt", i, "alpha beta alpha" if i % 2 else "beta  gamma ") for i in range(1, 41)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    for k in range(parts):
        df.where(F.col("line_no") % parts == k).coalesce(1).write.mode("append").parquet(folder)
    return Counter(w for _, _, line in rows for w in (line.rstrip(" ").split(" ") if line.strip() else []))


def _derby():
    import uuid

    return f"jdbc:derby:memory:upsert_{uuid.uuid4().hex[:8]};create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_count_window_streams_agree_with_batch(spark, sf001, tmp_path):
    from chronoframe.plans import sensors
    from chronoframe.sources.tables import stream_table
    from chronoframe.streaming.count_windows import count_slide_stream, count_tumble_stream, sum_changelog_stream

    folder = _feed_in_arrival_order(spark, sf001, "sensor_readings", tmp_path)
    for name, build, batch in [
        ("tumble_n", count_tumble_stream, sensors.sensor_count_tumble),
        ("slide_n", count_slide_stream, sensors.sensor_count_slide),
        ("changelog_n", sum_changelog_stream, sensors.sensor_sum_changelog),
    ]:
        q = (build(stream_table(spark, folder, "sensor_readings", 1)).writeStream.format("memory")
             .queryName(name).outputMode("append").start())
        q.processAllAvailable()
        q.stop()
        got = Counter(spark_rows(spark.table(name)))
        assert got == Counter(spark_rows(batch(spark, sf001))) and got


def test_ttl_stream_agrees_with_batch(spark, sf001, tmp_path):
    from chronoframe.plans import sensors
    from chronoframe.sources.tables import stream_table
    from chronoframe.streaming.alerts import ttl_last_value_stream

    folder = _feed_in_arrival_order(spark, sf001, "sensor_readings", tmp_path)
    q = (ttl_last_value_stream(stream_table(spark, folder, "sensor_readings", 1)).writeStream.format("memory")
         .queryName("ttl_s").outputMode("append").start())
    q.processAllAvailable()
    q.stop()
    got = Counter(spark_rows(spark.table("ttl_s")))
    assert got == Counter(spark_rows(sensors.sensor_ttl_last_value(spark, sf001))) and got


def test_two_streams_feed_one_table(spark, sf001, tmp_path):
    import uuid

    from chronoframe.plans import catalog
    from chronoframe.sources.tables import stream_table
    from chronoframe.streaming.tables import insert_stream

    db = catalog.ensure_database(spark)
    table = f"{db}.stream_actions_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (user_id BIGINT, item_id BIGINT, behavior STRING, ts_s BIGINT) USING parquet")
    folder = str(tmp_path / "log")
    spark.read.parquet(f"{sf001}/user_behavior.parquet").write.parquet(folder)
    log = stream_table(spark, folder, "user_behavior")
    cols = ["user_id", "item_id", "behavior", "ts_s"]
    for kind in ("pv", "buy"):
        q = insert_stream(log.where(F.col("behavior") == kind).select(*cols), table, str(tmp_path / f"cp_{kind}"))
        q.awaitTermination()
    got = Counter(spark_rows(spark.table(table)))
    want = Counter(spark_rows(catalog.behavior_insert_into(spark, sf001)))
    assert got == want and got


def test_keyed_timers_stream_agrees_with_batch(spark, sf001, tmp_path):
    import datetime as dt

    from chronoframe.plans import sensors
    from chronoframe.sources.tables import schema_of, stream_table
    from chronoframe.streaming.alerts import keyed_timers_stream

    folder = _in_time_order(spark, sf001, "sensor_readings", F.col("ts_ms").cast("double"), tmp_path)
    # a made-up far-future reading of another sensor moves the watermark past every real timer
    far = spark.createDataFrame(
        [("sentinel", 4102444800000, 1, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))], schema_of("sensor_readings")
    )
    far.write.mode("append").parquet(folder)
    q = (keyed_timers_stream(stream_table(spark, folder, "sensor_readings", 1), delay="1 day")
         .writeStream.format("memory").queryName("timers_s").outputMode("append").start())
    q.processAllAvailable()
    q.stop()
    got = Counter(spark_rows(spark.table("timers_s").where("sensor_id <> 'sentinel'")))
    assert got == Counter(spark_rows(sensors.sensor_keyed_timers(spark, sf001))) and got


def test_repeat_and_cumulate_streams_agree_with_batch(spark, sf001, tmp_path):
    from chronoframe.plans import bids, sensor_routes
    from chronoframe.sources.tables import stream_table
    from chronoframe.streaming.alerts import repeat_match_stream
    from chronoframe.streaming.windows import cumulate_stream

    folder = _in_time_order(spark, sf001, "sensor_readings", F.col("ts_ms").cast("double"), tmp_path)
    q = (repeat_match_stream(stream_table(spark, folder, "sensor_readings", 1), sensor_routes.HOT_SENSOR)
         .writeStream.format("memory").queryName("repeat_s").outputMode("append").start())
    q.processAllAvailable()
    q.stop()
    got = Counter(spark_rows(spark.table("repeat_s")))
    assert got == Counter(spark_rows(sensor_routes.sensor_repeat_match(spark, sf001))) and got

    bid_folder = _in_time_order(spark, sf001, "bids", F.unix_seconds("bid_time").cast("double"), tmp_path)
    totals = {"total_price": F.sum("price").cast("decimal(20,2)"), "bids": F.count(F.lit(1))}
    q = (cumulate_stream(stream_table(spark, bid_folder, "bids", 1), "bid_time", 120, "1 day", 86400, totals, delay="1 day")
         .writeStream.format("memory").queryName("cumulate_s").outputMode("append").start())
    q.processAllAvailable()
    q.stop()
    last = spark.table("cumulate_s").agg(F.max("window_start")).collect()[0][0]
    got = Counter(spark_rows(spark.table("cumulate_s")))
    want = Counter(spark_rows(bids.bid_cumulative_totals(spark, sf001).where(F.col("window_start") <= F.lit(last))))
    assert got == want and got
