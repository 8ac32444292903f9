"""Jobs over the message-topic dump (``topic_messages``).

``(topic, partition, offset)`` identifies a message.  Where a job needs one
stream order over several partitions it uses ``(msg_ts, partition, offset)``,
the broker's time with the message identity as tiebreak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.operators.joins import asof_join
from chronoframe.operators.lateness import closing_times, is_on_time, pane_first_arrival
from chronoframe.operators.running import keyed_sequence_number, number_bucket
from chronoframe.operators.windows import window_bounds
from chronoframe.session import configure, work_dir
from chronoframe.sources.tables import read_table, stream_feed
from chronoframe.sources.topics import (
    csv_field,
    decode_browse,
    decode_products,
    has_string,
    split_first,
    string_field,
    topic,
)
from chronoframe.streaming.episodes import current_episodes, run_episodes


def _messages(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "topic_messages")


def decode_browse_events(spark: SparkSession, base: str) -> DataFrame:
    """Browse messages decoded into typed events; a malformed message fails the job."""
    return decode_browse(_messages(spark, base))


DECODE_BROWSE_EVENTS_SQL = """
SELECT partition, "offset", json_extract_string(value, '$.userID') AS user_id,
       strptime(json_extract_string(value, '$.eventTime') || ' +08:00', '%Y-%m-%d %H:%M:%S %z') AS event_time,
       json_extract_string(value, '$.eventType') AS event_type,
       json_extract_string(value, '$.productID') AS product_id
FROM topic_messages WHERE topic = 'browse'
"""


def decode_product_versions(spark: SparkSession, base: str) -> DataFrame:
    """Product version messages decoded into typed rows; malformed ones are dropped."""
    return decode_products(_messages(spark, base))


DECODE_PRODUCT_VERSIONS_SQL = """
WITH m AS (SELECT partition, "offset", msg_ts, try_cast(value AS JSON) AS j FROM topic_messages WHERE topic = 'product'),
t AS (SELECT *, json_type(j) AS jt, json_type(j, '$.productPrice') AS pt, json_type(j, '$.updatedAt') AS ut,
             try_strptime(json_extract_string(j, '$.updatedAt') || ' +08:00', '%Y-%m-%d %H:%M:%S %z') AS ua FROM m)
SELECT partition, "offset", json_extract_string(j, '$.productID') AS product_id,
       json_extract_string(j, '$.productName') AS product_name,
       json_extract_string(j, '$.productCategory') AS category, ua AS updated_at,
       coalesce(CAST(json_extract(j, '$.productPrice') AS DOUBLE), 0.0) AS price
FROM t WHERE jt = 'OBJECT' AND ut = 'VARCHAR' AND ua IS NOT NULL
  AND (pt IS NULL OR pt IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
"""


def browse_product_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Add the product name, category and price in force at browse time to each browse event.

    An as-of join on product id: the version with the latest ``updated_at``
    at or before the event time, ties going to the latest message.  Events
    without such a version are dropped.
    """
    messages = _messages(spark, base)
    events = decode_browse(messages)
    versions = decode_products(messages, keep_source=True)
    return asof_join(
        events,
        versions,
        ["product_id"],
        F.col("event_time"),
        F.col("updated_at"),
        [F.col("msg_ts"), F.col("partition"), F.col("offset")],
        {
            "product_name": F.col("product_name"),
            "category": F.col("category"),
            "price": F.col("price"),
            "updated_at": F.col("updated_at"),
        },
        how="inner",
    ).select(
        "partition", "offset", "user_id", "event_time", "event_type", "product_id",
        "product_name", "category", "price", "updated_at",
    )


BROWSE_PRODUCT_ENRICHMENT_SQL = DECODE_PRODUCT_VERSIONS_SQL.replace(
    "SELECT partition, \"offset\", json_extract_string(j, '$.productID') AS product_id,",
    "SELECT partition, \"offset\", msg_ts, json_extract_string(j, '$.productID') AS product_id,",
).replace("WITH m AS", "WITH v AS (WITH m AS", 1) + """),
b AS (""" + DECODE_BROWSE_EVENTS_SQL + """),
ranked AS (SELECT b.*, v.product_name, v.category, v.price, v.updated_at,
                  row_number() OVER (PARTITION BY b.partition, b."offset"
                                     ORDER BY v.updated_at DESC, v.msg_ts DESC, v.partition DESC, v."offset" DESC) AS rk
           FROM b JOIN v ON v.product_id = b.product_id AND v.updated_at <= b.event_time)
SELECT partition, "offset", user_id, event_time, event_type, product_id, product_name, category, price, updated_at
FROM ranked WHERE rk = 1
"""


def latest_product_publish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Latest version of every product as one JSON record per product id (last write wins).

    The last write is the kept message with the largest ``(msg_ts, partition,
    offset)``, whatever its ``updatedAt``.  The records are published as one
    key-value hash (field = product id, value = record) under ``out``.
    """
    from chronoframe.sinks.keyvalue import publish_hash

    versions = decode_products(_messages(spark, base), keep_source=True)
    latest = versions.groupBy("product_id").agg(
        F.max_by(F.struct("product_name", "category", "updated_at", "updated_text", "price"),
                 F.struct("msg_ts", "partition", "offset")).alias("v")
    )
    record = F.to_json(
        F.struct(
            F.col("product_id").alias("productID"),
            F.col("v.product_name").alias("productName"),
            F.col("v.category").alias("productCategory"),
            F.col("v.updated_text").alias("updatedAt"),
            F.col("v.price").alias("productPrice"),
        ),
        {"ignoreNullFields": "false"},
    )
    result = latest.select(
        "product_id",
        F.col("v.product_name").alias("product_name"),
        F.col("v.category").alias("category"),
        F.col("v.updated_at").alias("updated_at"),
        F.col("v.price").alias("price"),
        record.alias("record"),
    )
    publish_hash(result, out or work_dir(spark, "product-hash"), field="product_id", value="record")
    return result


def click_log_transcode(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Click messages transcoded from JSON into CSV text lines for another topic.

    A message whose value is a JSON object with string fields ``user``,
    ``url`` and ``cTime`` becomes ``user,url,cTime`` with CSV quoting; other
    messages go to a quarantine output.  Both outputs are written under
    ``out`` as topic files; the returned rows are the transcoded messages.
    """
    from chronoframe.sinks.topics import write_topic

    clicks = topic(_messages(spark, base), "clicks").withColumn("_doc", F.try_parse_json("value"))
    d = F.col("_doc")
    ok = has_string(d, "user") & has_string(d, "url") & has_string(d, "cTime")
    tagged = clicks.withColumn("_ok", ok)
    lines = tagged.where("_ok").select(
        "partition",
        "offset",
        "key",
        F.concat_ws(
            ",",
            csv_field(string_field(d, "user")),
            csv_field(string_field(d, "url")),
            csv_field(string_field(d, "cTime")),
        ).alias("line"),
    )
    target = out or work_dir(spark, "click-transcode")
    write_topic(lines.select("key", F.col("line").alias("value"), "partition", "offset"), f"{target}/clicks_csv")
    write_topic(tagged.where(~F.col("_ok")).select("key", "value", "partition", "offset"), f"{target}/quarantine")
    return lines


def click_redelivery_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Drop redelivered click messages, keeping each message id's first delivery.

    The id is the message key; the first delivery has the smallest
    ``(msg_ts, partition, offset)``.  Messages without a key are all kept.
    """
    clicks = topic(_messages(spark, base), "clicks")
    keyed = clicks.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min(F.struct("msg_ts", "partition", "offset", "value")).alias("m")
    ).select(F.col("m.partition").alias("partition"), F.col("m.offset").alias("offset"), "key",
             F.col("m.value").alias("value"), F.col("m.msg_ts").alias("msg_ts"))
    unkeyed = clicks.where(F.col("key").isNull()).select("partition", "offset", "key", "value", "msg_ts")
    return keyed.unionByName(unkeyed)


CLICK_REDELIVERY_DEDUP_SQL = """
SELECT partition, "offset", key, value, msg_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY msg_ts, partition, "offset") AS rk
  FROM topic_messages WHERE topic = 'clicks' AND key IS NOT NULL) WHERE rk = 1
UNION ALL
SELECT partition, "offset", key, value, msg_ts FROM topic_messages WHERE topic = 'clicks' AND key IS NULL
"""


def product_document_scan(spark: SparkSession, base: str, limit: int = 10_000) -> DataFrame:
    """Scan the product document collection: ``limit`` documents by identity, projected to three fields."""
    docs = decode_products(_messages(spark, base))
    return (
        docs.orderBy("partition", "offset")
        .limit(limit)
        .select(
            "partition",
            "offset",
            F.to_json(
                F.struct(
                    F.col("product_id").alias("productID"),
                    F.col("product_name").alias("productName"),
                    F.col("price").alias("productPrice"),
                ),
                {"ignoreNullFields": "false"},
            ).alias("doc"),
        )
    )


def topic_partition_progress(spark: SparkSession, base: str, idle_after_seconds: int = 60) -> DataFrame:
    """Lag report per topic partition and the topic's progress over its non-idle partitions."""
    per_partition = _messages(spark, base).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.max("msg_ts").alias("last_ts")
    )
    latest = per_partition.groupBy("topic").agg(F.max("last_ts").alias("_top"))
    flagged = per_partition.join(latest, "topic").withColumn(
        "idle", F.col("last_ts") < F.col("_top") - F.make_dt_interval(secs=F.lit(idle_after_seconds))
    )
    progress = flagged.where(~F.col("idle")).groupBy("topic").agg(F.min("last_ts").alias("progress"))
    return flagged.join(progress, "topic").select("topic", "partition", "messages", "last_ts", "idle", "progress")


TOPIC_PARTITION_PROGRESS_SQL = """
WITH p AS (SELECT topic, partition, count(*) AS messages, max(msg_ts) AS last_ts FROM topic_messages GROUP BY ALL),
t AS (SELECT topic, max(last_ts) AS top FROM p GROUP BY topic),
f AS (SELECT p.*, p.last_ts < t.top - INTERVAL 60 SECOND AS idle FROM p JOIN t USING (topic)),
g AS (SELECT topic, min(last_ts) AS progress FROM f WHERE NOT idle GROUP BY topic)
SELECT topic, partition, messages, last_ts, idle, progress FROM f JOIN g USING (topic)
"""


def partition_running_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running message count per topic partition in offset order.

    The batch form numbers messages with the two-level prefix bucketed by
    offset ranges; :mod:`chronoframe.streaming.partition_counts` keeps the
    same counts in checkpointed streaming state across restarts.
    """
    messages = _messages(spark, base).select("topic", "partition", "offset")
    numbered = keyed_sequence_number(
        messages, ["topic", "partition"], [F.col("offset")], number_bucket(F.col("offset"), 10_000), "count_so_far"
    )
    return numbered.select("topic", "partition", "offset", "count_so_far")


PARTITION_RUNNING_COUNTS_SQL = """
SELECT topic, partition, "offset",
       count(*) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS count_so_far
FROM topic_messages
"""


def parse_word_messages(messages: DataFrame) -> DataFrame:
    """``epoch_millis,word`` messages of topic ``words``; malformed ones are skipped."""
    words = topic(messages, "words")
    head, tail = split_first(F.col("value"))
    return (
        words.select("partition", "offset", "msg_ts", head.alias("_t"), tail.alias("word"))
        .where(F.col("_t").rlike("^[0-9]+$"))
        .withColumn("time_ms", F.col("_t").try_cast("bigint"))
        .where(F.col("time_ms").isNotNull())
        .drop("_t")
    )


def windowed_word_count(spark: SparkSession, base: str, size: int = 5000, delay: int = 2000) -> DataFrame:
    """Counts per word and 5-second window of ``time,word`` messages, late messages dropped.

    The stream order is ``(msg_ts, partition, offset)``; a message is late
    when an earlier well-formed message carries a time at or beyond its
    window end plus ``delay``.
    """
    words = parse_word_messages(_messages(spark, base)).withColumn(
        "arrival", F.struct("msg_ts", "partition", "offset")
    )
    k = F.floor(F.col("time_ms") / F.lit(size)) + F.lit(1)
    closing = closing_times(
        pane_first_arrival(words, F.col("time_ms"), F.col("arrival"), size, delay),
        words.select(k.alias("k")).distinct(),
    )
    counted = (
        words.withColumn("m", k)
        .join(closing, F.col("m") == F.col("k"), "left")
        .where(is_on_time(F.col("arrival"), F.col("closes_at")))
    )
    return counted.groupBy("word", "m").agg(F.count(F.lit(1)).alias("count")).select(
        "word", *window_bounds(F.col("m"), size, size, unit_seconds=0.001), "count"
    )


WINDOWED_WORD_COUNT_SQL = """
WITH w AS (SELECT partition, "offset", msg_ts, split_part(value, ',', 1) AS t,
                  substr(value, instr(value, ',') + 1) AS word
           FROM topic_messages WHERE topic = 'words' AND instr(value, ',') > 0),
g AS (SELECT *, CAST(t AS BIGINT) AS tm, (CAST(t AS BIGINT) // 5000 + 1) * 5000 AS e FROM w
      WHERE regexp_full_match(t, '[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL),
late AS (SELECT x.partition, x."offset" FROM g x WHERE EXISTS (
           SELECT 1 FROM g y WHERE y.tm >= x.e + 2000
             AND (y.msg_ts, y.partition, y."offset") < (x.msg_ts, x.partition, x."offset")))
SELECT word, make_timestamp((e - 5000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       count(*) AS count
FROM g ANTI JOIN late USING (partition, "offset") GROUP BY word, e
"""


def threshold_rules(messages: DataFrame) -> DataFrame:
    """Alarm levels from topic ``thresholds``: integer text, effective from the message time."""
    return topic(messages, "thresholds").select(
        F.col("msg_ts").alias("effective_at"),
        F.regexp_replace(F.col("value"), r"^\s+|\s+$", "").try_cast("int").alias("level"),
    ).where(F.col("level").isNotNull())


def sensor_threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert on readings above the alarm level in force at their event time (0 before any rule).

    Rules reach every task as a broadcast table of validity intervals (after
    a size check; beyond it the as-of scan interleaves rules and readings by
    time).  The rule in force is part of the data, so a replay gives the
    same alerts.
    """
    readings = read_table(spark, base, "sensor_readings")
    rules = threshold_rules(_messages(spark, base))
    matched = asof_join(
        readings,
        rules,
        [],
        F.timestamp_millis(F.col("ts_ms")),
        F.col("effective_at"),
        [F.col("level")],
        {"threshold": F.col("level")},
        small_versions=True,
    )
    return (
        matched.withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(0)))
        .where(F.col("vc") > F.col("threshold"))
        .select("sensor_id", "ts_ms", "vc", "threshold")
    )


SENSOR_THRESHOLD_ALERTS_SQL = """
WITH r AS (SELECT msg_ts AS eff, try_cast(regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS level
           FROM topic_messages WHERE topic = 'thresholds'
             AND try_cast(regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS INTEGER) IS NOT NULL),
s AS (SELECT s.*, (SELECT level FROM r WHERE r.eff <= make_timestamp(s.ts_ms * 1000)
                   ORDER BY r.eff DESC, r.level DESC LIMIT 1) AS lv FROM sensor_readings s)
SELECT sensor_id, ts_ms, vc, coalesce(lv, 0) AS threshold FROM s WHERE vc > coalesce(lv, 0)
"""


def sensor_alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken runs of readings above the alarm level in force, from a stream of readings and one of alarm levels."""
    configure(spark)
    root = work_dir(spark, "alert-episodes")
    levels = threshold_rules(stream_feed(spark, base, "topic_messages"))
    run_episodes(stream_feed(spark, base, "sensor_readings"), levels, root)
    return current_episodes(spark, root)


SENSOR_ALERT_EPISODES_SQL = """
WITH r AS (SELECT msg_ts AS eff, max(try_cast(trim(value) AS BIGINT)) AS level
           FROM topic_messages WHERE topic = 'thresholds' AND try_cast(trim(value) AS BIGINT) IS NOT NULL GROUP BY msg_ts),
s AS (SELECT sensor_id, ts_ms, vc, vc > coalesce(r.level, 0) AS high
      FROM (SELECT *, make_timestamp(ts_ms * 1000) AS at FROM sensor_readings WHERE vc IS NOT NULL) x ASOF LEFT JOIN r ON x.at >= r.eff),
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, vc)
                - row_number() OVER (PARTITION BY sensor_id, high ORDER BY ts_ms, vc) AS run FROM s)
SELECT sensor_id, min(ts_ms) AS start_ts_ms, max(ts_ms) AS end_ts_ms, count(*) AS readings, max(vc) AS peak_vc
FROM n WHERE high GROUP BY sensor_id, run
"""
