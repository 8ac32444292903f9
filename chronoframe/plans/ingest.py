"""Daily load of the message-topic dump into typed tables, with bad messages set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.session import configure, work_dir
from chronoframe.sinks.daily import open_table, replace_days
from chronoframe.sources.tables import read_table
from chronoframe.sources.topics import NUMERIC_JSON, has_string, json_type, local_text_to_instant, split_first, string_field

SOURCE = ["partition", "offset", "key", "msg_ts"]
CLICKS = "partition int, offset bigint, key string, msg_ts timestamp, user_id string, url string, clicked_at string, day date"


def _all_strings(doc: Column, *fields: str) -> Column:
    found = has_string(doc, fields[0])
    for field in fields[1:]:
        found = found & has_string(doc, field)
    return found


def typed_fields() -> dict[str, tuple[Column, dict[str, Column]]]:
    """For each topic, what makes a message good, and the columns of its table.

    ``doc`` is the message as JSON, null if it is none.
    """
    doc, value = F.col("doc"), F.col("value")
    event_time, updated_at = (local_text_to_instant(string_field(doc, f)) for f in ("eventTime", "updatedAt"))
    price = json_type(doc, "productPrice")
    time, word = split_first(value)
    return {
        "browse": (
            _all_strings(doc, "userID", "eventType", "productID", "eventTime") & event_time.isNotNull(),
            {
                "user_id": string_field(doc, "userID"),
                "event_type": string_field(doc, "eventType"),
                "product_id": string_field(doc, "productID"),
                "event_time": event_time,
            },
        ),
        "product": (
            has_string(doc, "updatedAt") & updated_at.isNotNull() & (price.isNull() | price.rlike(NUMERIC_JSON)),
            {
                "product_id": string_field(doc, "productID"),
                "product_name": string_field(doc, "productName"),
                "category": string_field(doc, "productCategory"),
                "price": F.try_variant_get(doc, "$.productPrice", "double"),
                "updated_at": updated_at,
            },
        ),
        "clicks": (
            _all_strings(doc, "user", "url", "cTime"),
            {"user_id": string_field(doc, "user"), "url": string_field(doc, "url"), "clicked_at": string_field(doc, "cTime")},
        ),
        "words": (value.rlike("^[0-9]+,"), {"time_ms": time.try_cast("bigint"), "word": word}),
        "thresholds": (value.rlike(r"^\s*[+-]?[0-9]+\s*\z"), {"level": F.regexp_replace(value, r"\s", "").try_cast("bigint")}),
    }


def ingest_topics(messages: DataFrame, root: str) -> DataFrame:
    """Write good messages to one table per topic under ``root``, all others to ``quarantine``, and count them.

    ``messages`` holds whole UTC days of ``msg_ts``, whose earlier rows it
    replaces.  A click whose key an earlier click has, also on a day loaded
    before, is a repeat and left out; so days are loaded in order.  Returned
    is one row per topic and day: messages accepted, repeated and rejected.
    """
    spark = messages.sparkSession
    fields = typed_fields()
    good = F.lit(False)
    for name, (check, _) in fields.items():
        good = F.when(F.col("topic") == name, check).otherwise(good)
    parsed = messages.withColumns({"day": F.to_date("msg_ts"), "doc": F.try_parse_json("value")})
    checked = parsed.withColumn("good", F.coalesce(good, F.lit(False)))

    clicks = checked.where((F.col("topic") == "clicks") & F.col("good"))
    days = checked.select(F.col("day").alias("_day")).distinct()
    place = F.struct("msg_ts", "partition", "offset")
    loaded = open_table(spark, f"{root}/clicks", CLICKS)
    loaded = loaded.join(F.broadcast(days), F.col("day") == F.col("_day"), "left_anti")
    keyed = [df.where("key is not null").select("key", place.alias("place")) for df in (clicks, loaded)]
    first = keyed[0].unionByName(keyed[1]).groupBy("key").agg(F.min("place").alias("first"))
    # The table is read while this load is worked out, and replaced afterwards.
    repeats = clicks.select("key", "day", "partition", "offset", place.alias("place")).join(first, "key").where("place > first")
    repeats_path = work_dir(spark, "repeated-clicks")
    repeats.select("day", "partition", "offset").write.parquet(repeats_path)
    repeats = spark.read.schema("day date, partition int, offset bigint").parquet(repeats_path)

    for name, (_, columns) in fields.items():
        rows = checked.where((F.col("topic") == name) & F.col("good"))
        if name == "clicks":
            rows = rows.join(repeats.drop("day"), ["partition", "offset"], "left_anti")
        replace_days(rows.select(*SOURCE, *[c.alias(n) for n, c in columns.items()], "day"), f"{root}/{name}")
    replace_days(checked.where(~F.col("good")).select("topic", *SOURCE, "value", "day"), f"{root}/quarantine")

    count = F.count(F.when(F.col("good"), 1))
    totals = checked.groupBy("topic", "day").agg(count.alias("good"), F.count(F.when(~F.col("good"), 1)).alias("rejected"))
    again = repeats.groupBy(F.lit("clicks").alias("topic"), "day").agg(F.count(F.lit(1)).alias("again"))
    again_or_none = F.coalesce("again", F.lit(0)).cast("bigint")
    return totals.join(again, ["topic", "day"], "left").select(
        "topic", "day", (F.col("good") - again_or_none).alias("accepted"), again_or_none.alias("repeats"), "rejected"
    )


def topic_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the topic dump into typed tables, and report messages accepted, repeated and rejected per topic and day."""
    configure(spark)
    return ingest_topics(read_table(spark, base, "topic_messages"), work_dir(spark, "topic-tables"))


TOPIC_INGEST_SQL = """
WITH m AS (SELECT *, CAST(msg_ts AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN json_valid(value) THEN value::JSON END AS d FROM topic_messages),
c AS (SELECT *, coalesce(CASE topic
    WHEN 'browse' THEN json_type(d, '$.userID') = 'VARCHAR' AND json_type(d, '$.eventType') = 'VARCHAR'
      AND json_type(d, '$.productID') = 'VARCHAR' AND json_type(d, '$.eventTime') = 'VARCHAR'
      AND try_strptime(d->>'$.eventTime', '%Y-%m-%d %H:%M:%S') IS NOT NULL
    WHEN 'product' THEN json_type(d, '$.updatedAt') = 'VARCHAR' AND try_strptime(d->>'$.updatedAt', '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND coalesce(json_type(d, '$.productPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), TRUE)
    WHEN 'clicks' THEN json_type(d, '$.user') = 'VARCHAR' AND json_type(d, '$.url') = 'VARCHAR' AND json_type(d, '$.cTime') = 'VARCHAR'
    WHEN 'words' THEN regexp_matches(value, '^[0-9]+,')
    WHEN 'thresholds' THEN regexp_full_match(value, '\\s*[+-]?[0-9]+\\s*') END, FALSE) AS good FROM m),
r AS (SELECT *, good AND topic = 'clicks' AND key IS NOT NULL
             AND row_number() OVER (PARTITION BY topic, good, key ORDER BY msg_ts, partition, "offset") > 1 AS again FROM c)
SELECT topic, day, count(*) FILTER (WHERE good AND NOT again) AS accepted, count(*) FILTER (WHERE again) AS repeats,
       count(*) FILTER (WHERE NOT good) AS rejected
FROM r GROUP BY topic, day
"""
