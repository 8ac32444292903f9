"""Jobs over app marketing events and jobs that merge several user feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.session import configure, work_dir
from chronoframe.sinks.files import write_delimited
from chronoframe.sources.tables import read_table


def _events(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "app_events")


def channel_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """App events per exact (channel, behaviour); a null channel is its own group."""
    return _events(spark, base).groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("events"))


CHANNEL_BEHAVIOR_COUNTS_SQL = "SELECT channel, behavior, count(*) AS events FROM app_events GROUP BY ALL"


def behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """App events per behaviour over all channels."""
    return _events(spark, base).groupBy("behavior").agg(F.count(F.lit(1)).alias("events"))


BEHAVIOR_COUNTS_SQL = "SELECT behavior, count(*) AS events FROM app_events GROUP BY ALL"


def channel_counts_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the final per-(channel, behaviour) counts as a '|'-separated text table and read it back."""
    counts = channel_behavior_counts(spark, base)
    path = out or work_dir(spark, "channel-counts")
    write_delimited(counts, path, sep="|")
    return spark.read.text(path).select(F.col("value").alias("line"))


CHANNEL_COUNTS_CSV_SQL = """
SELECT coalesce(channel, '') || '|' || behavior || '|' || CAST(count(*) AS VARCHAR) AS line
FROM app_events GROUP BY channel, behavior
"""


def user_activity_union(spark: SparkSession, base: str) -> DataFrame:
    """Shop, app and ad activity mapped to one shape and combined into a single feed."""
    configure(spark)
    shop = read_table(spark, base, "user_behavior").select(
        F.lit("shop").alias("source"), "user_id", F.col("behavior").alias("action"),
        (F.col("ts_s") * F.lit(1000)).alias("ts_ms"),
    )
    app = read_table(spark, base, "app_events").select(
        F.lit("app").alias("source"), "user_id", F.col("behavior").alias("action"), "ts_ms"
    )
    ads = read_table(spark, base, "ad_click_log").select(
        F.lit("ad").alias("source"), "user_id", F.lit("click").alias("action"),
        (F.col("ts_s") * F.lit(1000)).alias("ts_ms"),
    )
    return shop.unionByName(app).unionByName(ads)


USER_ACTIVITY_UNION_SQL = """
SELECT 'shop' AS source, user_id, behavior AS action, ts_s * 1000 AS ts_ms FROM user_behavior
UNION ALL SELECT 'app', user_id, behavior, ts_ms FROM app_events
UNION ALL SELECT 'ad', user_id, 'click', ts_s * 1000 FROM ad_click_log
"""


def two_feed_flat_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge ad clicks and app events, each row giving zero to many labelled rows."""
    configure(spark)

    def labelled(kind: str, value):
        return F.when(value.isNotNull() & (value != ""), F.struct(F.lit(kind).alias("kind"), value.alias("label")))

    clicks = read_table(spark, base, "ad_click_log").select(
        "user_id",
        F.explode(
            F.filter(
                F.array(labelled("province", F.col("province")), labelled("city", F.col("city"))),
                lambda x: x.isNotNull(),
            )
        ).alias("t"),
    )
    apps = read_table(spark, base, "app_events").where(F.col("channel").isNotNull()).select(
        "user_id", F.struct(F.lit("channel").alias("kind"), F.col("channel").alias("label")).alias("t")
    )
    return clicks.unionByName(apps).select(F.col("t.kind").alias("kind"), "user_id", F.col("t.label").alias("label"))


TWO_FEED_FLAT_MERGE_SQL = """
SELECT 'province' AS kind, user_id, province AS label FROM ad_click_log WHERE province IS NOT NULL AND province <> ''
UNION ALL SELECT 'city', user_id, city FROM ad_click_log WHERE city IS NOT NULL AND city <> ''
UNION ALL SELECT 'channel', user_id, channel FROM app_events WHERE channel IS NOT NULL
"""


def app_channel_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per marketing channel: distinct users who downloaded, installed, updated and uninstalled, and the install rate.

    A null channel is its own group; ``install_rate`` is installers over
    downloaders as a double (null without downloaders).
    """
    events = _events(spark, base)

    def users(kind: str):
        return F.count_distinct(F.when(F.col("behavior") == kind, F.col("user_id")))

    return events.groupBy("channel").agg(
        users("download").alias("downloaders"),
        users("install").alias("installers"),
        users("update").alias("updaters"),
        users("uninstall").alias("uninstallers"),
    ).withColumn(
        "install_rate",
        F.when(F.col("downloaders") > 0, F.col("installers").cast("double") / F.col("downloaders").cast("double")),
    )


APP_CHANNEL_FUNNEL_SQL = """
SELECT channel,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'download') AS downloaders,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'install') AS installers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'update') AS updaters,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'uninstall') AS uninstallers,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE behavior = 'download') > 0
            THEN CAST(count(DISTINCT user_id) FILTER (WHERE behavior = 'install') AS DOUBLE)
                 / count(DISTINCT user_id) FILTER (WHERE behavior = 'download') END AS install_rate
FROM app_events GROUP BY channel
"""
