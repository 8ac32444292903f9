"""Jobs over the ad click log (``ad_click_log``).

Event time is ``ts_s`` (epoch seconds); ``received_at`` orders the stream.
Groups use exact ``(province, ad_id)`` values: case and blanks matter and a
null province is a group of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.operators.lateness import closing_times, pane_first_arrival
from chronoframe.operators.ranking import interval_top_n
from chronoframe.operators.windows import window_bounds, window_end_ranges, window_intervals
from chronoframe.session import configure, materialize, work_dir
from chronoframe.sources.tables import read_table, stream_feed
from chronoframe.streaming.ad_ranking import current_ranking, run_ad_ranking

# local calendar day of the ad network, as an offset from UTC in seconds
LOCAL_OFFSET_SECONDS = 8 * 3600


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "ad_click_log")


def top_ads_by_province(
    spark: SparkSession,
    base: str,
    size: int = 3600,
    slide: int = 10,
    delay: int = 20,
    lateness: int = 10,
    n: int = 3,
) -> DataFrame:
    """Top ``n`` (province, ad) pairs by clicks per sliding hour, ranked across provinces.

    A click counts in a window unless the watermark (largest click time seen
    minus ``delay``) passed the window end plus the allowed ``lateness``
    before the click arrived.  Each window is ranked once with every
    admitted click.  Clicks are counted per 10-second pane; each pane count
    covers an interval of 360 window ends, and running sums over the
    intervals rank every window without copying counts into each of them.
    """
    clicks = _clicks(spark, base)
    panes = pane_first_arrival(clicks, F.col("ts_s"), F.col("received_at"), slide, delay + lateness)
    closing = closing_times(panes, window_end_ranges(clicks, F.col("ts_s"), slide, size // slide))
    intervals = materialize(
        window_intervals(clicks, ["province", "ad_id"], F.col("ts_s"), size, slide, closing, F.col("received_at"))
    )
    ranked = interval_top_n(intervals, ["province", "ad_id"], n, block=4 * (size // slide), count_name="clicks")
    return ranked.select(*window_bounds(F.col("m"), size, slide), "rank", "province", "ad_id", "clicks")


TOP_ADS_BY_PROVINCE_SQL = """
WITH c AS (SELECT province, ad_id, ts_s, received_at FROM ad_click_log),
pm AS (SELECT ts_s, min(received_at) AS ra FROM c GROUP BY ts_s),
cw AS (SELECT province, ad_id, received_at, (CAST(floor(ts_s / 10) AS BIGINT) + i) * 10 AS we
       FROM c, range(1, 361) r(i)),
ends AS (SELECT DISTINCT we FROM cw),
cl AS (SELECT e.we, min(pm.ra) AS closes_at FROM ends e LEFT JOIN pm ON pm.ts_s >= e.we + 30 GROUP BY e.we),
cnt AS (SELECT cw.we, province, ad_id, count(*) AS clicks FROM cw JOIN cl USING (we)
        WHERE cl.closes_at IS NULL OR cw.received_at <= cl.closes_at GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY clicks DESC, province ASC NULLS FIRST, ad_id) AS rk
      FROM cnt)
SELECT to_timestamp(we - 3600) AS window_start, to_timestamp(we) AS window_end, CAST(rk AS INTEGER) AS rank,
       province, ad_id, clicks
FROM r WHERE rk <= 3
"""


def top_ads_late_clicks(
    spark: SparkSession, base: str, size: int = 3600, slide: int = 10, delay: int = 20, lateness: int = 10
) -> DataFrame:
    """Clicks that arrive after every window they belong to has closed (side output of the ranking)."""
    clicks = _clicks(spark, base)
    panes = pane_first_arrival(clicks, F.col("ts_s"), F.col("received_at"), slide, delay + lateness)
    last_end = F.floor(F.col("ts_s") / F.lit(slide)) + F.lit(size // slide)
    needed = clicks.select(last_end.alias("k")).distinct()
    closing = closing_times(panes, needed)
    return (
        clicks.join(closing, last_end == F.col("k"), "left")
        .where(F.col("closes_at").isNotNull() & (F.col("received_at") > F.col("closes_at")))
        .select("user_id", "ad_id", "province", "city", "ts_s", "received_at")
    )


TOP_ADS_LATE_CLICKS_SQL = """
WITH c AS (SELECT *, CAST(floor(ts_s / 10) AS BIGINT) * 10 + 3600 AS le FROM ad_click_log),
ends AS (SELECT DISTINCT le FROM c),
cl AS (SELECT e.le, min(x.received_at) AS closes_at FROM ends e LEFT JOIN ad_click_log x
       ON x.ts_s >= e.le + 30 GROUP BY e.le)
SELECT user_id, ad_id, province, city, ts_s, received_at FROM c JOIN cl USING (le)
WHERE cl.closes_at IS NOT NULL AND c.received_at > cl.closes_at
"""


def ad_click_blacklist(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """Per user, ad and local day: clicks below ``limit`` pass with their number, click ``limit`` alerts.

    Clicks are numbered in arrival order within each ``(user, ad, local
    day)``; numbering restarts each local day, which is the key's state
    clean-up.  Only the first ``limit`` clicks of a key matter, so the
    ``row_number() <= limit`` filter lets each task keep at most ``limit``
    rows per key before the shuffle, even for a user who clicks one ad all day.
    Alerts are the rows with kind ``'alert'`` (see :func:`blacklist_alerts`).
    """
    from chronoframe.operators.ranking import top_n

    clicks = _clicks(spark, base)
    day = F.date_from_unix_date(F.floor((F.col("ts_s") + F.lit(LOCAL_OFFSET_SECONDS)) / F.lit(86400)).cast("int"))
    keyed = clicks.select("user_id", "ad_id", day.alias("local_day"), "received_at", "ts_s", "province", "city")
    numbered = top_n(
        keyed,
        ["user_id", "ad_id", "local_day"],
        [F.col("received_at"), F.col("ts_s"), F.col("province"), F.col("city")],
        limit,
        rank_name="click_no",
    )
    return numbered.select(
        "user_id",
        "ad_id",
        "local_day",
        F.col("click_no").cast("bigint").alias("click_no"),
        F.when(F.col("click_no") < limit, F.lit("pass")).otherwise(F.lit("alert")).alias("kind"),
    )


def blacklist_alerts(blacklist: DataFrame) -> DataFrame:
    """The alert output of :func:`ad_click_blacklist`: at most one row per user, ad and local day."""
    return blacklist.where(F.col("kind") == "alert")


AD_CLICK_BLACKLIST_SQL = """
WITH k AS (SELECT user_id, ad_id,
                  CAST(to_timestamp(ts_s + 28800) AT TIME ZONE 'UTC' AS DATE) AS local_day,
                  row_number() OVER (PARTITION BY user_id, ad_id,
                      CAST(to_timestamp(ts_s + 28800) AT TIME ZONE 'UTC' AS DATE)
                      ORDER BY received_at, ts_s, province, city) AS click_no
           FROM ad_click_log)
SELECT user_id, ad_id, local_day, click_no, CASE WHEN click_no < 100 THEN 'pass' ELSE 'alert' END AS kind
FROM k WHERE click_no <= 100
"""


def ad_clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per exact (province, ad) over the whole log."""
    return _clicks(spark, base).groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


AD_CLICKS_BY_PROVINCE_SQL = "SELECT province, ad_id, count(*) AS clicks FROM ad_click_log GROUP BY ALL"


def province_click_view(spark: SparkSession, base: str, province: str = "Northmarch") -> DataFrame:
    """Register the click log as a view with renamed fields and select one province in SQL.

    The result is append-only: each click maps to at most one output row.
    """
    clicks = _clicks(spark, base)
    suffix = uuid.uuid4().hex[:8]
    renamed = f"clicks_{suffix}"
    selected = f"province_clicks_{suffix}"
    clicks.select("user_id", "ad_id", "province", "city", "ts_s").toDF("uid", "ad", "province", "city", "ts") \
        .createOrReplaceTempView(renamed)
    spark.sql(f"SELECT uid, ad, city, ts FROM {renamed} WHERE province = :p", args={"p": province}) \
        .createOrReplaceTempView(selected)
    return spark.table(selected)


PROVINCE_CLICK_VIEW_SQL = (
    "SELECT user_id AS uid, ad_id AS ad, city, ts_s AS ts FROM ad_click_log WHERE province = 'Northmarch'"
)


def ad_daily_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per ad and local day (UTC+08:00): clicks and distinct clicking users."""
    clicks = _clicks(spark, base)
    day = F.date_from_unix_date(F.floor((F.col("ts_s") + F.lit(LOCAL_OFFSET_SECONDS)) / F.lit(86400)).cast("int"))
    return clicks.groupBy("ad_id", day.alias("local_day")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")
    )


AD_DAILY_REACH_SQL = """
SELECT ad_id, CAST(to_timestamp(ts_s + 28800) AT TIME ZONE 'UTC' AS DATE) AS local_day,
       count(*) AS clicks, count(DISTINCT user_id) AS users
FROM ad_click_log GROUP BY ALL
"""


def top_ads_without_fraud(spark: SparkSession, base: str) -> DataFrame:
    """Top three (province, ad) pairs per sliding hour from the click stream, by the first 99 clicks per user, ad and local day."""
    configure(spark)
    root = work_dir(spark, "ad-ranking")
    run_ad_ranking(stream_feed(spark, base, "ad_click_log"), root)
    return current_ranking(spark, root)


VALID_CLICKS_SQL = """
SELECT * FROM ad_click_log QUALIFY row_number() OVER (
    PARTITION BY user_id, ad_id, (ts_s + 28800) // 86400
    ORDER BY received_at, ts_s, province NULLS FIRST, city NULLS FIRST) <= 99
"""
TOP_ADS_WITHOUT_FRAUD_SQL = TOP_ADS_BY_PROVINCE_SQL.replace("FROM ad_click_log", f"FROM ({VALID_CLICKS_SQL})")
