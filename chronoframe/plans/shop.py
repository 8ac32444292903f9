"""Jobs over the shop behaviour log (``user_behavior``).

A page view is a row whose ``behavior`` is exactly ``'pv'``.  Event time is
``ts_s`` (epoch seconds); ``received_at`` is the collector's arrival time and
defines the stream order used for watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.operators.joins import session_ids
from chronoframe.operators.lateness import closing_times, is_on_time, pane_first_arrival
from chronoframe.operators.ranking import interval_top_n
from chronoframe.operators.running import with_time_buckets
from chronoframe.operators.together import most_shared
from chronoframe.operators.windows import window_bounds, window_end_ranges, window_intervals
from chronoframe.session import configure, materialize
from chronoframe.sources.tables import read_table
from chronoframe.streaming.hot_windows import HotWindows

PAGE_VIEW = "pv"


def _log(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "user_behavior")


def hot_items(spark: SparkSession, base: str, size: int = 3600, slide: int = 300, delay: int = 5, n: int = 3) -> DataFrame:
    """Top ``n`` most-viewed items per sliding event-time window.

    The watermark follows every row of the log (any behaviour), lagging the
    largest event time seen by ``delay`` seconds; a view that arrives after
    the watermark passed the end of one of its windows is not counted there.
    Views are counted per item and 5-minute pane; each pane count covers an
    interval of 12 window ends, and running sums over those intervals rank the
    items of every window by views (descending) then item id, without
    copying counts into each window.
    """
    log = _log(spark, base)
    views = log.where(F.col("behavior") == PAGE_VIEW)
    panes = pane_first_arrival(log, F.col("ts_s"), F.col("received_at"), slide, delay)
    closing = closing_times(panes, window_end_ranges(views, F.col("ts_s"), slide, size // slide))
    intervals = materialize(
        window_intervals(views, ["item_id"], F.col("ts_s"), size, slide, closing, F.col("received_at"))
    )
    ranked = interval_top_n(intervals, ["item_id"], n, block=4 * (size // slide), count_name="views")
    return ranked.select(*window_bounds(F.col("m"), size, slide), "rank", "item_id", "views")


HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, ts_s, received_at FROM user_behavior WHERE behavior = 'pv'),
vw AS (SELECT item_id, received_at, (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS we
       FROM v, range(1, 13) r(i)),
ends AS (SELECT DISTINCT we FROM vw),
cl AS (SELECT e.we, min(u.received_at) AS closes_at
       FROM ends e LEFT JOIN user_behavior u ON u.ts_s >= e.we + 5 GROUP BY e.we),
c AS (SELECT vw.we, vw.item_id, count(*) AS views FROM vw JOIN cl USING (we)
      WHERE cl.closes_at IS NULL OR vw.received_at <= cl.closes_at GROUP BY vw.we, vw.item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY views DESC, item_id) AS rk FROM c)
SELECT to_timestamp(we - 3600) AS window_start, to_timestamp(we) AS window_end,
       CAST(rk AS INTEGER) AS rank, item_id, views
FROM r WHERE rk <= 3
"""


def hot_items_as_they_close(log: DataFrame) -> HotWindows:
    """The ranking of :func:`hot_items` over a stream of the log; each window is written once, when it closes."""
    return HotWindows(log, ["item_id"], "ts_s", F.col("behavior") == PAGE_VIEW, size=3600, slide=300, delay=5, count="views")


def page_view_total(spark: SparkSession, base: str) -> DataFrame:
    """Number of page views in the whole log (one row)."""
    return _log(spark, base).where(F.col("behavior") == PAGE_VIEW).agg(F.count(F.lit(1)).alias("page_views"))


PAGE_VIEW_TOTAL_SQL = "SELECT count(*) AS page_views FROM user_behavior WHERE behavior = 'pv'"


def unique_visitor_total(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct users among page views (one row)."""
    return (
        _log(spark, base)
        .where(F.col("behavior") == PAGE_VIEW)
        .agg(F.count_distinct("user_id").alias("unique_visitors"))
    )


UNIQUE_VISITOR_TOTAL_SQL = (
    "SELECT count(DISTINCT user_id) AS unique_visitors FROM user_behavior WHERE behavior = 'pv'"
)


def _counted_hourly_views(spark: SparkSession, base: str, delay: int) -> DataFrame:
    """Page views with their event hour, without those that arrived after their hour closed.

    The watermark here follows page views only (other rows are removed
    before event time is assigned).
    """
    views = _log(spark, base).where(F.col("behavior") == PAGE_VIEW)
    panes = pane_first_arrival(views, F.col("ts_s"), F.col("received_at"), 3600, delay)
    hour = F.floor(F.col("ts_s") / F.lit(3600))
    needed = views.select((hour + F.lit(1)).alias("k")).distinct()
    closing = closing_times(panes, needed)
    return (
        views.withColumn("m", hour + F.lit(1))
        .join(closing, F.col("m") == F.col("k"), "left")
        .where(is_on_time(F.col("received_at"), F.col("closes_at")))
    )


def hourly_page_views(spark: SparkSession, base: str, delay: int = 5) -> DataFrame:
    """Page views per event-time hour; views arriving after their hour closed are dropped."""
    counted = _counted_hourly_views(spark, base, delay)
    return counted.groupBy("m").agg(F.count(F.lit(1)).alias("page_views")).select(
        *window_bounds(F.col("m"), 3600, 3600), "page_views"
    )


HOURLY_VIEWS_BASE_SQL = """
WITH v AS (SELECT user_id, ts_s, received_at, (CAST(floor(ts_s / 3600) AS BIGINT) + 1) * 3600 AS he
           FROM user_behavior WHERE behavior = 'pv'),
ends AS (SELECT DISTINCT he FROM v),
cl AS (SELECT e.he, min(u.received_at) AS closes_at
       FROM ends e LEFT JOIN v u ON u.ts_s >= e.he + 5 GROUP BY e.he),
kept AS (SELECT v.* FROM v JOIN cl USING (he) WHERE cl.closes_at IS NULL OR v.received_at <= cl.closes_at)
"""

HOURLY_PAGE_VIEWS_SQL = HOURLY_VIEWS_BASE_SQL + """
SELECT to_timestamp(he - 3600) AS window_start, to_timestamp(he) AS window_end, count(*) AS page_views
FROM kept GROUP BY he
"""


def hourly_unique_visitors(spark: SparkSession, base: str, delay: int = 5) -> DataFrame:
    """Exact distinct page-viewing users per event-time hour, late views dropped."""
    counted = _counted_hourly_views(spark, base, delay)
    return counted.groupBy("m").agg(F.count_distinct("user_id").alias("unique_visitors")).select(
        *window_bounds(F.col("m"), 3600, 3600), "unique_visitors"
    )


HOURLY_UNIQUE_VISITORS_SQL = HOURLY_VIEWS_BASE_SQL + """
SELECT to_timestamp(he - 3600) AS window_start, to_timestamp(he) AS window_end,
       count(DISTINCT user_id) AS unique_visitors
FROM kept GROUP BY he
"""


def hourly_unique_visitors_approx(spark: SparkSession, base: str, delay: int = 5, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct page-viewing users per hour with a HyperLogLog++ sketch.

    Memory per hour is fixed by ``rsd`` instead of growing with the users,
    and sketches merge map-side before the shuffle.
    """
    counted = _counted_hourly_views(spark, base, delay)
    return counted.groupBy("m").agg(F.approx_count_distinct("user_id", rsd).alias("approx_visitors")).select(
        *window_bounds(F.col("m"), 3600, 3600), "approx_visitors"
    )


def daily_category_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Views, cart adds, favourites and purchases per item category and UTC day."""
    log = _log(spark, base)
    b = F.col("behavior")

    def n(kind: str):
        return F.count(F.when(b == kind, F.lit(1)))

    return (
        log.groupBy("category_id", F.to_date(F.timestamp_seconds("ts_s")).alias("day"))
        .agg(n("pv").alias("views"), n("cart").alias("carts"), n("fav").alias("favs"), n("buy").alias("buys"))
        .withColumn(
            "buy_rate",
            F.when(F.col("views") > 0, F.col("buys").cast("double") / F.col("views").cast("double")),
        )
    )


DAILY_CATEGORY_FUNNEL_SQL = """
SELECT category_id, CAST(to_timestamp(ts_s) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN CAST(count(*) FILTER (WHERE behavior = 'buy') AS DOUBLE)
                 / count(*) FILTER (WHERE behavior = 'pv') END AS buy_rate
FROM user_behavior GROUP BY ALL
"""


def view_buy_conversion_window(spark: SparkSession, base: str, lookback: int = 3600) -> DataFrame:
    """For each purchase, the views of the same item by the same user in the preceding hour.

    Views and purchases are first collapsed to counts per distinct
    ``(user, item, second)``, so a crawler repeating one view or a repeated
    purchase row costs one row in the join.  The join key adds an hour
    bucket of the view time, so one hot ``(user, item)`` pair is spread over
    its hours; each purchase probes the two buckets its look-back can touch.
    """
    log = _log(spark, base)
    views = (
        log.where(F.col("behavior") == PAGE_VIEW)
        .groupBy("user_id", "item_id", F.col("ts_s").alias("view_ts"))
        .agg(F.count(F.lit(1)).alias("n_views"))
        .withColumn("bucket", F.floor(F.col("view_ts") / F.lit(lookback)))
    )
    buys = (
        log.where(F.col("behavior") == "buy")
        .groupBy("user_id", "item_id", F.col("ts_s").alias("buy_ts_s"))
        .agg(F.count(F.lit(1)).alias("n_buys"))
    )
    probes = buys.withColumn(
        "bucket",
        F.explode(
            F.sequence(
                F.floor((F.col("buy_ts_s") - F.lit(lookback)) / F.lit(lookback)),
                F.floor(F.col("buy_ts_s") / F.lit(lookback)),
            )
        ),
    )
    cond = [
        probes.user_id == views.user_id,
        probes.item_id == views.item_id,
        probes.bucket == views.bucket,
        views.view_ts.between(probes.buy_ts_s - F.lit(lookback), probes.buy_ts_s),
    ]
    matched = (
        probes.join(views, cond, "left")
        .groupBy(probes.user_id, probes.item_id, probes.buy_ts_s, probes.n_buys)
        .agg(
            F.coalesce(F.sum("n_views"), F.lit(0)).cast("bigint").alias("views_before"),
            F.max("view_ts").alias("last_view_ts_s"),
        )
    )
    return matched.select(
        "user_id",
        "item_id",
        "buy_ts_s",
        "views_before",
        "last_view_ts_s",
        F.explode(F.sequence(F.lit(1), F.col("n_buys"))).alias("_copy"),
    ).drop("_copy")


VIEW_BUY_CONVERSION_WINDOW_SQL = """
SELECT b.user_id, b.item_id, b.ts_s AS buy_ts_s,
       (SELECT count(*) FROM user_behavior v WHERE v.behavior = 'pv' AND v.user_id = b.user_id
          AND v.item_id = b.item_id AND v.ts_s BETWEEN b.ts_s - 3600 AND b.ts_s) AS views_before,
       (SELECT max(v.ts_s) FROM user_behavior v WHERE v.behavior = 'pv' AND v.user_id = b.user_id
          AND v.item_id = b.item_id AND v.ts_s BETWEEN b.ts_s - 3600 AND b.ts_s) AS last_view_ts_s
FROM user_behavior b WHERE b.behavior = 'buy'
"""


def hourly_behavior_text_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Archive the log as comma-separated text lines in one folder per arrival hour.

    Numbers are written in plain decimal and a null field as an empty
    string.  Part files roll at about 1 MiB; a streaming run with
    :func:`chronoframe.streaming.archive.archive_stream` also rolls every
    minute.  Returns the lines read back from the folders.
    """
    from chronoframe.session import work_dir
    from chronoframe.sinks.files import delimited_line, read_bucketed_text, write_bucketed_text

    log = _log(spark, base)
    path = out or work_dir(spark, "behavior-archive")
    write_bucketed_text(log, path, archive_bucket(), archive_line())
    return read_bucketed_text(spark, path)


def archive_bucket():
    return F.date_format(F.col("received_at"), "yyyy-MM-dd HH")


def archive_line():
    from chronoframe.sinks.files import delimited_line

    return delimited_line([F.col(c) for c in ("user_id", "item_id", "category_id", "behavior", "ts_s")])


HOURLY_BEHAVIOR_TEXT_FILES_SQL = """
SELECT strftime(received_at, '%Y-%m-%d %H') AS bucket,
       concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
                 coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''), coalesce(CAST(ts_s AS VARCHAR), ''))
       AS line
FROM user_behavior
"""


def user_session_stats(spark: SparkSession, base: str, gap_seconds: int = 1800) -> DataFrame:
    """Shop sessions per user: activity closed by ``gap_seconds`` without an action, on event time.

    One row per (user, session) with its bounds, number of actions, page
    views, cart adds and purchases.  Sessions are found with the two-level
    "previous row" scan, so a crawler producing a large share of the log is
    spread over its time buckets instead of landing in one task.
    Actions at one time always share a session.
    """
    log = with_time_buckets(_log(spark, base).withColumn("_at", F.timestamp_seconds("ts_s")), ["user_id"], "_at")
    numbered = session_ids(log, "user_id", "ts_s", gap_seconds, with_bounds=False, bucket="time_bucket")
    b = F.col("behavior")
    return numbered.groupBy("user_id", "session_no").agg(
        F.timestamp_seconds(F.min("ts_s")).alias("session_start"),
        F.timestamp_seconds(F.max("ts_s") + F.lit(gap_seconds)).alias("session_end"),
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(b == PAGE_VIEW, 1)).alias("views"),
        F.count(F.when(b == "cart", 1)).alias("carts"),
        F.count(F.when(b == "buy", 1)).alias("buys"),
    )


USER_SESSION_STATS_SQL = """
WITH e AS (SELECT *, lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s, received_at) AS pv FROM user_behavior),
s AS (SELECT *, sum(CASE WHEN pv IS NULL OR ts_s - pv > 1800 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY ts_s, received_at ROWS UNBOUNDED PRECEDING) AS session_no FROM e)
SELECT user_id, session_no, to_timestamp(min(ts_s)) AS session_start, to_timestamp(max(ts_s) + 1800) AS session_end,
       count(*) AS actions, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM s GROUP BY user_id, session_no
"""


def buyer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the users who first bought on a day, how many buy again on each later day.

    Each user shrinks to the set of days with a purchase before the shuffle,
    so a user with very many purchases is no larger than any other.  Purchases
    without a user or a time belong to no cohort.
    """
    buys = _log(spark, base).where((F.col("behavior") == "buy") & F.col("user_id").isNotNull())
    day = F.to_date(F.timestamp_seconds("ts_s"))
    users = buys.groupBy("user_id").agg(F.collect_set(day).alias("days"))
    active = (
        users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_no"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohort = F.first("active_users").over(Window.partitionBy("cohort_day").orderBy("day_no"))
    return active.withColumn("cohort_users", cohort).select(
        "cohort_day", "day_no", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


BUYER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts_s) AT TIME ZONE 'UTC' AS DATE) AS day FROM user_behavior
           WHERE behavior = 'buy' AND user_id IS NOT NULL AND ts_s IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS day_no, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM d JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_users
"""


def items_bought_together(spark: SparkSession, base: str, n: int = 10, wide: int = 1000) -> DataFrame:
    """For each item the ``n`` other items that most of its buyers bought too, for recommendations.

    A buyer counts once per pair of items.  Buyers of more than ``wide`` items
    are counted without listing their pairs (see :func:`most_shared`).
    """
    buys = _log(spark, base).where(F.col("behavior") == "buy")
    return most_shared(buys, "item_id", "user_id", n, wide).select(
        F.col("item").alias("item_id"), "rank", F.col("other").alias("other_item_id"), F.col("shared").alias("buyers")
    )


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rk FROM p)
SELECT item_id, CAST(rk AS INTEGER) AS rank, other_item_id, buyers FROM r WHERE rk <= 10
"""
