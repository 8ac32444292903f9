"""How late the rows of the live feeds arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.operators.lateness import prior_max
from chronoframe.session import configure
from chronoframe.sources.tables import read_table

# Live feeds and their event times in milliseconds.
FEEDS = {
    "user_behavior": "ts_s * 1000",
    "ad_click_log": "ts_s * 1000",
    "order_log": "ts_s * 1000",
    "receipt_log": "ts_s * 1000",
    "sensor_readings": "ts_ms",
}


def delays_needed(rows: DataFrame, ts_ms: str, arrival: str = "received_at") -> DataFrame:
    """How many rows need a watermark delay of ``delay_s`` whole seconds, and no less, to be on time."""
    timed = prior_max(rows.select(F.expr(ts_ms).alias("ts"), arrival), arrival, {"top": F.col("ts")})
    behind = F.ceil((F.col("top") - F.col("ts") - 1) / 1000)
    return timed.groupBy(F.greatest(behind, F.lit(0)).alias("delay_s")).agg(F.count(F.lit(1)).alias("needing"))


def watermark_delay_choice(spark: SparkSession, base: str, limits: tuple[int, ...] = (10, 1, 0)) -> DataFrame:
    """Per feed and limit, the shortest watermark delay at which no more than so many rows in a thousand are late.

    The rows of a feed are reduced to a count per delay that they need; the
    rows late at some delay are those that need a longer one.
    """
    configure(spark)
    counts = [delays_needed(read_table(spark, base, feed), ts).withColumn("feed", F.lit(feed)) for feed, ts in FEEDS.items()]
    longer = Window.partitionBy("feed").orderBy(F.col("delay_s").desc()).rowsBetween(Window.unboundedPreceding, -1)
    late = reduce(DataFrame.unionByName, counts).select(
        "feed",
        "delay_s",
        F.coalesce(F.sum("needing").over(longer), F.lit(0)).alias("late_rows"),
        F.sum("needing").over(Window.partitionBy("feed")).alias("rows"),
    )
    late = late.withColumn("limit_per_mille", F.explode(F.array(*map(F.lit, limits))))
    fitting = late.where("late_rows * 1000 <= limit_per_mille * rows").groupBy("feed", "limit_per_mille", "rows")
    chosen = fitting.agg(F.min(F.struct("delay_s", "late_rows")).alias("c"))
    return chosen.select("feed", "limit_per_mille", "c.delay_s", "c.late_rows", "rows")


WATERMARK_DELAY_CHOICE_SQL = """
WITH f AS (SELECT 'user_behavior' AS feed, ts_s * 1000 AS ts, received_at FROM user_behavior
           UNION ALL SELECT 'ad_click_log', ts_s * 1000, received_at FROM ad_click_log
           UNION ALL SELECT 'order_log', ts_s * 1000, received_at FROM order_log
           UNION ALL SELECT 'receipt_log', ts_s * 1000, received_at FROM receipt_log
           UNION ALL SELECT 'sensor_readings', ts_ms, received_at FROM sensor_readings),
m AS (SELECT feed, ts, max(ts) OVER (PARTITION BY feed ORDER BY received_at
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS top FROM f),
d AS (SELECT DISTINCT feed, greatest(0, CAST(ceil((coalesce(top, ts) - ts - 1) / 1000.0) AS BIGINT)) AS delay_s FROM m),
n AS (SELECT d.feed, d.delay_s, count(*) AS rows, count(*) FILTER (WHERE m.ts < m.top - 1000 * d.delay_s - 1) AS late_rows
      FROM d JOIN m USING (feed) GROUP BY ALL)
SELECT feed, CAST(l AS INTEGER) AS limit_per_mille, min(delay_s) AS delay_s, arg_min(late_rows, delay_s) AS late_rows, rows
FROM n, (VALUES (10), (1), (0)) t(l) WHERE late_rows * 1000 <= l * rows GROUP BY feed, l, rows
"""
