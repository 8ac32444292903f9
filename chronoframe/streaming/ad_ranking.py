"""Ranking of ads by clicks per sliding hour, without the clicks of people who click one ad all day.

Two stages share one stream.  The first lets through the earliest clicks of
each user, ad and local day up to a limit; how many it has let through is
state.  The second judges which windows are still open when a valid click
arrives, and keeps counts per range of windows instead of one per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.operators.ranking import interval_top_n, top_n
from chronoframe.operators.windows import window_bounds
from chronoframe.streaming.arrivals import BatchTables, Progress, advance, open_windows, run_batches, with_earlier_top

KEYS = ["user_id", "ad_id", "day"]
CLICK = "user_id bigint, ad_id bigint, province string, city string, ts_s bigint, received_at timestamp"
PASSED = "user_id bigint, ad_id bigint, day bigint, clicks bigint"
RANGES = "province string, ad_id bigint, m_from bigint, m_to bigint, w bigint"


def run_ad_ranking(
    clicks: DataFrame, root: str, limit: int = 99, size: int = 3600, slide: int = 10, delay: int = 30, day_offset: int = 8 * 3600
) -> None:
    """Take new clicks into the tables ``ranges`` and ``late`` under ``root``.

    A window stays open until a valid click is ``delay`` seconds or more past
    its end.  Days begin at midnight of the zone ``day_offset`` seconds ahead of UTC.
    """

    def step(batch: DataFrame, tables: BatchTables) -> Progress:
        dated = batch.withColumn("day", F.floor((F.col("ts_s") + day_offset) / 86_400))
        # Days are read from the state only as far back as this batch reaches.
        first_day = dated.agg(F.min("day")).first()[0]
        earlier = tables.read("passed", PASSED).where(F.col("day") >= F.lit(first_day)).groupBy(*KEYS).agg(F.sum("clicks").alias("earlier"))
        order = [F.col(c).asc_nulls_first() for c in ("received_at", "ts_s", "province", "city")]
        numbered = top_n(dated, KEYS, order, limit, "click_no").join(earlier, KEYS, "left")
        tables.write("valid", numbered.where(F.col("click_no") + F.coalesce("earlier", F.lit(0)) <= limit).select(*batch.columns, "day"))
        valid = tables.written("valid", f"{CLICK}, day bigint")
        tables.write("passed", valid.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("clicks")))

        timed = with_earlier_top(valid, "ts_s", tables.progress).withColumns(open_windows("ts_s", size, slide, delay))
        tables.write("late", timed.where("m_from >= m_to").select(*batch.columns))
        counts = timed.where("m_from < m_to").groupBy("province", "ad_id", "m_from", "m_to").agg(F.count(F.lit(1)).alias("w"))
        tables.write("ranges", counts)
        return advance(valid, "ts_s", tables.progress)

    run_batches(clicks, root, step)


def late_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks that came after all their windows had closed."""
    return BatchTables(spark, root).read("late", CLICK)


def current_ranking(spark: SparkSession, root: str, n: int = 3, size: int = 3600, slide: int = 10) -> DataFrame:
    """The ``n`` (province, ad) pairs with most clicks in each window."""
    keys = ["province", "ad_id"]
    ranges = BatchTables(spark, root).read("ranges", RANGES).groupBy(*keys, "m_from", "m_to").agg(F.sum("w").alias("w"))
    ranked = interval_top_n(ranges, keys, n, 4 * (size // slide), "clicks")
    return ranked.select(*window_bounds(F.col("m"), size, slide), "rank", *keys, "clicks")
