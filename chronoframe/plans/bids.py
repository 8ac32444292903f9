"""Jobs over auction bids (``bids``): tumbling, hopping, session and cumulating windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.operators.joins import session_ids
from chronoframe.operators.windows import cumulate, hop, tumble
from chronoframe.session import configure
from chronoframe.sources.tables import read_table

MONEY = "decimal(20,2)"


def _bids(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "bids")


def _totals():
    return {"total_price": F.sum("price").cast(MONEY), "bids": F.count(F.lit(1))}


def bid_tumble_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total bid price and bid count per 10-minute event-time window."""
    return tumble(_bids(spark, base), "bid_time", "10 minutes", [], _totals())


BID_TUMBLE_TOTALS_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, bid_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, bid_time) + INTERVAL 10 MINUTE AS window_end,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_price, count(*) AS bids
FROM bids GROUP BY 1, 2
"""


def bid_hop_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total bid price per 10-minute window sliding every 5 minutes."""
    return hop(_bids(spark, base), "bid_time", "10 minutes", "5 minutes", [], _totals())


BID_HOP_TOTALS_SQL = """
WITH w AS (SELECT price, time_bucket(INTERVAL 5 MINUTE, bid_time) - INTERVAL 5 MINUTE * i AS s
           FROM bids, range(0, 2) r(i))
SELECT s AS window_start, s + INTERVAL 10 MINUTE AS window_end,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_price, count(*) AS bids
FROM w GROUP BY s
"""


def bid_sessions_per_lot(spark: SparkSession, base: str, gap_seconds: int = 180) -> DataFrame:
    """Bidding sessions per lot, closed by 3 minutes without a bid, with bounds and totals.

    Sessions come from the two-level previous-bid scan (bucketed by hour),
    so a lot with a burst holding a large share of all bids is not ordered
    in one task; :func:`~chronoframe.operators.windows.sessionize` is the
    same grouping with Spark's ``session_window``.
    """
    bids = _bids(spark, base).withColumn("_t", F.unix_micros("bid_time"))
    sessions = session_ids(
        bids, "item", "_t", gap_seconds * 1_000_000, bucket_width=3600 * 1_000_000, with_bounds=False
    )
    return sessions.groupBy("item", "session_no").agg(
        F.timestamp_micros(F.min("_t")).alias("session_start"),
        F.timestamp_micros(F.max("_t") + F.lit(gap_seconds * 1_000_000)).alias("session_end"),
        *[c.alias(n) for n, c in _totals().items()],
    ).drop("session_no")


BID_SESSIONS_PER_LOT_SQL = """
WITH e AS (SELECT *, lag(bid_time) OVER (PARTITION BY item ORDER BY bid_time) AS pv FROM bids),
s AS (SELECT *, sum(CASE WHEN pv IS NULL OR bid_time - pv > INTERVAL 3 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY item ORDER BY bid_time ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT item, min(bid_time) AS session_start, max(bid_time) + INTERVAL 3 MINUTE AS session_end,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_price, count(*) AS bids
FROM s GROUP BY item, sid
"""


def bid_cumulative_totals(spark: SparkSession, base: str, step_seconds: int = 120, day_seconds: int = 86400) -> DataFrame:
    """Running daily bid total, reported every 2 minutes from the day's first bid to midnight."""
    return cumulate(
        _bids(spark, base),
        "bid_time",
        step_seconds,
        day_seconds,
        {"p": F.sum("price"), "n": F.count(F.lit(1))},
        {
            "total_price": lambda w: F.sum("p").over(w).cast(MONEY),
            "bids": lambda w: F.sum("n").over(w).cast("bigint"),
        },
    )


BID_CUMULATIVE_TOTALS_SQL = """
WITH b AS (SELECT price, date_trunc('day', bid_time) AS d,
                  CAST(floor(epoch(bid_time - date_trunc('day', bid_time)) / 120) AS BIGINT) AS st FROM bids),
f AS (SELECT d, min(st) AS fs FROM b GROUP BY d),
g AS (SELECT f.d, k FROM f, range(0, 720) r(k) WHERE k >= f.fs)
SELECT g.d AS window_start, g.d + INTERVAL 2 MINUTE * (g.k + 1) AS window_end,
       CAST(sum(b.price) AS DECIMAL(20,2)) AS total_price, count(b.d) AS bids
FROM g LEFT JOIN b ON b.d = g.d AND b.st <= g.k GROUP BY g.d, g.k
"""
