"""Jobs over order lifecycle events (``order_log``) and payment receipts (``receipt_log``).

Creates and pays of one order are joined in several ways (over all history,
per tumbling, sliding or session window, per time interval), and pay events
are reconciled with the payment provider's receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.operators.joins import interval_join, session_ids, sliding_join, tumbling_join
from chronoframe.operators.lateness import prior_max
from chronoframe.operators.running import keyed_previous, keyed_running, with_time_buckets
from chronoframe.session import configure, work_dir
from chronoframe.sources.tables import read_table, stream_feed
from chronoframe.streaming.ledgers import PAYMENT_COLUMNS, payment_totals, read_ledger, update_ledger, payment_statuses


def _log(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "order_log")


def _creates(log: DataFrame) -> DataFrame:
    return log.where(F.col("event_type") == "create").select("order_id", F.col("ts_s").alias("create_ts_s"))


def _pays(log: DataFrame, with_tx: bool = False) -> DataFrame:
    cols = ["order_id", F.col("ts_s").alias("pay_ts_s")] + (["tx_id"] if with_tx else [])
    return log.where(F.col("event_type") == "pay").select(*cols)


def order_pay_history_join(spark: SparkSession, base: str) -> DataFrame:
    """Every (create, pay) pairing of an order over all history; repeated rows multiply pairs."""
    log = _log(spark, base)
    return _creates(log).join(_pays(log, with_tx=True), "order_id").select(
        "order_id", "create_ts_s", "pay_ts_s", "tx_id"
    )


ORDER_PAY_HISTORY_JOIN_SQL = """
SELECT c.order_id, c.ts_s AS create_ts_s, p.ts_s AS pay_ts_s, p.tx_id
FROM order_log c JOIN order_log p ON c.order_id = p.order_id
WHERE c.event_type = 'create' AND p.event_type = 'pay'
"""


def order_pay_tumbling_join(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """(create, pay) pairs of one order in the same ``size``-second window."""
    log = _log(spark, base)
    joined = tumbling_join(_creates(log), _pays(log), "order_id", "create_ts_s", "pay_ts_s", size)
    return joined.select(
        "order_id",
        F.timestamp_seconds(F.col("window_index") * F.lit(size)).alias("window_start"),
        F.timestamp_seconds((F.col("window_index") + F.lit(1)) * F.lit(size)).alias("window_end"),
        "create_ts_s",
        "pay_ts_s",
    )


ORDER_PAY_TUMBLING_JOIN_SQL = """
SELECT c.order_id, to_timestamp((c.ts_s // 10) * 10) AS window_start, to_timestamp((c.ts_s // 10) * 10 + 10) AS window_end,
       c.ts_s AS create_ts_s, p.ts_s AS pay_ts_s
FROM order_log c JOIN order_log p ON c.order_id = p.order_id AND c.ts_s // 10 = p.ts_s // 10
WHERE c.event_type = 'create' AND p.event_type = 'pay'
"""


def order_pay_sliding_join(spark: SparkSession, base: str, size: int = 10, slide: int = 5) -> DataFrame:
    """(create, pay) pairs of one order once per shared sliding window."""
    log = _log(spark, base)
    joined = sliding_join(_creates(log), _pays(log), "order_id", "create_ts_s", "pay_ts_s", size, slide)
    return joined.select(
        "order_id",
        F.timestamp_seconds(F.col("window_end_index") * F.lit(slide) - F.lit(size)).alias("window_start"),
        F.timestamp_seconds(F.col("window_end_index") * F.lit(slide)).alias("window_end"),
        "create_ts_s",
        "pay_ts_s",
    )


ORDER_PAY_SLIDING_JOIN_SQL = """
WITH c AS (SELECT order_id, ts_s, ts_s // 5 + i AS m FROM order_log, range(1, 3) r(i) WHERE event_type = 'create'),
p AS (SELECT order_id, ts_s, ts_s // 5 + i AS m FROM order_log, range(1, 3) r(i) WHERE event_type = 'pay')
SELECT c.order_id, to_timestamp(c.m * 5 - 10) AS window_start, to_timestamp(c.m * 5) AS window_end,
       c.ts_s AS create_ts_s, p.ts_s AS pay_ts_s
FROM c JOIN p ON c.order_id = p.order_id AND c.m = p.m
"""


def order_pay_session_join(spark: SparkSession, base: str, gap: int = 10) -> DataFrame:
    """(create, pay) pairs of one order within sessions formed over both kinds together."""
    log = _log(spark, base).where(F.col("event_type").isin("create", "pay")).select("order_id", "event_type", "ts_s")
    bucketed = with_time_buckets(log.withColumn("_at", F.timestamp_seconds("ts_s")), ["order_id"], "_at", rows_per_bucket=20_000)
    sessions = session_ids(bucketed, "order_id", "ts_s", gap, bucket="time_bucket")
    creates = sessions.where((F.col("event_type") == "create") & F.col("ts_s").isNotNull()).select(
        "order_id", "session_no", "session_start", "session_end", F.col("ts_s").alias("create_ts_s")
    )
    pays = sessions.where(F.col("event_type") == "pay").select(
        "order_id", "session_no", F.col("ts_s").alias("pay_ts_s")
    )
    return creates.join(pays, ["order_id", "session_no"]).select(
        "order_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        "create_ts_s",
        "pay_ts_s",
    )


ORDER_PAY_SESSION_JOIN_SQL = """
WITH e AS (SELECT order_id, event_type, ts_s,
                  lag(ts_s) OVER (PARTITION BY order_id ORDER BY ts_s) AS pv FROM order_log
           WHERE event_type IN ('create', 'pay')),
s AS (SELECT *, sum(CASE WHEN pv IS NULL OR ts_s - pv > 10 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY order_id ORDER BY ts_s ROWS UNBOUNDED PRECEDING) AS sid FROM e),
b AS (SELECT *, min(ts_s) OVER (PARTITION BY order_id, sid) AS ss, max(ts_s) OVER (PARTITION BY order_id, sid) + 10 AS se
      FROM s)
SELECT c.order_id, to_timestamp(c.ss) AS session_start, to_timestamp(c.se) AS session_end,
       c.ts_s AS create_ts_s, p.ts_s AS pay_ts_s
FROM b c JOIN b p ON c.order_id = p.order_id AND c.sid = p.sid
WHERE c.event_type = 'create' AND p.event_type = 'pay'
"""


def order_pay_interval_join(spark: SparkSession, base: str, lower: int = -2, upper: int = 2) -> DataFrame:
    """(create, pay) pairs of one order with ``create + lower <= pay <= create + upper``."""
    return _interval_pairs(_log(spark, base), lower, upper)


def _interval_pairs(log: DataFrame, lower: int, upper: int) -> DataFrame:
    joined = interval_join(_creates(log), _pays(log), "order_id", "create_ts_s", "pay_ts_s", lower, upper)
    return joined.select("order_id", "create_ts_s", "pay_ts_s")


ORDER_PAY_INTERVAL_JOIN_SQL = """
SELECT c.order_id, c.ts_s AS create_ts_s, p.ts_s AS pay_ts_s
FROM order_log c JOIN order_log p ON c.order_id = p.order_id AND p.ts_s BETWEEN c.ts_s - 2 AND c.ts_s + 2
WHERE c.event_type = 'create' AND p.event_type = 'pay'
"""


def order_pay_interval_join_late(
    spark: SparkSession, base: str, lower: int = -2, upper: int = 2, delay: int = 3
) -> DataFrame:
    """The create-pay interval join with late rows of either side sent to their own outputs.

    Both sides form one stream in arrival order.  Each side's watermark is
    the largest event time of that side received strictly earlier, minus
    ``delay``; a row is late when it is older than the smaller of the two.
    Rows are returned with ``kind`` ``pair``, ``late_create`` or ``late_pay``.
    """
    log = _log(spark, base).where(F.col("event_type").isin("create", "pay"))
    is_create = F.col("event_type") == "create"
    tagged = prior_max(
        log,
        "received_at",
        {"_mc": F.when(is_create, F.col("ts_s")), "_mp": F.when(~is_create, F.col("ts_s"))},
    )
    late = (
        F.col("_mc").isNotNull()
        & F.col("_mp").isNotNull()
        & (F.col("ts_s") < F.least(F.col("_mc"), F.col("_mp")) - F.lit(delay))
    )
    tagged = tagged.withColumn("_late", late)
    on_time = tagged.where(~F.col("_late")).select("order_id", "event_type", "ts_s", "received_at")
    pairs = _interval_pairs(on_time, lower, upper).select(
        F.lit("pair").alias("kind"), "order_id", "create_ts_s", "pay_ts_s"
    )
    late_rows = tagged.where(F.col("_late")).select(
        F.when(is_create, F.lit("late_create")).otherwise(F.lit("late_pay")).alias("kind"),
        "order_id",
        F.when(is_create, F.col("ts_s")).alias("create_ts_s"),
        F.when(~is_create, F.col("ts_s")).alias("pay_ts_s"),
    )
    return pairs.unionByName(late_rows)


def late_creates(result: DataFrame) -> DataFrame:
    """The late-create output of :func:`order_pay_interval_join_late`."""
    return result.where(F.col("kind") == "late_create")


def late_pays(result: DataFrame) -> DataFrame:
    """The late-pay output of :func:`order_pay_interval_join_late`."""
    return result.where(F.col("kind") == "late_pay")


ORDER_PAY_INTERVAL_JOIN_LATE_SQL = """
WITH e AS (SELECT * FROM order_log WHERE event_type IN ('create', 'pay')),
g AS (SELECT received_at, max(ts_s) FILTER (WHERE event_type = 'create') AS gc,
             max(ts_s) FILTER (WHERE event_type = 'pay') AS gp FROM e GROUP BY received_at),
p AS (SELECT received_at,
             max(gc) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mc,
             max(gp) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp FROM g),
t AS (SELECT e.*, coalesce(mc IS NOT NULL AND mp IS NOT NULL AND e.ts_s < least(mc, mp) - 3, false) AS late
      FROM e JOIN p USING (received_at))
SELECT 'pair' AS kind, c.order_id, c.ts_s AS create_ts_s, q.ts_s AS pay_ts_s
FROM t c JOIN t q ON c.order_id = q.order_id AND q.ts_s BETWEEN c.ts_s - 2 AND c.ts_s + 2
WHERE c.event_type = 'create' AND q.event_type = 'pay' AND NOT c.late AND NOT q.late
UNION ALL
SELECT CASE WHEN event_type = 'create' THEN 'late_create' ELSE 'late_pay' END, order_id,
       CASE WHEN event_type = 'create' THEN ts_s END, CASE WHEN event_type = 'pay' THEN ts_s END
FROM t WHERE late
"""


def order_receipt_match(spark: SparkSession, base: str) -> DataFrame:
    """Reconcile order events with receipts by transaction id, whichever arrives first.

    Per transaction id, events and receipts are processed in arrival order
    (an order event first at equal instants).  An arrival matches the
    waiting row of the other side, consuming it, or else waits, replacing a
    waiting row of its own side.

    The fold is evaluated without a per-key sequential scan.  Arrivals form
    runs of one side.  Entering a run, a row of the other side waits exactly
    when the previous run was longer than one row, or was a single row that
    found nothing waiting; so whether run ``j`` starts with a match depends
    only on the last earlier run longer than one row and the parity of the
    runs since.  A run is longer than one row when a row continues it, so the
    run number and that "last long run" are running aggregates over the
    arrivals, and a match pairs the first row of a run with the row before it.
    All scans share one shuffle of the arrivals.
    """
    configure(spark)
    orders = read_table(spark, base, "order_log").where(F.col("tx_id") != "").select(
        "tx_id", "received_at", F.lit(0).alias("side"),
        F.struct("order_id", "event_type", F.col("ts_s").alias("order_ts_s")).alias("o"),
        F.lit(None).cast("struct<pay_channel:string,receipt_ts_s:bigint>").alias("r"),
        F.col("ts_s").alias("_ts"),
    )
    receipts = read_table(spark, base, "receipt_log").select(
        "tx_id", "received_at", F.lit(1).alias("side"),
        F.lit(None).cast("struct<order_id:bigint,event_type:string,order_ts_s:bigint>").alias("o"),
        F.struct("pay_channel", F.col("ts_s").alias("receipt_ts_s")).alias("r"),
        F.col("ts_s").alias("_ts"),
    )
    arrivals = orders.unionByName(receipts)
    order = [F.col("received_at"), F.col("side"), F.col("_ts"), F.col("o"), F.col("r")]
    bucketed = with_time_buckets(arrivals, ["tx_id"], "received_at", rows_per_bucket=20_000)

    with_prev = keyed_previous(bucketed, ["tx_id"], order, "time_bucket", None, "before").withColumns(
        {"_prev_side": F.col("before.o1"), "_prev_o": F.col("before.o3"), "_prev_r": F.col("before.o4")}
    )
    starts = (F.col("_prev_side").isNull() | (F.col("_prev_side") != F.col("side"))).cast("int")
    # Equal arrivals share a run, whichever of them the scan before took for its start.
    runs = keyed_running(
        with_prev.withColumn("_start", starts), ["tx_id"], order, "time_bucket", {"run": ("sum", F.col("_start"))}, peers=True
    )
    candidates = runs.select(
        "tx_id",
        "time_bucket",
        "run",
        "_start",
        F.when(F.col("side") == 0, F.col("o")).otherwise(F.col("_prev_o")).alias("o"),
        F.when(F.col("side") == 1, F.col("r")).otherwise(F.col("_prev_r")).alias("r"),
    )
    long_before = keyed_running(
        candidates,
        ["tx_id"],
        [F.col("run"), F.col("_start").desc()],
        "time_bucket",
        {"_last_long": ("max", F.when(F.col("_start") == 0, F.col("run")))},
        exclusive=True,
    )
    is_waiting = F.when(
        F.col("_last_long").isNull(), (F.col("run") - F.lit(1)) % 2 == 1
    ).otherwise((F.col("run") - F.col("_last_long") - F.lit(1)) % 2 == 0)
    return long_before.where((F.col("_start") == 1) & is_waiting).select(
        "tx_id", "o.order_id", "o.event_type", "o.order_ts_s", "r.pay_channel", "r.receipt_ts_s"
    )


def order_payment_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of order creation: orders, paid orders, and mean and longest seconds from create to first pay.

    An order's creation is its earliest create event and its payment the
    earliest pay event at or after it; orders never paid count as created
    but not paid.  Both are per-order aggregates, joined on the order id.
    """
    log = _log(spark, base)
    created = log.where(F.col("event_type") == "create").groupBy("order_id").agg(F.min("ts_s").alias("created"))
    paid = log.where(F.col("event_type") == "pay").select("order_id", F.col("ts_s").alias("pay_ts"))
    first_pay = (
        created.join(paid, "order_id", "left")
        .where(F.col("pay_ts").isNull() | (F.col("pay_ts") >= F.col("created")))
        .groupBy("order_id", "created")
        .agg(F.min("pay_ts").alias("paid"))
    )
    orders = created.join(first_pay.select("order_id", "paid"), "order_id", "left")
    latency = F.col("paid") - F.col("created")
    return orders.groupBy(F.floor(F.col("created") / F.lit(3600)).alias("h")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("paid").alias("paid_orders"),
        F.avg(latency.cast("double")).alias("avg_pay_seconds"),
        F.max(latency).alias("max_pay_seconds"),
    ).select(
        F.timestamp_seconds(F.col("h") * F.lit(3600)).alias("hour_start"),
        "orders", "paid_orders", "avg_pay_seconds", "max_pay_seconds",
    )


ORDER_PAYMENT_LATENCY_SQL = """
WITH c AS (SELECT order_id, min(ts_s) AS created FROM order_log WHERE event_type = 'create' GROUP BY order_id),
p AS (SELECT c.order_id, min(o.ts_s) AS paid FROM c JOIN order_log o
      ON o.order_id = c.order_id AND o.event_type = 'pay' AND o.ts_s >= c.created GROUP BY c.order_id),
j AS (SELECT c.order_id, c.created, p.paid FROM c LEFT JOIN p USING (order_id))
SELECT to_timestamp((created // 3600) * 3600) AS hour_start, count(*) AS orders, count(paid) AS paid_orders,
       avg(CAST(paid - created AS DOUBLE)) AS avg_pay_seconds, max(paid - created) AS max_pay_seconds
FROM j GROUP BY created // 3600
"""


def order_payment_timeouts(spark: SparkSession, base: str, limit_seconds: int = 900) -> DataFrame:
    """Orders not paid within ``limit_seconds`` of their creation, with their first later payment if one came.

    An order is created at its earliest create event.  The join and the
    grouping share one shuffle by order id.
    """
    log = _log(spark, base)
    created = _creates(log).groupBy("order_id").agg(F.min("create_ts_s").alias("created"))
    after = F.col("pay_ts_s") - F.col("created")
    paid = created.join(_pays(log), "order_id", "left").groupBy("order_id", "created").agg(
        F.count(F.when(after.between(0, limit_seconds), 1)).alias("in_time"),
        F.min(F.when(after > limit_seconds, F.col("pay_ts_s"))).alias("late"),
    )
    return paid.where("in_time = 0 and created is not null").select(
        "order_id", F.timestamp_seconds("created").alias("created_at"), F.timestamp_seconds("late").alias("paid_at")
    )


ORDER_PAYMENT_TIMEOUTS_SQL = """
WITH c AS (SELECT order_id, min(ts_s) AS created FROM order_log WHERE event_type = 'create' AND ts_s IS NOT NULL GROUP BY order_id)
SELECT order_id, to_timestamp(created) AS created_at,
       (SELECT to_timestamp(min(ts_s)) FROM order_log p
        WHERE p.order_id = c.order_id AND event_type = 'pay' AND ts_s > created + 900) AS paid_at
FROM c WHERE NOT EXISTS (SELECT 1 FROM order_log p WHERE p.order_id = c.order_id AND event_type = 'pay'
                         AND ts_s BETWEEN created AND created + 900)
"""


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """One current row per payment transaction: what each side has, and which side is missing."""
    configure(spark)
    checkpoint = work_dir(spark, "payment-ledger")
    update_ledger(payment_totals(stream_feed(spark, base, "order_log"), stream_feed(spark, base, "receipt_log")), checkpoint)
    return payment_statuses(read_ledger(spark, checkpoint, PAYMENT_COLUMNS))


PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT tx_id, count(*) AS n, min(ts_s) AS t FROM order_log WHERE tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, count(*) AS n, min(ts_s) AS t FROM receipt_log WHERE tx_id <> '' GROUP BY tx_id)
SELECT tx_id, coalesce(o.n, 0) AS order_events, coalesce(r.n, 0) AS receipts, o.t AS first_order_ts_s, r.t AS first_receipt_ts_s,
       CASE WHEN r.n IS NULL THEN 'no_receipt' WHEN o.n IS NULL THEN 'no_order' ELSE 'matched' END AS status
FROM o FULL JOIN r USING (tx_id)
"""
