import random
from collections import Counter

import pytest
from conftest import assert_same_bag, duck_rows, spark_rows
from pyspark.sql import functions as F

from chronoframe.operators.joins import session_ids
from chronoframe.operators.running import with_time_buckets
from chronoframe.plans import orders as o
from chronoframe.session import local_path, work_dir

CASES = [
    (o.order_pay_history_join, o.ORDER_PAY_HISTORY_JOIN_SQL),
    (o.order_pay_tumbling_join, o.ORDER_PAY_TUMBLING_JOIN_SQL),
    (o.order_pay_sliding_join, o.ORDER_PAY_SLIDING_JOIN_SQL),
    (o.order_pay_session_join, o.ORDER_PAY_SESSION_JOIN_SQL),
    (o.order_pay_interval_join, o.ORDER_PAY_INTERVAL_JOIN_SQL),
    (o.order_pay_interval_join_late, o.ORDER_PAY_INTERVAL_JOIN_LATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert assert_same_bag(job(spark, base), base, sql) > 0


def brute_force_matches(base):
    """Replay the reconciliation rules one arrival at a time."""
    orders = duck_rows(base, "SELECT tx_id, received_at, 0, order_id, event_type, ts_s FROM order_log WHERE tx_id <> ''")
    receipts = duck_rows(base, "SELECT tx_id, received_at, 1, pay_channel, ts_s FROM receipt_log")
    def nulls_first(v):
        return (v is not None, v)

    # same instant and side: ties go by event time, then the row's own fields (nulls first)
    arrivals = sorted(
        orders + receipts, key=lambda r: (r[1], r[2], r[-1], tuple(nulls_first(v) for v in r[3:]))
    )
    waiting = {}
    out = []
    for a in arrivals:
        tx, side = a[0], a[2]
        w = waiting.get(tx)
        if w is not None and w[2] != side:
            order, receipt = (a, w) if side == 0 else (w, a)
            out.append((tx, order[3], order[4], order[5], receipt[3], receipt[4]))
            del waiting[tx]
        else:
            waiting[tx] = a
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_receipt_match_replays_rules(spark, request, which):
    base = request.getfixturevalue(which)
    from collections import Counter

    got = Counter(spark_rows(o.order_receipt_match(spark, base)))
    want = Counter(brute_force_matches(base))
    assert sum(got.values()) > 0 and got == want


def test_receipt_match_small_cases(spark):
    # made-up arrivals: O1 O2 R1 R2 O3 on one id, O R O R on another
    import datetime as dt

    t = lambda s: dt.datetime(2025, 3, 3, 0, 0, s)
    ol = [(1, "pay", "a", 1, t(1)), (2, "pay", "a", 2, t(2)), (3, "pay", "a", 5, t(5)),
          (7, "pay", "b", 1, t(1)), (8, "pay", "b", 3, t(3))]
    rl = [("a", "wallet", 3, t(3)), ("a", "qr_pay", 4, t(4)), ("b", "bank_card", 2, t(2)), ("b", "wallet", 4, t(4))]
    import tempfile, os
    d = tempfile.mkdtemp()
    spark.createDataFrame(ol, "order_id bigint, event_type string, tx_id string, ts_s bigint, received_at timestamp") \
        .write.parquet(os.path.join(d, "order_log.parquet"))
    spark.createDataFrame(rl, "tx_id string, pay_channel string, ts_s bigint, received_at timestamp") \
        .write.parquet(os.path.join(d, "receipt_log.parquet"))
    got = sorted(spark_rows(o.order_receipt_match(spark, d)))
    assert got == [
        ("a", 2, "pay", 2, "wallet", 3), ("a", 3, "pay", 5, "qr_pay", 4),
        ("b", 7, "pay", 1, "bank_card", 2), ("b", 8, "pay", 3, "wallet", 4),
    ]


def test_payment_latency(spark, sf001, odd):
    for base in (sf001, odd):
        assert assert_same_bag(o.order_payment_latency(spark, base), base, o.ORDER_PAYMENT_LATENCY_SQL) > 0


def made_up_logs(spark):
    """Made-up order events and receipts: one busy id, repeated rows, equal times and nulls."""
    draw = random.Random(5)
    orders, receipts = [], []
    for i in range(400):
        tx, second = draw.choice(["busy", "busy", "busy", "x", "y", "", None]), draw.choice([None, *range(600)])
        order, kind, at = draw.choice([1, 1, 1, 2, 3, None]), draw.choice(["create", "pay", "pay", None]), draw.choice([None, *range(600)])
        orders += [(order, kind, tx, at, second)] * draw.choice([1, 1, 2])
        receipts += [(tx, draw.choice(["wallet", None]), at, draw.choice([second, i]))] * draw.choice([1, 1, 2])
    base = local_path(work_dir(spark, "orders"))
    for name, rows, columns in (
        ("order_log", orders, "order_id long, event_type string, tx_id string, ts_s long, s long"),
        ("receipt_log", receipts, "tx_id string, pay_channel string, ts_s long, s long"),
    ):
        log = spark.createDataFrame(rows, columns).withColumn("received_at", F.timestamp_seconds("s")).drop("s")
        log.coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def small_buckets(df, key, ts, rows_per_bucket):
    return with_time_buckets(df, key, ts, rows_per_bucket=30)


def shuffles(df):
    """Rows' shuffles in the plan that ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum("Exchange hashpartitioning" in x and "ReusedExchange" not in x for x in plan.splitlines())


def test_receipt_match_of_a_busy_id_cut_into_buckets(spark, monkeypatch):
    base = made_up_logs(spark)
    whole = Counter(spark_rows(o.order_receipt_match(spark, base)))
    assert whole == Counter(brute_force_matches(base))
    monkeypatch.setattr(o, "with_time_buckets", small_buckets)
    assert Counter(spark_rows(o.order_receipt_match(spark, base))) == whole


def test_receipt_match_shuffles_arrivals_once(spark, sf0001):
    assert shuffles(o.order_receipt_match(spark, sf0001)) == 1


def test_session_pairs_of_a_busy_order_cut_into_buckets(spark, monkeypatch):
    base = made_up_logs(spark)
    # Events at one time share a session, and events without a time have none.
    sql = o.ORDER_PAY_SESSION_JOIN_SQL.replace("ROWS", "RANGE") + " AND c.ts_s IS NOT NULL AND p.ts_s IS NOT NULL"
    assert assert_same_bag(o.order_pay_session_join(spark, base), base, sql) > 0
    monkeypatch.setattr(o, "with_time_buckets", small_buckets)
    assert assert_same_bag(o.order_pay_session_join(spark, base), base, sql) > 0


def test_session_pairs_shuffle_each_event_twice_at_most(spark, sf0001):
    assert shuffles(o.order_pay_session_join(spark, sf0001)) <= 4


def test_session_bounds_leave_out_rows_without_a_key(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 11), ("a", 30), ("a", None), (None, 5)], "k string, t long")
    found = session_ids(rows, "k", "t", 10).select("k", "t", "session_start", "session_end").collect()
    assert set(map(tuple, found)) == {("a", 1, 1, 21), ("a", 11, 1, 21), ("a", 30, 30, 40), ("a", None, None, None)}
