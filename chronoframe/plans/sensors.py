"""Jobs over water-level sensor readings (``sensor_readings``).

Event time is ``ts_ms`` (epoch milliseconds); ``received_at`` is the arrival
time.  Per-sensor "so far" results follow the reading order
``(received_at, ts_ms, vc)``; they are computed with the two-level prefix of
:mod:`chronoframe.operators.running`, in buckets of arrival time that hold
about equally many readings, so a sensor sending a large share of all readings
is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from chronoframe.operators.joins import session_ids
from chronoframe.operators.lateness import closing_times, is_on_time, pane_first_arrival, tag_lateness
from chronoframe.operators.ranking import top_n
from chronoframe.operators.running import (
    keyed_previous,
    keyed_running,
    keyed_sequence_number,
    with_time_buckets,
)
from chronoframe.operators.windows import window_bounds
from chronoframe.session import configure, work_dir
from chronoframe.sources.tables import read_table, stream_feed
from chronoframe.streaming.corrections import current_windows, run_corrections
from chronoframe.streaming.ledgers import LEVEL_COLUMNS, level_counts, level_profiles, read_ledger, update_ledger

HOT_SENSOR = "ws-hot-001"
PLAIN_SENSOR = "ws-000-00001"


def _readings(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "sensor_readings")


def _levels(spark: SparkSession, base: str) -> DataFrame:
    """Readings that carry a level."""
    return _readings(spark, base).where(F.col("vc").isNotNull())


def reading_order() -> list[Column]:
    return [F.col("received_at"), F.col("ts_ms"), F.col("vc")]


def _running(
    df: DataFrame, aggs: dict[str, tuple[str, Column]], key=("sensor_id",), exclusive=False
) -> DataFrame:
    if "time_bucket" not in df.columns:
        df = with_time_buckets(df, key, "received_at")
    return keyed_running(df, key, reading_order(), F.col("time_bucket"), aggs, exclusive=exclusive)


SQL_ORDER = "ORDER BY received_at, ts_ms, vc NULLS FIRST"

# ---------------------------------------------------------------- running values


def sensor_running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running sum of levels per sensor, one row per reading."""
    out = _running(_levels(spark, base), {"vc_sum": ("sum", F.col("vc").cast("bigint"))})
    return out.select("sensor_id", "ts_ms", "received_at", "vc", "vc_sum")


SENSOR_RUNNING_SUM_SQL = f"""
SELECT sensor_id, ts_ms, received_at, vc,
       sum(vc) OVER (PARTITION BY sensor_id {SQL_ORDER} ROWS UNBOUNDED PRECEDING) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def sensor_running_average(spark: SparkSession, base: str) -> DataFrame:
    """Running mean level per sensor (64-bit sum and count, then a double division)."""
    out = _running(
        _levels(spark, base), {"s": ("sum", F.col("vc").cast("bigint")), "n": ("count", F.col("vc"))}
    )
    return out.select(
        "sensor_id", "ts_ms", "received_at", (F.col("s").cast("double") / F.col("n").cast("double")).alias("avg_vc")
    )


SENSOR_RUNNING_AVERAGE_SQL = f"""
SELECT sensor_id, ts_ms, received_at,
       CAST(sum(vc) OVER w AS DOUBLE) / count(vc) OVER w AS avg_vc
FROM sensor_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id {SQL_ORDER} ROWS UNBOUNDED PRECEDING)
"""


def sensor_running_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Fold per sensor: keep the id, take the last-arrived time, sum the levels."""
    out = _running(_levels(spark, base), {"vc_sum": ("sum", F.col("vc").cast("bigint"))})
    return out.select("sensor_id", "ts_ms", "received_at", "vc_sum")


SENSOR_RUNNING_REDUCE_SQL = f"""
SELECT sensor_id, ts_ms, received_at,
       sum(vc) OVER (PARTITION BY sensor_id {SQL_ORDER} ROWS UNBOUNDED PRECEDING) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def sensor_running_max_first_row(spark: SparkSession, base: str) -> DataFrame:
    """Running maximum level; the other field is that of the sensor's first reading."""
    first = F.struct(F.col("received_at").alias("r"), F.col("ts_ms").alias("t"), F.col("vc").alias("v"))
    out = _running(_levels(spark, base), {"max_vc": ("max", F.col("vc")), "_first": ("min", first)})
    return out.select(
        "sensor_id", F.col("received_at").alias("at_received_at"), F.col("_first.t").alias("ts_ms"), "max_vc"
    )


SENSOR_RUNNING_MAX_FIRST_ROW_SQL = f"""
SELECT sensor_id, received_at AS at_received_at, first_value(ts_ms) OVER w AS ts_ms, max(vc) OVER w AS max_vc
FROM sensor_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id {SQL_ORDER} ROWS UNBOUNDED PRECEDING)
"""


def sensor_running_max_row(spark: SparkSession, base: str) -> DataFrame:
    """The whole reading holding the highest level so far; the earliest wins a tie."""
    best = F.struct(
        F.col("vc").alias("v"),
        (-F.unix_micros("received_at")).alias("nr"),
        (-F.col("ts_ms")).alias("nt"),
        F.col("ts_ms").alias("t"),
    )
    out = _running(_levels(spark, base), {"_best": ("max", best)})
    return out.select(
        "sensor_id",
        F.col("received_at").alias("at_received_at"),
        F.col("_best.t").alias("ts_ms"),
        F.col("_best.v").alias("vc"),
    )


SENSOR_RUNNING_MAX_ROW_SQL = f"""
WITH r AS (SELECT *, max(vc) OVER (PARTITION BY sensor_id {SQL_ORDER}
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT sensor_id, received_at AS at_received_at,
       last_value(CASE WHEN prev_max IS NULL OR vc > prev_max THEN ts_ms END IGNORE NULLS)
           OVER (PARTITION BY sensor_id {SQL_ORDER} ROWS UNBOUNDED PRECEDING) AS ts_ms,
       max(vc) OVER (PARTITION BY sensor_id {SQL_ORDER} ROWS UNBOUNDED PRECEDING) AS vc
FROM r
"""


def sensor_running_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How often each level has occurred so far per sensor (the changed histogram entry per reading)."""
    out = _running(_levels(spark, base), {"occurrences": ("count", F.lit(1))}, key=("sensor_id", "vc"))
    return out.select(
        "sensor_id", "ts_ms", "received_at", "vc", F.col("occurrences").cast("bigint").alias("occurrences")
    )


SENSOR_RUNNING_HISTOGRAM_SQL = f"""
SELECT sensor_id, ts_ms, received_at, vc,
       count(*) OVER (PARTITION BY sensor_id, vc {SQL_ORDER} ROWS UNBOUNDED PRECEDING) AS occurrences
FROM sensor_readings WHERE vc IS NOT NULL
"""


def sensor_sum_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Running level sum per sensor as a changelog: ``+I`` first, then ``-U`` old / ``+U`` new."""
    out = _running(
        _levels(spark, base), {"vc_sum": ("sum", F.col("vc").cast("bigint")), "reading_no": ("count", F.lit(1))}
    )
    changes = F.when(
        F.col("reading_no") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("vc_sum").alias("s")))
    ).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("op"), (F.col("vc_sum") - F.col("vc")).alias("s")),
            F.struct(F.lit("+U").alias("op"), F.col("vc_sum").alias("s")),
        )
    )
    return out.select("sensor_id", F.col("reading_no").cast("bigint").alias("reading_no"), F.explode(changes).alias("c")).select(
        "sensor_id", "reading_no", F.col("c.op").alias("op"), F.col("c.s").alias("vc_sum")
    )


SENSOR_SUM_CHANGELOG_SQL = f"""
WITH r AS (SELECT sensor_id, vc, row_number() OVER w AS n, sum(vc) OVER w AS s
           FROM sensor_readings WHERE vc IS NOT NULL
           WINDOW w AS (PARTITION BY sensor_id {SQL_ORDER} ROWS UNBOUNDED PRECEDING))
SELECT sensor_id, n AS reading_no, '+I' AS op, s AS vc_sum FROM r WHERE n = 1
UNION ALL SELECT sensor_id, n, '-U', s - vc FROM r WHERE n > 1
UNION ALL SELECT sensor_id, n, '+U', s FROM r WHERE n > 1
"""


def apply_changelog(changes: DataFrame, key: str, seq: str, value: str) -> DataFrame:
    """Apply a ``+I/-U/+U`` changelog: the value of each key's last ``+I``/``+U`` change."""
    adds = changes.where(F.col("op").isin("+I", "+U"))
    return adds.groupBy(key).agg(F.max_by(value, F.col(seq)).alias(value))


def sensor_running_top3(
    spark: SparkSession, base: str, k: int = 3, shards: int = 16, rows_per_group: int = 200_000
) -> DataFrame:
    """After every reading, the sensor's ``k`` highest levels so far, duplicates kept.

    Top-``k`` lists merge associatively, so the two-level prefix applies.
    Readings are cut into arrival buckets sized from the data (about
    ``rows_per_group`` rows per task group).  Per ``(sensor, bucket)`` the
    ``k`` highest levels are kept (a window group limit, so no group is
    collected whole); the carry of earlier buckets is folded per sensor over
    that small summary; and one in-task pass per ``(sensor shard, bucket)``
    group walks each sensor's readings in order from its carry with a
    ``k``-item buffer.
    """
    levels = _levels(spark, base).withColumn("_shard", F.pmod(F.xxhash64("sensor_id"), F.lit(shards)))
    levels = with_time_buckets(levels, ["_shard"], "received_at", rows_per_group, "_bkt")
    best = top_n(levels, ["sensor_id", "_bkt"], [F.col("vc").desc()], k, rank_name="_r")
    summary = best.groupBy("sensor_id", "_bkt").agg(F.collect_list("vc").alias("top"))

    carry_schema = StructType(
        [
            StructField("sensor_id", levels.schema["sensor_id"].dataType),
            StructField("_bkt", LongType()),
            StructField("carry", ArrayType(IntegerType())),
        ]
    )

    def fold_carry(pdf):
        import pandas as pd

        pdf = pdf.sort_values("_bkt")
        held: list[int] = []
        carries = []
        for top in pdf["top"]:
            carries.append(list(held))
            held = sorted(held + [int(v) for v in top], reverse=True)[:k]
        return pd.DataFrame({"sensor_id": pdf["sensor_id"], "_bkt": pdf["_bkt"].astype("int64"), "carry": carries})

    carry = summary.groupBy("sensor_id").applyInPandas(fold_carry, carry_schema)

    out_schema = StructType(
        [
            StructField("sensor_id", levels.schema["sensor_id"].dataType),
            StructField("ts_ms", LongType()),
            StructField("received_at", levels.schema["received_at"].dataType),
            StructField("top_vc", ArrayType(IntegerType())),
        ]
    )

    def scan(pdf):
        import pandas as pd

        pdf = pdf.sort_values(["sensor_id", "received_at", "ts_ms", "vc"], kind="mergesort")
        tops = []
        current = None
        held: list[int] = []
        for sensor, v, start in zip(pdf["sensor_id"], pdf["vc"], pdf["carry"]):
            if sensor != current:
                current = sensor
                held = [] if start is None else [int(x) for x in start]
            held = sorted(held + [int(v)], reverse=True)[:k]
            tops.append(list(held))
        return pd.DataFrame(
            {"sensor_id": pdf["sensor_id"], "ts_ms": pdf["ts_ms"], "received_at": pdf["received_at"], "top_vc": tops}
        )

    joined = levels.join(carry, ["sensor_id", "_bkt"], "left")
    return joined.groupBy("_shard", "_bkt").applyInPandas(scan, out_schema)


# ---------------------------------------------------------------- count windows


def sensor_count_tumble(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """One result per ``n`` consecutive readings of a sensor; an incomplete tail never fires."""
    levels = with_time_buckets(_levels(spark, base), ["sensor_id"], "received_at")
    numbered = keyed_sequence_number(levels, ["sensor_id"], reading_order(), F.col("time_bucket"), "m")
    return (
        numbered.groupBy("sensor_id", (F.floor((F.col("m") - 1) / F.lit(n)) + 1).cast("bigint").alias("window_no"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
            F.max_by("ts_ms", "m").alias("last_ts_ms"),
        )
        .where(F.col("_n") == n)
        .drop("_n")
    )


SENSOR_COUNT_TUMBLE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id {SQL_ORDER}) AS m
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT sensor_id, (m - 1) // 5 + 1 AS window_no, sum(vc) AS vc_sum, arg_max(ts_ms, m) AS last_ts_ms
FROM r GROUP BY sensor_id, (m - 1) // 5 + 1 HAVING count(*) = 5
"""


def sensor_count_slide(spark: SparkSession, base: str, n: int = 5, slide: int = 2) -> DataFrame:
    """On every ``slide``-th reading of a sensor, a result over its last ``n`` readings or fewer.

    The sum over readings ``m-n+1..m`` is a difference of running sums,
    ``S(m) - S(m-n)``; ``S(m-n)`` comes from an equi-join on the reading
    number, which spreads a busy sensor's rows over all tasks.
    """
    running = _running(
        _levels(spark, base), {"s": ("sum", F.col("vc").cast("bigint")), "m": ("count", F.lit(1))}
    ).select("sensor_id", F.col("m").cast("bigint").alias("m"), "s")
    at = running.where(F.col("m") % F.lit(slide) == 0)
    back = running.select(
        F.col("sensor_id").alias("_sid"), (F.col("m") + F.lit(n)).alias("_m"), F.col("s").alias("_s")
    )
    return at.join(back, (at.sensor_id == back._sid) & (at.m == back._m), "left").select(
        "sensor_id",
        F.col("m").alias("at_no"),
        F.least(F.col("m"), F.lit(n)).cast("int").alias("readings"),
        (F.col("s") - F.coalesce(F.col("_s"), F.lit(0))).alias("vc_sum"),
    )


SENSOR_COUNT_SLIDE_SQL = f"""
WITH r AS (SELECT sensor_id, row_number() OVER w AS m,
                  count(*) OVER (PARTITION BY sensor_id {SQL_ORDER} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c,
                  sum(vc) OVER (PARTITION BY sensor_id {SQL_ORDER} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
           FROM sensor_readings WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id {SQL_ORDER}))
SELECT sensor_id, m AS at_no, CAST(c AS INTEGER) AS readings, s AS vc_sum FROM r WHERE m % 2 = 0
"""


def sensor_global_window(spark: SparkSession, base: str, fire_level: int = 900) -> DataFrame:
    """One endless window per sensor that fires only when its trigger fires.

    The trigger fires on a reading whose level is at least ``fire_level``;
    each firing reports the window's contents so far: number of readings,
    level sum and highest level since the sensor's first reading.
    """
    out = _running(
        _levels(spark, base),
        {
            "readings": ("count", F.lit(1)),
            "vc_sum": ("sum", F.col("vc").cast("bigint")),
            "max_vc": ("max", F.col("vc")),
        },
    )
    return out.where(F.col("vc") >= fire_level).select(
        "sensor_id", F.col("received_at").alias("fired_at"), "ts_ms",
        F.col("readings").cast("bigint").alias("readings"), "vc_sum", "max_vc",
    )


# ---------------------------------------------------------------- stateful alerts


def sensor_jump_alerts(spark: SparkSession, base: str, threshold: int = 10) -> DataFrame:
    """Alert when a level differs from the sensor's previous level by more than ``threshold``.

    A sensor's first reading is compared with 0.
    """
    levels = with_time_buckets(_levels(spark, base), ["sensor_id"], "received_at")
    prev = keyed_previous(
        levels, ["sensor_id"], reading_order(), F.col("time_bucket"), F.col("vc"), "previous_vc"
    )
    prev = prev.withColumn("previous_vc", F.coalesce(F.col("previous_vc"), F.lit(0)))
    return prev.where(F.abs(F.col("vc") - F.col("previous_vc")) > threshold).select(
        "sensor_id", "ts_ms", "vc", "previous_vc"
    )


SENSOR_JUMP_ALERTS_SQL = f"""
WITH r AS (SELECT sensor_id, ts_ms, vc, lag(vc, 1, 0) OVER (PARTITION BY sensor_id {SQL_ORDER}) AS previous_vc
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT * FROM r WHERE abs(vc - previous_vc) > 10
"""


def sensor_ttl_last_value(spark: SparkSession, base: str, ttl_seconds: int = 5, store_above: int = 10) -> DataFrame:
    """Report the remembered level, then remember this level if above ``store_above``.

    The memory expires ``ttl_seconds`` after its last read or write, on the
    arrival clock.  After any reading the memory, if set, was last touched
    at that reading, so it survives to the next reading exactly when the
    arrival gap is below the TTL.  A gap of at least the TTL therefore starts
    a new segment, and the reported value is the last level above the bar
    earlier in the same segment: the last store before the reading, if it
    lies at or after the latest break.  Both are running maxima of
    positions, computed in one scan.
    """
    readings = with_time_buckets(_readings(spark, base), ["sensor_id"], "received_at")
    with_prev = keyed_previous(
        readings, ["sensor_id"], reading_order(), F.col("time_bucket"), F.col("received_at"), "_prev_at"
    )
    gap = F.col("_prev_at").isNull() | (
        F.col("received_at") >= F.col("_prev_at") + F.make_dt_interval(secs=F.lit(ttl_seconds))
    )
    # position of a reading in the per-sensor order, and "current row" tags for breaks and stores
    position = F.struct(F.col("received_at").alias("r"), F.col("ts_ms").alias("t"), F.col("vc").alias("o"))
    staged = with_prev.withColumn("_pos", position).withColumn("_brk", F.when(gap, F.col("_pos")))
    stored = F.when(F.col("vc") > store_above, F.struct(F.col("_pos").alias("p"), F.col("vc").alias("v")))
    # the last store strictly before each reading, in one scan; the break at the reading itself is added below;
    # of equal readings, the one that the scan before took for a break comes first here too
    order = [*reading_order(), F.col("_brk").isNull()]
    latest = {"_last": ("max", stored), "_prev_brk": ("max", F.col("_brk"))}
    out = keyed_running(staged, ["sensor_id"], order, F.col("time_bucket"), latest, exclusive=True)
    last_break = F.greatest(F.col("_prev_brk"), F.col("_brk"))
    remembered = F.when(F.col("_last.p") >= last_break, F.col("_last.v"))
    return out.select("sensor_id", "ts_ms", "received_at", "vc", remembered.alias("remembered"))


SENSOR_TTL_LAST_VALUE_SQL = f"""
WITH r AS (SELECT *, lag(received_at) OVER (PARTITION BY sensor_id {SQL_ORDER}) AS pr FROM sensor_readings),
s AS (SELECT *, sum(CASE WHEN pr IS NULL OR received_at >= pr + INTERVAL 5 SECOND THEN 1 ELSE 0 END)
                 OVER (PARTITION BY sensor_id {SQL_ORDER} ROWS UNBOUNDED PRECEDING) AS seg FROM r)
SELECT sensor_id, ts_ms, received_at, vc,
       last_value(CASE WHEN vc > 10 THEN vc END IGNORE NULLS)
         OVER (PARTITION BY sensor_id, seg {SQL_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS remembered
FROM s
"""


def sensor_keyed_timers(spark: SparkSession, base: str, after_ms: int = 5000) -> DataFrame:
    """Timers registered ``after_ms`` after each reading; each distinct (sensor, time) fires once."""
    return (
        _readings(spark, base)
        .select("sensor_id", F.timestamp_millis(F.col("ts_ms") + F.lit(after_ms)).alias("fire_at"))
        .distinct()
    )


SENSOR_KEYED_TIMERS_SQL = (
    "SELECT DISTINCT sensor_id, make_timestamp((ts_ms + 5000) * 1000) AS fire_at FROM sensor_readings"
)

# ---------------------------------------------------------------- lateness


def reading_lateness_tags(spark: SparkSession, base: str, delay_ms: int = 3000) -> DataFrame:
    """Tag each reading with the watermark in force when it arrived and whether it is late."""
    tagged = tag_lateness(_readings(spark, base), "ts_ms", "received_at", delay_ms)
    return tagged.select(
        "sensor_id", "ts_ms", "vc", "received_at", F.col("watermark").alias("watermark_ms"), "is_late"
    )


READING_LATENESS_TAGS_SQL = """
WITH g AS (SELECT received_at, max(ts_ms) AS mx FROM sensor_readings GROUP BY received_at),
p AS (SELECT received_at, max(mx) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM g)
SELECT s.sensor_id, s.ts_ms, s.vc, s.received_at, p.m - 3001 AS watermark_ms,
       coalesce(s.ts_ms < p.m - 3001, false) AS is_late
FROM sensor_readings s JOIN p USING (received_at)
"""


def _window_lateness(readings: DataFrame, size: int, delay: int, lateness: int) -> DataFrame:
    """Each reading with its window end index ``m`` and class: on time, admitted late or dropped."""
    k = F.floor(F.col("ts_ms") / F.lit(size)) + F.lit(1)
    needed = readings.select(k.alias("k")).distinct()
    delay_close = closing_times(pane_first_arrival(readings, F.col("ts_ms"), F.col("received_at"), size, delay), needed)
    grace_close = closing_times(
        pane_first_arrival(readings, F.col("ts_ms"), F.col("received_at"), size, delay + lateness), needed
    )
    return (
        readings.withColumn("m", k)
        .join(delay_close.select(F.col("k").alias("_k1"), F.col("closes_at").alias("_on_until")), F.col("m") == F.col("_k1"), "left")
        .join(grace_close.select(F.col("k").alias("_k2"), F.col("closes_at").alias("_late_until")), F.col("m") == F.col("_k2"), "left")
        .withColumn(
            "lateness",
            F.when(is_on_time(F.col("received_at"), F.col("_on_until")), F.lit("on_time"))
            .when(is_on_time(F.col("received_at"), F.col("_late_until")), F.lit("late"))
            .otherwise(F.lit("dropped")),
        )
        .drop("_k1", "_k2", "_on_until", "_late_until")
    )


def late_sensor_readings(spark: SparkSession, base: str, size: int = 10_000, delay: int = 3000, lateness: int = 2000) -> DataFrame:
    """Readings that arrive after their window and its grace period have closed."""
    classified = _window_lateness(_readings(spark, base), size, delay, lateness)
    return classified.where(F.col("lateness") == "dropped").select("sensor_id", "ts_ms", "vc", "received_at")


LATE_SENSOR_READINGS_SQL = """
WITH r AS (SELECT *, (ts_ms // 10000) * 10000 + 10000 AS e FROM sensor_readings),
ends AS (SELECT DISTINCT e FROM r),
cl AS (SELECT ends.e, min(x.received_at) AS c FROM ends LEFT JOIN sensor_readings x ON x.ts_ms >= ends.e + 5000
       GROUP BY ends.e)
SELECT sensor_id, ts_ms, vc, received_at FROM r JOIN cl USING (e) WHERE cl.c IS NOT NULL AND r.received_at > cl.c
"""


def window_counts_with_lateness(
    spark: SparkSession, base: str, size: int = 10_000, delay: int = 3000, lateness: int = 2000
) -> DataFrame:
    """Per-sensor window counts that fire at the watermark and again for each admitted late reading."""
    classified = _window_lateness(_readings(spark, base), size, delay, lateness)
    on_time = classified.where(F.col("lateness") == "on_time").groupBy("sensor_id", "m").agg(
        F.count(F.lit(1)).alias("on_count")
    )
    first_fire = on_time.select("sensor_id", "m", F.lit("on_time").alias("kind"), F.col("on_count").alias("readings"))
    arrival = Window.partitionBy("sensor_id", "m").orderBy(
        F.col("received_at"), F.col("ts_ms"), F.col("vc")
    )
    late = classified.where(F.col("lateness") == "late").withColumn("_n", F.row_number().over(arrival))
    refires = late.join(on_time, ["sensor_id", "m"], "left").select(
        "sensor_id",
        "m",
        F.lit("late_update").alias("kind"),
        (F.coalesce(F.col("on_count"), F.lit(0)) + F.col("_n")).cast("bigint").alias("readings"),
    )
    return first_fire.unionByName(refires).select(
        "sensor_id", *window_bounds(F.col("m"), size, size, unit_seconds=0.001), "kind", "readings"
    )


WINDOW_COUNTS_WITH_LATENESS_SQL = """
WITH r AS (SELECT *, (ts_ms // 10000) * 10000 + 10000 AS e FROM sensor_readings),
ends AS (SELECT DISTINCT e FROM r),
cl AS (SELECT ends.e,
              min(x.received_at) FILTER (WHERE x.ts_ms >= ends.e + 3000) AS c3,
              min(x.received_at) FILTER (WHERE x.ts_ms >= ends.e + 5000) AS c5
       FROM ends LEFT JOIN sensor_readings x ON x.ts_ms >= ends.e + 3000 GROUP BY ends.e),
k AS (SELECT r.*, CASE WHEN c3 IS NULL OR received_at <= c3 THEN 'on'
                       WHEN c5 IS NULL OR received_at <= c5 THEN 'late' ELSE 'drop' END AS cls
      FROM r JOIN cl USING (e)),
o AS (SELECT sensor_id, e, count(*) AS n FROM k WHERE cls = 'on' GROUP BY ALL),
l AS (SELECT sensor_id, e, row_number() OVER (PARTITION BY sensor_id, e ORDER BY received_at, ts_ms, vc NULLS FIRST) AS i
      FROM k WHERE cls = 'late')
SELECT sensor_id, make_timestamp((e - 10000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       'on_time' AS kind, n AS readings FROM o
UNION ALL
SELECT l.sensor_id, make_timestamp((l.e - 10000) * 1000), make_timestamp(l.e * 1000), 'late_update',
       coalesce(o.n, 0) + l.i FROM l LEFT JOIN o USING (sensor_id, e)
"""



def sensor_window_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and ten-second window of the reading stream: readings counted at first, added late, and lost."""
    configure(spark)
    root = work_dir(spark, "window-corrections")
    run_corrections(stream_feed(spark, base, "sensor_readings"), root)
    return current_windows(spark, root)


SENSOR_WINDOW_CORRECTIONS_SQL = """
WITH r AS (SELECT *, (ts_ms // 10000) * 10000 + 10000 AS e,
                  max(ts_ms) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS m
           FROM sensor_readings),
k AS (SELECT *, CASE WHEN m IS NULL OR m < e + 3000 THEN 0 WHEN m < e + 5000 THEN 1 ELSE 2 END AS late FROM r)
SELECT sensor_id, make_timestamp((e - 10000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       count(*) FILTER (WHERE late = 0) AS first_readings, count(*) FILTER (WHERE late = 1) AS corrections,
       count(*) FILTER (WHERE late = 2) AS lost, sum(vc) FILTER (WHERE late < 2) AS vc_sum
FROM k GROUP BY sensor_id, e
"""

# ---------------------------------------------------------------- event-time windows


def _ms_window(size: int) -> tuple[Column, list[Column]]:
    m = F.floor(F.col("ts_ms") / F.lit(size)) + F.lit(1)
    return m, window_bounds(F.col("m"), size, size, unit_seconds=0.001)


def all_sensor_window_stats(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Readings and highest level per event-time window over all sensors (no key)."""
    m, bounds = _ms_window(size)
    return (
        _readings(spark, base)
        .groupBy(m.alias("m"))
        .agg(F.count(F.lit(1)).alias("readings"), F.max("vc").alias("max_vc"))
        .select(*bounds, "readings", "max_vc")
    )


ALL_SENSOR_WINDOW_STATS_SQL = """
SELECT make_timestamp((ts_ms // 10000) * 10000000) AS window_start,
       make_timestamp((ts_ms // 10000 + 1) * 10000000) AS window_end, count(*) AS readings, max(vc) AS max_vc
FROM sensor_readings GROUP BY ts_ms // 10000
"""


def arrival_time_windows(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor in 10-second windows of arrival (processing) time."""
    return (
        _readings(spark, base)
        .groupBy("sensor_id", F.window("received_at", "10 seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))
        .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "vc_sum")
    )


ARRIVAL_TIME_WINDOWS_SQL = """
SELECT sensor_id, time_bucket(INTERVAL 10 SECOND, received_at) AS window_start,
       time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS window_end,
       count(*) AS readings, sum(vc) AS vc_sum
FROM sensor_readings GROUP BY ALL
"""


def sensor_window_reduce(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Per sensor and window: time of the last-arrived reading and the level sum."""
    m, bounds = _ms_window(size)
    return (
        _levels(spark, base)
        .groupBy("sensor_id", m.alias("m"))
        .agg(
            F.max_by("ts_ms", F.struct("received_at", "ts_ms")).alias("ts_ms"),
            F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
        )
        .select("sensor_id", *bounds, "ts_ms", "vc_sum")
    )


SENSOR_WINDOW_REDUCE_SQL = """
SELECT sensor_id, make_timestamp((ts_ms // 10000) * 10000000) AS window_start,
       make_timestamp((ts_ms // 10000 + 1) * 10000000) AS window_end,
       arg_max(ts_ms, (received_at, ts_ms)) AS ts_ms, sum(vc) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id, ts_ms // 10000
"""


def sensor_window_average(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Per sensor and window: count and mean level, labelled with the key and window bounds."""
    m, bounds = _ms_window(size)
    return (
        _levels(spark, base)
        .groupBy("sensor_id", m.alias("m"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(F.col("vc").cast("double")).alias("avg_vc"))
        .select("sensor_id", *bounds, "readings", "avg_vc")
    )


SENSOR_WINDOW_AVERAGE_SQL = """
SELECT sensor_id, make_timestamp((ts_ms // 10000) * 10000000) AS window_start,
       make_timestamp((ts_ms // 10000 + 1) * 10000000) AS window_end, count(*) AS readings, avg(vc) AS avg_vc
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id, ts_ms // 10000
"""


def sensor_window_contents(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Per sensor and window: bounds, reading count and all readings sorted by (time, level).

    A window's rows are the output itself, so they are collected per
    ``(sensor, window)`` group; a 10-second window of one sensor is small.
    """
    m, bounds = _ms_window(size)
    return (
        _readings(spark, base)
        .groupBy("sensor_id", m.alias("m"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.array_sort(F.collect_list(F.struct("ts_ms", "vc"))).alias("rows"),
        )
        .select("sensor_id", *bounds, "readings", "rows")
    )


SENSOR_WINDOW_CONTENTS_SQL = """
SELECT sensor_id, make_timestamp((ts_ms // 10000) * 10000000) AS window_start,
       make_timestamp((ts_ms // 10000 + 1) * 10000000) AS window_end, count(*) AS readings,
       list({'ts_ms': ts_ms, 'vc': vc} ORDER BY ts_ms, vc NULLS FIRST) AS rows
FROM sensor_readings GROUP BY sensor_id, ts_ms // 10000
"""


def window_top_levels(spark: SparkSession, base: str, size: int = 10_000, slide: int = 5000, n: int = 2) -> DataFrame:
    """The ``n`` most frequent levels across all sensors per sliding window."""
    from chronoframe.operators.windows import sliding_counts

    counts = sliding_counts(_levels(spark, base), ["vc"], F.col("ts_ms"), size, slide, count_name="readings")
    ranked = top_n(counts, ["m"], [F.col("readings").desc(), F.col("vc").asc()], n)
    return ranked.select(*window_bounds(F.col("m"), size, slide, unit_seconds=0.001), "rank", "vc", "readings")


WINDOW_TOP_LEVELS_SQL = """
WITH w AS (SELECT vc, (ts_ms // 5000 + i) * 5000 AS we FROM sensor_readings, range(1, 3) r(i) WHERE vc IS NOT NULL),
c AS (SELECT we, vc, count(*) AS readings FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY readings DESC, vc) AS rk FROM c)
SELECT make_timestamp((we - 10000) * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       CAST(rk AS INTEGER) AS rank, vc, readings FROM r WHERE rk <= 2
"""

# ---------------------------------------------------------------- aggregates and UDF-style jobs


def filtered_group_sum(spark: SparkSession, base: str, min_level: int = 5) -> DataFrame:
    """Total level per sensor over readings above ``min_level``, written in SQL."""
    readings = _readings(spark, base)
    view = f"sensor_readings_{abs(hash(base)) % 10**8}"
    readings.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT sensor_id, CAST(SUM(vc) AS BIGINT) AS vc_total FROM {view} WHERE vc > :lvl GROUP BY sensor_id",
        args={"lvl": min_level},
    )


def filtered_group_sum_api(spark: SparkSession, base: str, min_level: int = 5) -> DataFrame:
    """The same filter-group-sum as :func:`filtered_group_sum`, in the DataFrame API."""
    return (
        _readings(spark, base)
        .where(F.col("vc") > min_level)
        .groupBy("sensor_id")
        .agg(F.sum(F.col("vc").cast("bigint")).alias("vc_total"))
    )


FILTERED_GROUP_SUM_SQL = "SELECT sensor_id, sum(vc) AS vc_total FROM sensor_readings WHERE vc > 5 GROUP BY sensor_id"


def sensor_top2_levels(spark: SparkSession, base: str) -> DataFrame:
    """Table aggregate: the two largest levels per sensor with ranks 1 and 2 (equal values take both)."""
    ranked = top_n(_levels(spark, base), ["sensor_id"], [F.col("vc").desc()], 2)
    return ranked.select("sensor_id", "vc", "rank")


SENSOR_TOP2_LEVELS_SQL = """
SELECT sensor_id, vc, CAST(rk AS INTEGER) AS rank FROM (
  SELECT sensor_id, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY vc DESC) AS rk
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rk <= 2
"""


def sensor_daily_summary(spark: SparkSession, base: str, fault: int = -1) -> DataFrame:
    """Per sensor and UTC day: readings, fault codes, missing levels and the range and mean of valid levels."""
    readings = _readings(spark, base)
    valid = F.when(F.col("vc").isNotNull() & (F.col("vc") != fault), F.col("vc"))
    return readings.groupBy("sensor_id", F.to_date(F.timestamp_millis("ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("vc") == fault, 1)).alias("faults"),
        F.count(F.when(F.col("vc").isNull(), 1)).alias("missing"),
        F.min(valid).alias("min_vc"),
        F.max(valid).alias("max_vc"),
        F.avg(valid.cast("double")).alias("avg_vc"),
    )


SENSOR_DAILY_SUMMARY_SQL = """
SELECT sensor_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE vc = -1) AS faults, count(*) FILTER (WHERE vc IS NULL) AS missing,
       min(vc) FILTER (WHERE vc <> -1) AS min_vc, max(vc) FILTER (WHERE vc <> -1) AS max_vc,
       avg(CAST(vc AS DOUBLE)) FILTER (WHERE vc <> -1) AS avg_vc
FROM sensor_readings GROUP BY ALL
"""


def sensor_level_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of each sensor, kept up to date from the reading stream: readings, mean, top three levels, histogram."""
    configure(spark)
    checkpoint = work_dir(spark, "level-counts")
    update_ledger(level_counts(stream_feed(spark, base, "sensor_readings")), checkpoint)
    return level_profiles(read_ledger(spark, checkpoint, LEVEL_COLUMNS))


SENSOR_LEVEL_PROFILE_SQL = """
WITH c AS (SELECT sensor_id, vc, count(*) AS readings FROM sensor_readings WHERE vc IS NOT NULL GROUP BY ALL),
t AS (SELECT sensor_id, avg(vc) AS avg_vc, list_sort(list(vc), 'DESC')[1:3] AS top_vc FROM sensor_readings
      WHERE vc IS NOT NULL GROUP BY sensor_id)
SELECT sensor_id, sum(readings)::BIGINT AS readings, any_value(avg_vc) AS avg_vc, any_value(top_vc) AS top_vc,
       list({'vc': vc, 'readings': readings} ORDER BY vc) AS histogram
FROM c JOIN t USING (sensor_id) GROUP BY sensor_id
"""


def sensor_online_sessions(
    spark: SparkSession, base: str, gap_seconds: int = 5, size_seconds: int = 10, slide_seconds: int = 2
) -> DataFrame:
    """When each sensor was online, by arrival time, with the most readings of a session in one sliding window.

    More than ``gap_seconds`` without a reading end a session.  Readings are
    counted per slide first, and a window's count is a sum over the slides that
    follow its start.  Long sessions are cut into blocks of time for this, and the
    first slides of a block are also given to the block before, whose last windows
    reach into it.  So neither a busy sensor nor a long session meets in one task.
    """
    second = 1_000_000
    readings = _readings(spark, base).select("sensor_id", "received_at", F.unix_micros("received_at").alias("at"))
    bucketed = with_time_buckets(readings, ["sensor_id"], "received_at")
    numbered = session_ids(bucketed, "sensor_id", "at", gap_seconds * second, with_bounds=False, bucket="time_bucket")
    slides = numbered.groupBy("sensor_id", "session_no", F.floor(F.col("at") / (slide_seconds * second)).alias("slide")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
    )

    held_slides = size_seconds // slide_seconds
    block = 1000 * held_slides
    blocks = F.array_distinct(
        F.array(F.floor(F.col("slide") / block), F.floor((F.col("slide") - (held_slides - 1)) / block))
    )
    window = Window.partitionBy("sensor_id", "session_no", "block").orderBy("slide").rangeBetween(0, held_slides - 1)
    # Readings without an arrival time have no slide; they count once for every slide of a window.
    held = F.when(F.col("slide").isNull(), F.col("n") * held_slides).otherwise(F.sum("n").over(window))
    counted = slides.select("*", F.posexplode(blocks).alias("copy", "block")).withColumn("held", held)
    return counted.groupBy("sensor_id", "session_no").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        (F.timestamp_micros(F.max("last")) + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.sum(F.when(F.col("copy") == 0, F.col("n"))).alias("readings"),
        F.max("held").alias("peak_readings"),
    ).drop("session_no")


SENSOR_ONLINE_SESSIONS_SQL = """
WITH p AS (SELECT sensor_id, received_at AS t, lag(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS before
           FROM sensor_readings),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR t - before > INTERVAL 5 SECOND THEN 1 ELSE 0 END)
                OVER (PARTITION BY sensor_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS k FROM p),
w AS (SELECT sensor_id, k, epoch_us(t) // 2000000 - b AS w, count(*) AS n FROM s, range(5) r(b) GROUP BY ALL),
m AS (SELECT sensor_id, k, max(n) AS peak FROM w GROUP BY ALL)
SELECT sensor_id, min(t) AS session_start, max(t) + INTERVAL 5 SECOND AS session_end, count(*) AS readings, any_value(peak) AS peak_readings
FROM s JOIN m USING (sensor_id, k) GROUP BY sensor_id, k
"""


def sensor_hourly_series(spark: SparkSession, base: str, longest_gap: int = 6) -> DataFrame:
    """Mean level per sensor and hour, with gaps of up to ``longest_gap`` hours filled on a straight line.

    Fault codes are left out, and a reading delivered again counts once.
    """
    valid = _readings(spark, base).where("vc <> -1").select("sensor_id", "ts_ms", "vc").distinct()
    hours = valid.groupBy("sensor_id", F.floor(F.col("ts_ms") / 3_600_000).alias("hour")).agg(
        F.avg("vc").alias("level"), F.count(F.lit(1)).alias("readings")
    )
    order = Window.partitionBy("sensor_id").orderBy("hour")
    span = F.lead("hour").over(order) - F.col("hour")
    steps = hours.withColumns({"span": span, "next_level": F.lead("level").over(order)}).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.when(F.col("span") <= longest_gap + 1, F.col("span") - 1).otherwise(0).cast("int")))
    )
    filled = F.col("level") + (F.col("next_level") - F.col("level")) * F.col("step") / F.col("span")
    return steps.select(
        "sensor_id",
        F.timestamp_seconds((F.col("hour") + F.col("step")) * 3600).alias("hour_start"),
        F.when(F.col("step") == 0, F.col("level")).otherwise(filled).alias("level"),
        F.when(F.col("step") == 0, F.col("readings")).otherwise(0).alias("readings"),
    )


SENSOR_HOURLY_SERIES_SQL = """
WITH h AS (SELECT sensor_id, ts_ms // 3600000 AS h, avg(vc) AS level, count(*) AS readings
           FROM (SELECT DISTINCT sensor_id, ts_ms, vc FROM sensor_readings WHERE vc <> -1) GROUP BY ALL),
n AS (SELECT *, lead(h) OVER w AS h2, lead(level) OVER w AS level2 FROM h WINDOW w AS (PARTITION BY sensor_id ORDER BY h))
SELECT sensor_id, to_timestamp(h * 3600) AS hour_start, level, readings FROM h
UNION ALL
SELECT sensor_id, to_timestamp((h + i) * 3600), level + (level2 - level) * i / (h2 - h), 0
FROM n, range(1, 7) r(i) WHERE h + i < h2 AND h2 - h <= 7
"""
