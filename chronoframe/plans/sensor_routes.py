"""Per-reading transforms over sensor readings: routing, side outputs, splits, patterns, user code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.operators.routing import (
    filter_with,
    map_with_setup,
    redistribute,
    route,
    route_outputs,
    split_by_filters,
    tap,
    write_routes,
)
from chronoframe.operators.running import keyed_sequence_number, number_bucket
from chronoframe.session import configure, local_path, materialize, work_dir
from chronoframe.sinks.custom import JsonLinesWriter, write_custom
from chronoframe.sources.tables import read_table, schema_of

HOT_SENSOR = "ws-hot-001"
PLAIN_SENSOR = "ws-000-00001"
READING_COLUMNS = ["sensor_id", "ts_ms", "vc", "received_at"]


def _readings(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, "sensor_readings")


def sensor_level_routing(spark: SparkSession, base: str, out: str | None = None, level: int = 10) -> DataFrame:
    """Route readings above ``level`` to ``main`` and the rest (null levels too) to ``aside``.

    Each route is written as its own folder under ``out``, by default a new
    one in the work folder; the returned rows carry their route.
    """
    routed = route(_readings(spark, base), [("main", F.col("vc") > level)], "aside")
    write_routes(routed, out or work_dir(spark, "level-routes"))
    return routed


SENSOR_LEVEL_ROUTING_SQL = (
    "SELECT sensor_id, ts_ms, vc, received_at, CASE WHEN vc > 10 THEN 'main' ELSE 'aside' END AS route "
    "FROM sensor_readings"
)


def level_routes(routed: DataFrame) -> dict[str, DataFrame]:
    """The ``main`` and ``aside`` outputs of :func:`sensor_level_routing`."""
    return route_outputs(routed, ["main", "aside"])


def sensor_level_warnings(spark: SparkSession, base: str, level: int = 10) -> DataFrame:
    """Warnings for readings above ``level``; the main output (all readings) passes unchanged.

    Returns the warnings; :func:`level_warning_outputs` gives both outputs.
    """
    return level_warning_outputs(spark, base, level)[1]


def level_warning_outputs(spark: SparkSession, base: str, level: int = 10) -> tuple[DataFrame, DataFrame]:
    readings = _readings(spark, base)
    message = F.format_string("sensor %s reported water level %d, above %d", "sensor_id", "vc", F.lit(level))
    return tap(readings, F.col("vc") > level, "sensor_id", "ts_ms", "vc", message.alias("message"))


def sensor_parity_split(spark: SparkSession, base: str) -> DataFrame:
    """Independent even and odd filters on the level; the remainder keeps the sign, so -1 is neither."""
    readings = _readings(spark, base).select("sensor_id", "ts_ms", "vc")
    rem = F.col("vc") % 2
    return split_by_filters(readings, [("even", rem == 0), ("odd", rem == 1)])


SENSOR_PARITY_SPLIT_SQL = """
SELECT 'even' AS branch, sensor_id, ts_ms, vc FROM sensor_readings WHERE vc % 2 = 0
UNION ALL SELECT 'odd', sensor_id, ts_ms, vc FROM sensor_readings WHERE vc % 2 = 1
"""


def sensor_flat_map(spark: SparkSession, base: str, a: str = HOT_SENSOR, b: str = PLAIN_SENSOR) -> DataFrame:
    """Zero to many rows per reading: sensor ``a`` gives its level, sensor ``b`` two labelled fields."""
    readings = _readings(spark, base)
    vc_text = F.col("vc").cast("string")
    values = (
        F.when(F.col("sensor_id") == a, F.array(vc_text))
        .when(
            F.col("sensor_id") == b,
            F.array(
                F.concat(F.lit("ts="), F.col("ts_ms").cast("string")),
                F.concat(F.lit("vc="), F.coalesce(vc_text, F.lit(""))),
            ),
        )
        .otherwise(F.array().cast("array<string>"))
    )
    return readings.select("sensor_id", "ts_ms", F.explode(values).alias("value"))


SENSOR_FLAT_MAP_SQL = """
SELECT sensor_id, ts_ms, CAST(vc AS VARCHAR) AS value FROM sensor_readings WHERE sensor_id = 'ws-hot-001'
UNION ALL SELECT sensor_id, ts_ms, 'ts=' || CAST(ts_ms AS VARCHAR) FROM sensor_readings WHERE sensor_id = 'ws-000-00001'
UNION ALL SELECT sensor_id, ts_ms, 'vc=' || coalesce(CAST(vc AS VARCHAR), '') FROM sensor_readings
          WHERE sensor_id = 'ws-000-00001'
"""


def sensor_single_event_match(spark: SparkSession, base: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """One-stage pattern: every reading of ``sensor`` is a match of stage ``start``."""
    return _readings(spark, base).where(F.col("sensor_id") == sensor).select(
        F.lit("start").alias("stage"), "sensor_id", "ts_ms", "vc"
    )


SENSOR_SINGLE_EVENT_MATCH_SQL = (
    "SELECT 'start' AS stage, sensor_id, ts_ms, vc FROM sensor_readings WHERE sensor_id = 'ws-hot-001'"
)


def sensor_repeat_match(spark: SparkSession, base: str, sensor: str = HOT_SENSOR, lo: int = 2, hi: int = 3) -> DataFrame:
    """Runs of ``lo`` to ``hi`` successive qualifying readings, other readings skipped; matches overlap.

    Qualifying readings are numbered in ``(ts_ms, received_at)`` order with
    the two-level prefix (bucketed by event minute), and each run is
    assembled by equi-joins on the position, so the stream is never
    ordered inside one task.
    """
    qualifying = _readings(spark, base).where(F.col("sensor_id") == sensor).select("ts_ms", "received_at")
    numbered = keyed_sequence_number(
        qualifying, [], [F.col("ts_ms"), F.col("received_at")], number_bucket(F.col("ts_ms"), 60_000), "pos"
    ).select("pos", "ts_ms")
    runs = numbered.select("pos", F.array("ts_ms").alias("times"))
    for k in range(1, hi):
        nxt = numbered.select((F.col("pos") - F.lit(k)).alias("pos"), F.col("ts_ms").alias(f"_t{k}"))
        runs = runs.join(nxt, "pos", "left")
    out = None
    for length in range(lo, hi + 1):
        parts = [F.col("times")[0]] + [F.col(f"_t{k}") for k in range(1, length)]
        rows = runs.where(F.col(f"_t{length - 1}").isNotNull()).select(
            F.col("times")[0].alias("start_ts_ms"), F.lit(length).alias("length"), F.array(*parts).alias("times")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


SENSOR_REPEAT_MATCH_SQL = """
WITH q AS (SELECT ts_ms, lead(ts_ms, 1) OVER w AS t1, lead(ts_ms, 2) OVER w AS t2
           FROM sensor_readings WHERE sensor_id = 'ws-hot-001' WINDOW w AS (ORDER BY ts_ms, received_at))
SELECT ts_ms AS start_ts_ms, 2 AS length, [ts_ms, t1] AS times FROM q WHERE t1 IS NOT NULL
UNION ALL SELECT ts_ms, 3, [ts_ms, t1, t2] FROM q WHERE t2 IS NOT NULL
"""


class SensorIs:
    """Parameterised predicate: readings of one sensor (exact, case-sensitive)."""

    def __init__(self, sensor: str):
        self.sensor = sensor

    def __call__(self, df: DataFrame) -> Column:
        return df["sensor_id"] == F.lit(self.sensor)


def is_hot_sensor(df: DataFrame) -> Column:
    """Named predicate: readings of the busiest sensor."""
    return df["sensor_id"] == F.lit(HOT_SENSOR)


def sensor_id_filter(spark: SparkSession, base: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """Keep the readings of one sensor through a parameterised predicate object."""
    return filter_with(_readings(spark, base), SensorIs(sensor))


SENSOR_ID_FILTER_SQL = "SELECT * FROM sensor_readings WHERE sensor_id = 'ws-hot-001'"


def sensor_key_partitioning(spark: SparkSession, base: str, how: str = "hash", n: int = 8) -> DataFrame:
    """Redistribute readings and tag each row with the partition it went to.

    ``how`` is ``hash`` (by sensor), ``random``, ``round_robin``, ``single``
    or ``custom`` (length of the sensor id modulo ``n``).
    """
    readings = _readings(spark, base)
    by = {"hash": F.col("sensor_id"), "custom": F.pmod(F.length("sensor_id"), F.lit(n))}.get(how)
    moved = redistribute(readings, how, n, by)
    return moved.withColumn("partition_no", F.spark_partition_id())


def increment_until_ten(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """Feed each level back through ``+1`` while the result stays below ``limit``; emit every fed-back value.

    The number of rounds follows from the level, so one pass makes all of them.
    Steps whose rounds can't be told beforehand go through :func:`~chronoframe.operators.routing.iterate`.
    """
    rounds = F.explode(F.sequence(F.lit(1), F.lit(limit - 1) - F.col("vc"))).alias("round")
    fed_back = _readings(spark, base).where(F.col("vc") < limit - 1).select("sensor_id", "ts_ms", rounds, "vc")
    return fed_back.select("sensor_id", "ts_ms", "round", (F.col("vc") + F.col("round")).alias("value"))


INCREMENT_UNTIL_TEN_SQL = """
SELECT sensor_id, ts_ms, CAST(r AS INTEGER) AS round, vc + r AS value
FROM sensor_readings, range(1, 12) t(r) WHERE vc IS NOT NULL AND vc + r <= 9
"""


def per_task_setup_map(spark: SparkSession, base: str) -> DataFrame:
    """Map readings with per-task set-up and tear-down and the task index.

    The set-up builds the level bands once per task; each Arrow batch is
    banded with numpy; the tear-down releases them.
    """
    import numpy as np

    def open_fn(task_index: int):
        return {"edges": np.array([0, 10, 100, 500]), "labels": np.array(["fault", "low", "normal", "high", "flood"])}

    def fn(resource, batch, task_index):
        levels = batch["vc"].to_numpy(dtype="float64", na_value=np.nan)
        band = resource["labels"][np.searchsorted(resource["edges"], np.nan_to_num(levels, nan=-1), side="right")]
        out = batch[["sensor_id", "ts_ms", "vc"]].copy()
        out["band"] = np.where(np.isnan(levels), None, band)
        out["task_index"] = task_index
        return out

    def close_fn(resource):
        resource.clear()

    return map_with_setup(
        _readings(spark, base),
        open_fn,
        fn,
        close_fn,
        "sensor_id string, ts_ms bigint, vc int, band string, task_index int",
    )


def shared_intermediate_two_consumers(spark: SparkSession, base: str) -> DataFrame:
    """Compute per-sensor hourly statistics once and feed them to two consumers.

    The intermediate is checkpointed, so both consumers read it without
    recomputing the scan and aggregation.  Consumer ``busiest_hours`` keeps
    each sensor's hour with the most readings; consumer ``peak_levels``
    keeps each sensor's hour with the highest level.
    """
    from chronoframe.operators.ranking import top_n

    hourly = materialize(
        _readings(spark, base)
        .groupBy("sensor_id", F.floor(F.col("ts_ms") / F.lit(3_600_000)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.max("vc").alias("max_vc"))
    )
    busiest = top_n(hourly, ["sensor_id"], [F.col("readings").desc(), F.col("hour")], 1).select(
        F.lit("busiest_hours").alias("consumer"), "sensor_id", "hour", F.col("readings").cast("bigint").alias("value")
    )
    peaks = top_n(hourly, ["sensor_id"], [F.col("max_vc").desc_nulls_last(), F.col("hour")], 1).select(
        F.lit("peak_levels").alias("consumer"), "sensor_id", "hour", F.col("max_vc").cast("bigint").alias("value")
    )
    return busiest.unionByName(peaks).withColumn(
        "hour_start", F.timestamp_millis(F.col("hour") * F.lit(3_600_000))
    ).drop("hour")


def custom_sink_hooks(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write readings through a user sink with open, per-row and close hooks, and read them back."""
    folder = local_path(out or work_dir(spark, "custom-sink"))
    readings = _readings(spark, base)
    write_custom(readings, lambda: JsonLinesWriter(folder))
    return spark.read.schema(schema_of("sensor_readings")).json(folder)


def sensor_lines_to_topic(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish readings as comma-separated text messages keyed by their first field.

    Each message carries a stable id (content plus occurrence number), so a
    reader can drop repeats of an at-least-once delivery; the returned rows
    are the messages read back with repeats dropped.
    """
    from chronoframe.sinks.files import delimited_line
    from chronoframe.sinks.topics import drop_repeats, read_topic_folder, with_message_id, write_topic

    value = delimited_line([F.col("sensor_id"), F.col("ts_ms"), F.col("vc")])
    messages = _readings(spark, base).select(value.alias("value"), "received_at").select(
        F.substring_index("value", ",", 1).alias("key"), "value", "received_at"
    )
    messages = with_message_id(messages, ["key", "value", "received_at"]).drop("received_at")
    path = out or work_dir(spark, "sensor-topic")
    write_topic(messages, path)
    return drop_repeats(read_topic_folder(spark, path)).select("key", "value")


SENSOR_LINES_TO_TOPIC_SQL = """
SELECT sensor_id AS key, sensor_id || ',' || CAST(ts_ms AS VARCHAR) || ',' || coalesce(CAST(vc AS VARCHAR), '') AS value
FROM sensor_readings
"""


def custom_replayable_source(spark: SparkSession, base: str) -> DataFrame:
    """Read the readings through the user-defined ``replayable_feed`` source (one partition per row group)."""
    from chronoframe.sources.feed import register
    from chronoframe.sources.tables import table_path

    configure(spark)
    register(spark)
    return (
        spark.read.format("replayable_feed")
        .schema(schema_of("sensor_readings"))
        .option("path", local_path(table_path(base, "sensor_readings")))
        .load()
    )


CUSTOM_REPLAYABLE_SOURCE_SQL = "SELECT sensor_id, ts_ms, vc, received_at FROM sensor_readings"
