"""Stateful alerts as Structured Streaming queries.

Both keep one small state cell per key in the checkpointed state store, so a
restarted query continues from where it stopped.  Within a micro-batch a
key's rows are taken in arrival order; across micro-batches the state
carries the order on, so a stream fed in arrival order gives the batch
result.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

JUMP_SCHEMA = "sensor_id string, ts_ms bigint, vc int, previous_vc int"
BLACKLIST_SCHEMA = "user_id bigint, ad_id bigint, local_day date, click_no bigint, kind string"


def jump_alerts_stream(readings: DataFrame, threshold: int = 10) -> DataFrame:
    """Alert when a level differs from the sensor's previous level by more than ``threshold`` (0 at first)."""

    def step(key, batches: Iterator, state) -> Iterator:
        import pandas as pd

        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows[rows["vc"].notna()].sort_values(["received_at", "ts_ms", "vc"], kind="mergesort")
        if rows.empty:
            return
        levels = rows["vc"].astype("int64").tolist()
        previous = [state.get[0] if state.exists else 0] + levels[:-1]
        state.update((int(levels[-1]),))
        out = rows[["sensor_id", "ts_ms", "vc"]].copy()
        out["previous_vc"] = previous
        yield out[(out["vc"] - out["previous_vc"]).abs() > threshold].astype({"previous_vc": "int32", "vc": "int32"})

    return readings.groupBy("sensor_id").applyInPandasWithState(
        step, JUMP_SCHEMA, "last_vc int", "append", GroupStateTimeout.NoTimeout
    )


def blacklist_stream(
    clicks: DataFrame, limit: int = 100, offset_seconds: int = 8 * 3600, delay: str = "1 day"
) -> DataFrame:
    """Per user, ad and local day: pass clicks below ``limit``, alert once at ``limit``, drop the rest.

    The key includes the local day, so each day starts from zero; the state
    of a day is removed once the event-time watermark (largest click time
    minus ``delay``) passes that day's end, keeping the store small on an
    endless stream.  Clicks older than the watermark are dropped by Spark.
    """
    keyed = clicks.withColumn("event_time", F.timestamp_seconds("ts_s")).withWatermark("event_time", delay).withColumn(
        "local_day", F.date_from_unix_date(F.floor((F.col("ts_s") + F.lit(offset_seconds)) / F.lit(86400)).cast("int"))
    )

    def step(key, batches: Iterator, state) -> Iterator:
        import datetime as dt

        import pandas as pd

        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "ts_s"], kind="mergesort")
        seen = state.get[0] if state.exists else 0
        numbers = list(range(seen + 1, seen + len(rows) + 1))
        state.update((seen + len(rows),))
        day = key[2]
        day_end = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        state.setTimeoutTimestamp(int((day_end.timestamp() - offset_seconds) * 1000) + 1)
        kept = [(n, "pass" if n < limit else "alert") for n in numbers if n <= limit]
        if kept:
            yield pd.DataFrame(
                {
                    "user_id": [key[0]] * len(kept),
                    "ad_id": [key[1]] * len(kept),
                    "local_day": [day] * len(kept),
                    "click_no": [n for n, _ in kept],
                    "kind": [k for _, k in kept],
                }
            )

    return keyed.groupBy("user_id", "ad_id", "local_day").applyInPandasWithState(
        step, BLACKLIST_SCHEMA, "clicks long", "append", GroupStateTimeout.EventTimeTimeout
    )


TTL_SCHEMA = "sensor_id string, ts_ms bigint, received_at timestamp, vc int, remembered int"


def ttl_last_value_stream(readings: DataFrame, ttl_seconds: int = 5, store_above: int = 10) -> DataFrame:
    """Report each sensor's remembered level, then remember this one if above ``store_above``.

    The state is ``(value, last access)`` on the arrival clock; a read or a
    write renews it, and it expires ``ttl_seconds`` after the last access
    (Spark's own state TTL renews on writes only, so expiry is checked here).
    """
    ttl_us = ttl_seconds * 1_000_000

    def step(key, batches: Iterator, state) -> Iterator:
        import pandas as pd

        rows = pd.concat(list(batches), ignore_index=True).sort_values(
            ["received_at", "ts_ms", "vc"], kind="mergesort", na_position="first"
        )
        value, last = state.get if state.exists else (None, None)
        reported = []
        for received, vc in zip(rows["received_at"], rows["vc"]):
            now = int(pd.Timestamp(received).value // 1000)
            if value is not None and now < last + ttl_us:
                reported.append(value)
                last = now
            else:
                reported.append(None)
                value, last = None, None
            if pd.notna(vc) and int(vc) > store_above:
                value, last = int(vc), now
        if value is None:
            state.remove()
        else:
            state.update((value, last))
        out = rows[["sensor_id", "ts_ms", "received_at", "vc"]].copy()
        out["remembered"] = pd.array(reported, dtype="Int32")
        out["vc"] = out["vc"].astype("Int32")
        yield out

    return readings.groupBy("sensor_id").applyInPandasWithState(
        step, TTL_SCHEMA, "value int, last_access long", "append", GroupStateTimeout.NoTimeout
    )


TIMER_SCHEMA = "sensor_id string, fire_at timestamp"


def keyed_timers_stream(readings: DataFrame, after_ms: int = 5000, delay: str = "0 seconds") -> DataFrame:
    """Register a timer ``after_ms`` after each reading; fire each distinct (sensor, time) once.

    Pending fire times are the state of a sensor (a set, so registering a
    time twice has no effect); the state's event-time timeout is the
    earliest pending time, and when the watermark passes it every due timer
    fires and the timeout moves to the next one.
    """
    timed = readings.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)

    def step(key, batches: Iterator, state) -> Iterator:
        import datetime as dt

        import pandas as pd

        pending = set(state.get[0]) if state.exists else set()
        if not state.hasTimedOut:
            for rows in batches:
                pending.update(int(t) + after_ms for t in rows["ts_ms"])
        watermark = state.getCurrentWatermarkMs()
        due = sorted(t for t in pending if t <= watermark)
        rest = sorted(t for t in pending if t > watermark)
        if rest:
            state.update((rest,))
            state.setTimeoutTimestamp(rest[0])
        elif state.exists:
            state.remove()
        if due:
            yield pd.DataFrame(
                {
                    "sensor_id": [key[0]] * len(due),
                    "fire_at": [dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).replace(tzinfo=None) for t in due],
                }
            )

    return timed.groupBy("sensor_id").applyInPandasWithState(
        step, TIMER_SCHEMA, "pending array<long>", "append", GroupStateTimeout.EventTimeTimeout
    )


MATCH_SCHEMA = "start_ts_ms bigint, length int, times array<bigint>"


def repeat_match_stream(readings: DataFrame, sensor: str, lo: int = 2, hi: int = 3) -> DataFrame:
    """Runs of ``lo`` to ``hi`` successive readings of ``sensor`` (others skipped); matches overlap.

    The state keeps the last ``hi - 1`` qualifying times, so each new
    reading completes one run of every length ending at it.  The stream must
    deliver the sensor's readings in (event time, arrival) order.
    """

    def step(key, batches: Iterator, state) -> Iterator:
        import pandas as pd

        rows = pd.concat(list(batches), ignore_index=True).sort_values(["ts_ms", "received_at"], kind="mergesort")
        held = list(state.get[0]) if state.exists else []
        out = []
        for t in rows["ts_ms"].astype("int64"):
            held = (held + [int(t)])[-hi:]
            for length in range(lo, hi + 1):
                if len(held) >= length:
                    run = held[-length:]
                    out.append((run[0], length, run))
        state.update((held[-(hi - 1):],))
        if out:
            yield pd.DataFrame(out, columns=["start_ts_ms", "length", "times"])

    return (
        readings.where(F.col("sensor_id") == sensor)
        .groupBy("sensor_id")
        .applyInPandasWithState(step, MATCH_SCHEMA, "held array<long>", "append", GroupStateTimeout.NoTimeout)
    )
