"""Count windows per sensor as Structured Streaming queries with checkpointed state.

The state of a sensor is its reading count so far and the levels that a
window still needs (at most ``n`` of them), so it stays small however long
the stream runs.  Readings are taken in arrival order within a micro-batch;
a stream fed in arrival order gives the batch results.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

TUMBLE_SCHEMA = "sensor_id string, window_no bigint, vc_sum bigint, last_ts_ms bigint"
SLIDE_SCHEMA = "sensor_id string, at_no bigint, readings int, vc_sum bigint"
STATE_SCHEMA = "seen long, levels array<int>, times array<long>"


def _ordered(batches: Iterator):
    import pandas as pd

    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows[rows["vc"].notna()]
    return rows.sort_values(["received_at", "ts_ms", "vc"], kind="mergesort")


def count_tumble_stream(readings: DataFrame, n: int = 5) -> DataFrame:
    """One row per ``n`` consecutive readings of a sensor; an incomplete tail waits in state."""

    def step(key, batches: Iterator, state) -> Iterator:
        import pandas as pd

        rows = _ordered(batches)
        seen, levels, times = (state.get if state.exists else (0, [], []))
        levels, times = list(levels or []), list(times or [])
        out = []
        for vc, ts in zip(rows["vc"].astype("int64"), rows["ts_ms"].astype("int64")):
            seen += 1
            levels.append(int(vc))
            times.append(int(ts))
            if len(levels) == n:
                out.append((key[0], seen // n, sum(levels), times[-1]))
                levels, times = [], []
        state.update((seen, levels, times))
        if out:
            yield pd.DataFrame(out, columns=["sensor_id", "window_no", "vc_sum", "last_ts_ms"])

    return readings.groupBy("sensor_id").applyInPandasWithState(
        step, TUMBLE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def count_slide_stream(readings: DataFrame, n: int = 5, slide: int = 2) -> DataFrame:
    """On every ``slide``-th reading of a sensor, a row over its last ``n`` readings or fewer."""

    def step(key, batches: Iterator, state) -> Iterator:
        import pandas as pd

        rows = _ordered(batches)
        seen, levels, times = (state.get if state.exists else (0, [], []))
        levels = list(levels or [])
        out = []
        for vc in rows["vc"].astype("int64"):
            seen += 1
            levels = (levels + [int(vc)])[-n:]
            if seen % slide == 0:
                out.append((key[0], seen, len(levels), sum(levels)))
        state.update((seen, levels, []))
        if out:
            yield pd.DataFrame(out, columns=["sensor_id", "at_no", "readings", "vc_sum"]).astype({"readings": "int32"})

    return readings.groupBy("sensor_id").applyInPandasWithState(
        step, SLIDE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


CHANGELOG_SCHEMA = "sensor_id string, reading_no bigint, op string, vc_sum bigint"


def sum_changelog_stream(readings: DataFrame) -> DataFrame:
    """Per-sensor running level sum as changelog rows: ``+I`` first, then ``-U`` old and ``+U`` new.

    The state is the reading count and the sum so far; applying the rows in
    order leaves each sensor's total.
    """

    def step(key, batches: Iterator, state) -> Iterator:
        import pandas as pd

        rows = _ordered(batches)
        seen, total = state.get if state.exists else (0, 0)
        out = []
        for vc in rows["vc"].astype("int64"):
            seen += 1
            if seen == 1:
                out.append((key[0], seen, "+I", int(vc)))
            else:
                out.append((key[0], seen, "-U", total))
                out.append((key[0], seen, "+U", total + int(vc)))
            total += int(vc)
        state.update((seen, total))
        if out:
            yield pd.DataFrame(out, columns=["sensor_id", "reading_no", "op", "vc_sum"])

    return readings.groupBy("sensor_id").applyInPandasWithState(
        step, CHANGELOG_SCHEMA, "seen long, total long", "append", GroupStateTimeout.NoTimeout
    )
