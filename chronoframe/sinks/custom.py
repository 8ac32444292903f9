"""User-defined sinks with open / per-row / close hooks.

The writer protocol is that of Spark's streaming ``foreach`` sink:
``open(partition_id, epoch_id) -> bool``, ``process(row)``,
``close(error)``.  The same writer object serves a batch write (through
``foreachPartition``) and a stream (``writeStream.foreach``).
"""

from __future__ import annotations

import datetime
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame


def write_custom(df: DataFrame, writer_factory: Callable[[], object], epoch_id: int = 0) -> None:
    """Write a batch frame through a foreach-style writer, one writer per task."""
    from chronoframe.session import ship_package

    ship_package(df.sparkSession)

    def run(rows):
        from pyspark import TaskContext

        writer = writer_factory()
        error = None
        try:
            if writer.open(TaskContext.get().partitionId(), epoch_id):
                for row in rows:
                    writer.process(row)
        except Exception as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)


def _json_value(v):
    """Timestamps as UTC instants (rows carry them as naive local times); other values as they are."""
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


class JsonLinesWriter:
    """Foreach writer that appends rows as JSON lines to one file per task attempt.

    ``folder`` must be visible to every executor (a shared mount on a
    cluster).  A file is published under its final name only when the task
    closes without error, so a failed attempt leaves no partial output.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._tmp = None
        self._final = None
        self._handle = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        os.makedirs(self.folder, exist_ok=True)
        name = f"part-{epoch_id:05d}-{partition_id:05d}-{uuid.uuid4().hex[:8]}.jsonl"
        self._final = os.path.join(self.folder, name)
        self._tmp = os.path.join(self.folder, "." + name + ".inprogress")
        self._handle = open(self._tmp, "w", encoding="utf-8")
        return True

    def process(self, row) -> None:
        record = {k: _json_value(v) for k, v in row.asDict().items()}
        self._handle.write(json.dumps(record, ensure_ascii=False) + "\n")

    def close(self, error) -> None:
        if self._handle is None:
            return
        self._handle.close()
        if error is None:
            os.replace(self._tmp, self._final)
        else:
            os.remove(self._tmp)
