"""A user-defined, partitioned and replayable feed source.

``replayable_feed`` exposes the row groups of a folder of Parquet files as
*units*.  A batch read makes one input partition per unit.  A streaming read
keeps a log of the files in the order in which it first saw them, and its
offset is the number of units logged so far.  A file is thus read exactly once
wherever its name sorts, and a replay of the same offsets gives the same rows.

The folder may be a path that all executors share, or an address such as
``hdfs://...`` that Arrow can open.  Files must appear in it whole, and stay.
"""

from __future__ import annotations

import json
import os

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

Unit = tuple[str, int]


def _open(path: str):
    """File system of ``path``, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))


def _files(path: str) -> list[str]:
    """Parquet files at or under ``path``, oldest first; names that start with a dot or underscore are left out."""
    from pyarrow import fs

    system, root = _open(path)
    if system.get_file_info(root).type == fs.FileType.File:
        return [root]
    found = [f for f in system.get_file_info(fs.FileSelector(root, recursive=True)) if f.type == fs.FileType.File]
    visible = [f for f in found if f.path.endswith(".parquet") and not any(p[0] in "._" for p in f.path[len(root) :].strip("/").split("/"))]
    return [f.path for f in sorted(visible, key=lambda f: (f.mtime_ns or 0, f.path))]


def _units(path: str, files: list[str]) -> list[Unit]:
    import pyarrow.parquet as pq

    system, _ = _open(path)
    return [(f, group) for f in files for group in range(pq.ParquetFile(f, filesystem=system).num_row_groups)]


class ArrivalLog:
    """Append-only list of the units of a feed, in files named by the number of units before them."""

    def __init__(self, feed: str, log: str) -> None:
        self.feed = feed
        self.system, self.root = _open(log)

    def units(self) -> list[Unit]:
        from pyarrow import fs

        parts = self.system.get_file_info(fs.FileSelector(self.root, allow_not_found=True))
        names = sorted(p.path for p in parts if p.path.endswith(".json"))
        units = []
        for name in names:
            with self.system.open_input_stream(name) as part:
                units += [(path, group) for path, group in json.loads(part.read())]
        return units

    def extend(self) -> int:
        """Log the files not seen before, and return the number of units logged in all."""
        units = self.units()
        seen = {path for path, _ in units}
        new = _units(self.feed, [f for f in _files(self.feed) if f not in seen])
        if new:
            self.system.create_dir(self.root)
            name = f"{self.root}/{len(units):012d}"
            with self.system.open_output_stream(f"{name}.part") as part:
                part.write(json.dumps(new).encode())
            self.system.move(f"{name}.part", f"{name}.json")
        return len(units) + len(new)


class FeedUnits(InputPartition):
    def __init__(self, units: list[Unit]):
        self.units = units


def _read(feed: str, units: list[Unit], schema):
    import pyarrow.parquet as pq

    system, _ = _open(feed)
    names = [f.name for f in schema.fields]
    for path, group in units:
        table = pq.ParquetFile(path, filesystem=system).read_row_group(group, columns=names)
        yield from table.to_batches()


class _BatchReader(DataSourceReader):
    def __init__(self, path: str, schema):
        self.path = path
        self.schema = schema

    def partitions(self):
        return [FeedUnits([u]) for u in _units(self.path, _files(self.path))]

    def read(self, partition):
        yield from _read(self.path, partition.units if partition is not None else [], self.schema)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, path: str, schema, log: str):
        self.path = path
        self.schema = schema
        self.log = log

    def initialOffset(self):
        return {"units": 0}

    def latestOffset(self):
        return {"units": ArrivalLog(self.path, self.log).extend()}

    def partitions(self, start, end):
        return [FeedUnits([u]) for u in ArrivalLog(self.path, self.log).units()[start["units"] : end["units"]]]

    def read(self, partition):
        yield from _read(self.path, partition.units if partition is not None else [], self.schema)

    def commit(self, end):
        return None


class ReplayableFeed(DataSource):
    """Options: ``path`` (Parquet file or folder), and for streams ``log`` (folder of one query's log; default ``_arrivals`` in the feed)."""

    @classmethod
    def name(cls):
        return "replayable_feed"

    def schema(self):
        raise ValueError("replayable_feed needs an explicit schema: spark.read.schema(...)")

    def reader(self, schema):
        return _BatchReader(self.options["path"], schema)

    def streamReader(self, schema):
        path = self.options["path"]
        return _StreamReader(path, schema, self.options.get("log", f"{path.rstrip('/')}/_arrivals"))


def register(spark) -> None:
    from chronoframe.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ReplayableFeed)
