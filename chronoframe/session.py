"""Session settings and small helpers shared by all jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Summary tables (one row per time pane, per arrival bucket, per rule version)
# are broadcast only when their row count is at or below this bound; larger
# ones are joined with a regular shuffle join.
DEFAULT_BROADCAST_ROWS = 2_000_000


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``chronoframe`` importable in Python workers (once per application).

    Functions and classes defined at module level travel to executors by
    reference, so workers must be able to import the package.  It is zipped
    and added with ``addPyFile``, which distributes it with the job; an
    installed copy on the executors makes this a harmless duplicate.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="chronoframe-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    All event times are UTC instants; local wall-clock times are handled with
    explicit offsets, so the session time zone must be UTC.  Adaptive query
    execution re-plans joins and coalesces shuffle partitions at run time and
    splits skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ship_package(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own output, under the shared work root.

    The root is ``spark.chronoframe.work.dir`` when set, else a folder beside
    the checkpoints, else the warehouse folder.  Every call returns a new,
    not yet existing sub-folder, so jobs never overwrite each other.
    """
    root = spark.conf.get("spark.chronoframe.work.dir", None)
    if not root:
        cp = checkpoint_dir(spark)
        if cp:
            root = cp.rstrip("/") + "/chronoframe-work"
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/chronoframe-work"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for code that needs a plain local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a (small) intermediate once and cut its lineage.

    Uses a reliable checkpoint in the cluster's checkpoint folder, which
    survives the loss of executors.  Without a configured folder the
    intermediate is cached instead; a lost block is then recomputed from its
    lineage, which is still correct.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.persist()
    cached.count()
    return cached


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that its row count is bounded.

    The frame is materialized first, so counting it and joining it do not
    compute it twice.  Beyond ``max_rows`` it is returned as is, and Spark
    plans an ordinary shuffle join instead.
    """
    df = materialize(df)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


class session_setting:
    """Set a session configuration value for the duration of a ``with`` block, then restore it."""

    def __init__(self, spark: SparkSession, key: str, value: str):
        self.spark = spark
        self.key = key
        self.value = value
        self.previous = None

    def __enter__(self):
        self.previous = self.spark.conf.get(self.key, None)
        self.spark.conf.set(self.key, self.value)
        return self

    def __exit__(self, *exc):
        if self.previous is None:
            self.spark.conf.unset(self.key)
        else:
            self.spark.conf.set(self.key, self.previous)
        return False


def state_partitions(spark: SparkSession) -> str:
    """Shuffle partitions for a new stateful streaming query: one per core of the cluster.

    A stateful query keeps this number for the life of its checkpoint, and
    each partition is a state store committed every micro-batch, so it
    follows the cluster's parallelism rather than a batch-oriented default.
    """
    return str(max(1, spark.sparkContext.defaultParallelism))
