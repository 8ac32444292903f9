"""Generated tables: rows computed from their index, for load tests and demos.

Every field is a function of the row index and a seed, so a generated table
does not depend on partitioning or task retries.  The streaming form uses
Spark's ``rate`` source for the index, optionally rate-limited.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_field(index: Column, start: int = 0) -> Column:
    return index + F.lit(start)


def random_int(index: Column, lo: int, hi: int, seed: int) -> Column:
    """A pseudo-random integer in ``[lo, hi]`` from a seeded hash of the index."""
    return (F.pmod(F.xxhash64(index, F.lit(seed)), F.lit(hi - lo + 1)) + F.lit(lo)).cast("int")


def random_string(index: Column, length: int, seed: int) -> Column:
    """A pseudo-random lowercase hex string of ``length`` characters."""
    return F.substring(F.sha2(F.concat_ws(":", index.cast("string"), F.lit(str(seed))), 256), 1, length)


def generate_table(spark: SparkSession, rows: int, fields: dict[str, Callable[[Column], Column]], partitions: int | None = None) -> DataFrame:
    """``rows`` rows with ``fields`` computed from the ``index`` column (0, 1, ...)."""
    base = spark.range(0, rows, 1, partitions).withColumnRenamed("id", "index")
    return base.select("index", *[f(F.col("index")).alias(n) for n, f in fields.items()])


def generate_stream(spark: SparkSession, fields: dict[str, Callable[[Column], Column]], rows_per_second: int = 100) -> DataFrame:
    """The streaming form: the ``rate`` source supplies the index at a limited rate."""
    base = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return base.select(F.col("value").alias("index"), "timestamp").select(
        "index", "timestamp", *[f(F.col("index")).alias(n) for n, f in fields.items()]
    )
