"""File sinks: delimited tables, hourly text buckets and key-value sequence files."""

from __future__ import annotations

import pickle

from pyspark.serializers import NoOpSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoframe.session import ship_package

# Part files roll at about this many bytes; rows are counted, so the byte
# size is converted with an estimate of the average line length.
ROLL_BYTES = 1 << 20


def text_field(c: Column) -> Column:
    """A column as plain text for a delimited line: numbers in decimal, null as ''."""
    return F.coalesce(c.cast("string"), F.lit(""))


def delimited_line(cols: list[Column], sep: str = ",") -> Column:
    return F.concat_ws(sep, *[text_field(c) for c in cols])


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a final (append-only) result as a headerless delimited text table, its values exactly as they are."""
    line = delimited_line([F.col(c) for c in df.columns], sep)
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_bucketed_text(
    df: DataFrame,
    path: str,
    bucket: Column,
    line: Column,
    avg_line_bytes: int = 64,
) -> None:
    """Write text lines into one folder per ``bucket`` value.

    Rows are not shuffled: each task sorts its own rows by bucket and keeps
    one open file at a time, rolling to a new part after about
    :data:`ROLL_BYTES`.  The commit protocol publishes a task's files only
    when the task succeeds, so a retried task neither loses nor doubles lines.
    """
    max_records = max(1, ROLL_BYTES // max(1, avg_line_bytes))
    (
        df.select(bucket.alias("bucket"), line.alias("value"))
        .sortWithinPartitions("bucket")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records)
        .partitionBy("bucket")
        .text(path)
    )


def read_bucketed_text(spark, path: str) -> DataFrame:
    """Read folders written by :func:`write_bucketed_text` back as ``(bucket, line)``.

    Bucket values are kept as text (no type inference on folder names); an
    archive without any folder reads as no rows.
    """
    from chronoframe.session import session_setting

    with session_setting(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"):
        lines = spark.read.text(path)
    if "bucket" not in lines.columns:
        lines = lines.withColumn("bucket", F.lit(None).cast("string"))
    return lines.select(F.col("bucket").cast("string").alias("bucket"), F.col("value").alias("line"))


def _pickled_pair(key: int, value: str) -> bytes:
    """A pickled pair whose number becomes a 64-bit one in the JVM, however small it is."""
    number, text = pickle.encode_long(key), value.encode()
    return b"".join([
        pickle.PROTO, b"\x02",
        pickle.LONG1, bytes([len(number)]), number,
        pickle.BINUNICODE, len(text).to_bytes(4, "little"), text,
        pickle.TUPLE2, pickle.STOP,
    ])


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key, value)`` pairs as a Hadoop SequenceFile of ``LongWritable`` and ``Text``.

    DataFrames have no SequenceFile writer, so this is the one place that
    uses the RDD API.  Keys must not be null; null values are written as
    empty text.  A table without rows gives sequence files without pairs.
    """
    ship_package(df.sparkSession)
    pairs = df.select(F.col(key).cast("long"), F.coalesce(F.col(value), F.lit("")))
    # PySpark's own writer would turn numbers below 2^31 into IntWritable keys.
    pickled = pairs.rdd.map(lambda r: _pickled_pair(r[0], r[1]))._reserialize(NoOpSerializer())
    hadoop = "org.apache.hadoop"
    df.sparkSession.sparkContext._jvm.PythonRDD.saveAsHadoopFile(
        pickled._jrdd, False, path, f"{hadoop}.mapred.SequenceFileOutputFormat",
        f"{hadoop}.io.LongWritable", f"{hadoop}.io.Text", None, None, {}, None,
    )
