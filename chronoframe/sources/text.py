"""Text sources: lines, delimited records and whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One ``line`` row per line of the text files under ``path`` (a stream when ``streaming``)."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).select(F.col("value").alias("line"))


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", streaming: bool = False
) -> DataFrame:
    """Headerless delimited records with a fixed schema; a value that does not fit its type fails the job."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).option("sep", sep).option("header", False).option("mode", "FAILFAST").csv(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``(path, content)`` row per file, the file's lines joined by line feeds."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
