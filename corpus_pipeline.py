"""From raw documents to token ids: filter, remove near duplicates, redact, mix and encode.

Each stage takes the session, the documents that the stage before kept, and
the folder of all tables.  Its result is written and read again before the
next stage, so a failed run can go on from the last one written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.llm.mixing import mix_sources
from chronoframe.llm.piece_codec import encode_documents
from chronoframe.llm.quality import judge_quality, trusted_labels
from chronoframe.llm.secret_scan import find_secrets, redacted
from chronoframe.llm.simhash import drop_near_duplicates
from chronoframe.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop short, repetitive and junk texts."""
    return judge_quality(docs, trusted_labels(spark, base)).where("quality.kept").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials in the texts, and bring their lengths up to date."""
    clean = find_secrets(docs).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    changed = F.when(F.size("secrets") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Lay the documents out so that any stretch holds the sources at their target weights."""
    return mix_sources(docs, in_order=True).select(docs.columns)


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Add ``position``, the row's number (from 0) in the files that ``docs`` was read from.

    Spark reads files in any order, and tasks number theirs in the order of the rows.
    """
    name = F.col("_metadata.file_name")
    task = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("long")
    before = Window.orderBy(task, "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.groupBy(name.alias("_file")).agg(F.count("*").alias("_rows"))
    files = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    placed = docs.select("*", name.alias("_file"), F.col("_metadata.row_index").alias("_row")).join(F.broadcast(files), "_file")
    return placed.select(*docs.columns, (F.col("_before") + F.col("_row")).alias("position"))


def piece_encoding(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, with the source bytes of each piece and its ``position`` in the mixture."""
    return encode_documents(with_stored_position(docs).select("doc_id", "source", "position", "text")).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_dedup),
    ("secret scans", secret_scans),
    ("source mixing", source_mixing),
    ("SentencePiece encoding", piece_encoding),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
