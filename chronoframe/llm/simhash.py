"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within ``2 * r`` bits have a value in common that lies within
``r`` bits of both.  So each distinct fingerprint sends out every value within
``r`` bits of itself, and fingerprints that meet at a value are candidates.
All fingerprints at one value lie within ``2 * r`` bits of each other, so a
chain through them links as much as all their pairs would.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.llm.arrow import lists, with_arrow_columns
from chronoframe.llm.components import connected_components
from chronoframe.llm.expressions import WHITE_SPACE, ascii_lower, bind, words_between
from chronoframe.llm.storage import stored
from chronoframe.session import ship_package

BITS = 64


def majority_bits(hashes: pa.Array) -> list[pa.Array]:
    """The bits that are set in over half of each list's 64-bit hashes."""
    out = np.zeros(len(hashes), ">u8")
    for i, values in enumerate(lists(hashes)):
        ones = np.zeros(BITS, np.int64)
        for at in range(0, len(values), 1 << 14):  # a very long text in parts
            part = values[at : at + (1 << 14)].astype(">i8")
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > len(values)).view(">u8")[0]
    return [pa.array(out.astype("<u8").view(np.int64))]


def shingle_hashes(text: Column, shingle: int) -> Column:
    """Hashes of all runs of ``shingle`` words, or of the whole text if it has fewer; none without words."""

    def hashed(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (shingle - 1), F.lit(1)))
        return F.transform(starts, lambda w, i: F.xxhash64(F.concat_ws(" ", w, *[F.get(words, i + k) for k in range(1, shingle)])))

    return bind(words_between(ascii_lower(F.coalesce(text, F.lit(""))), WHITE_SPACE), hashed)


def with_simhash(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint``, the SimHash of each text's word shingles, repeats included; 0 for texts without words."""
    ship_package(docs.sparkSession)
    return with_arrow_columns(docs, [shingle_hashes(F.col(text), shingle)], {"fingerprint": "bigint"}, majority_bits)


def close_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all pairs within ``distance`` bits, an even number."""
    if distance % 2:
        raise ValueError("the distance must be even: each side covers half of it")
    column = prints.columns[0]
    masks = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    signed = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in masks])
    variants = prints.select(F.col(column).alias("a"), F.explode(signed).alias("mask")).select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("variant"))
    met = variants.withColumn("b", F.lag("a").over(Window.partitionBy("variant").orderBy("a")))
    return met.where("b is not null").select("a", "b").distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key among all documents that a chain of
    links reaches, the document itself included.  Null and empty texts have
    fingerprint 0 and are linked like others.  Repeated rows stay, in one
    component.  Null keys are never a component's id while another key is there.
    """
    marks = stored(with_simhash(docs.select(key, text), text, shingle).select(key, "fingerprint"), "fingerprints")
    prints = marks.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(close_fingerprints(prints.select("fingerprint"), distance))
    grouped = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marks.join(members, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest key, null keys last.

    Rows with equal keys are told apart by their content, and equal rows become one.
    """
    row = F.struct(F.col(key).isNull(), F.col(key), F.xxhash64(*docs.columns))
    keyed = docs.withColumn("_row", row)
    first = near_duplicates(keyed, text, "_row", shingle, distance).select(F.col("component_id").alias("_row")).distinct()
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
