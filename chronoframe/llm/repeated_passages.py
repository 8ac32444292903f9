"""Remove passages that stand elsewhere too, byte for byte.

A byte goes if a string of ``length`` bytes covers it that also starts at
another place in any document.  The method refines buckets of equal strings as
suffix sorting by bucket pointers does: places first share a bucket when short
strings there agree, and the bucket of a string twice as long follows from the
buckets at its start and at its middle.  A bucket's name is a hash of its
string, so all tasks name buckets alike without a global sort.

Comparing a bucket name for every byte would take many times the corpus.  So
neighbouring strings travel together, as a piece that is filed under a bucket
name of something that all its strings hold.  A piece without company there is
unique.  Pieces that agree as a whole are settled at once.  What is left, at
the edges of repeated passages, is cut into smaller pieces, down to single
strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.llm.arrow import list_array, with_arrow_columns
from chronoframe.llm.storage import stored
from chronoframe.session import ship_package

LETTERS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)

#: Most strings in a piece after the first round.
WIDTHS = (16, 1)


def bucket_names(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Names of the buckets of all strings of ``length`` bytes, half and a quarter of it, by start."""
    steps = [length]
    while steps[-1] > 1:
        steps.append(steps[-1] // 2 if steps[-1] % 2 == 0 else steps[-1] - 1)
    letters = LETTERS[data]
    names, size, found = letters, 1, {}
    for longer in reversed(steps[:-1]):
        later = names if longer == 2 * size else letters
        count = len(data) - longer + 1
        names = names[:count] * ODD + later[size : size + count]
        names ^= names >> np.uint64(32)
        names *= ODD
        names ^= names >> np.uint64(29)
        size = longer
        found[size] = names
    return {n: found[n] for n in (length // 4, length // 2, length)}


def anchors(names: dict[int, np.ndarray], length: int) -> np.ndarray:
    """For every string of ``length`` bytes, the place of the smallest short bucket name inside it, the first if equal."""
    short, count = names[length // 4], len(names[length])
    # Texts are shorter than 4 GB, so a place fits beside half a name.
    least = (short >> np.uint64(32) << np.uint64(32)) | np.arange(len(short), dtype=np.uint64)
    width, size = length - length // 4 + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:count], least[width - size : width - size + count])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cut_pieces(data: np.ndarray, length: int, width: int | None, wanted: np.ndarray | None) -> list[np.ndarray]:
    """Pieces of a text's strings: bucket, surroundings, first start and number of strings.

    Without ``width``, a piece is a run of strings with one anchor, filed under
    the anchor's bucket.  With it, only strings that start at ``wanted`` count.
    They are cut where their distance to the anchor passes a multiple of
    ``width``, and filed under the bytes that all strings between two such
    cuts have in common.
    """
    if len(data) < length:
        return [np.array([], np.uint64), np.array([], np.uint64), np.array([], np.int64), np.array([], np.int64)]
    names = bucket_names(data, length)
    place = anchors(names, length)
    starts = np.arange(len(place)) if wanted is None else wanted
    place = place[starts]
    part = (place - starts) // width if width else np.zeros(len(starts), np.int64)
    new = (np.diff(place) != 0) | (np.diff(part) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(np.concatenate([[True], new]))
    number = np.diff(np.append(first, len(starts)))
    place, part, first = place[first], part[first], starts[first]
    whole = names[length]
    around = (whole[first] * ODD ^ whole[first + number - 1]) * ODD + number.astype(np.uint64)
    if not width:
        return [names[length // 4][place], around, first, number]
    half, near = names[length // 2], part * width
    far = np.minimum(near + width - 1, length - length // 4)
    common = (half[place - near] * ODD ^ half[place - far + length // 2]) * ODD + part.astype(np.uint64)
    return [common, around, first, number]


def _pieces(texts: DataFrame, length: int, width: int | None = None) -> DataFrame:
    """``bucket``, ``around``, ``key``, ``first`` and ``number`` of all pieces, or of those in ``_runs`` cut to ``width``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = []
                for i, text in enumerate(part.column("_bytes")):
                    wanted = None
                    if width:
                        runs = part.column("_runs")[i].values
                        first, number = runs.field("first").to_numpy(), runs.field("number").to_numpy()
                        wanted = np.unique(np.repeat(first - np.cumsum(number) + number, number) + np.arange(number.sum()))
                    found.append(cut_pieces(np.frombuffer(text.as_buffer(), np.uint8), length, width, wanted))
                keys = np.repeat(part.column("_key").to_numpy(), [len(f[0]) for f in found])
                columns = [np.concatenate([f[k] for f in found]) for k in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(c.view(np.int64)) for c in columns[:2]], pa.array(keys), *[pa.array(c, pa.int32()) for c in columns[2:]]],
                    ["bucket", "around", "key", "first", "number"],
                )

    return texts.mapInArrow(run, "bucket long, around long, key long, first int, number int")


def _judged(pieces: DataFrame) -> DataFrame:
    """Pieces with company in their bucket: ``settled`` if an equal one exists, ``open`` if others must see its parts.

    Of equal pieces, one speaks for all.
    """
    company = pieces.groupBy("bucket").count().where("count > 1")
    shared = stored(pieces.join(company, "bucket"), "shared-pieces")
    equal = shared.groupBy("bucket", "around").agg(F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("speaker"))
    unlike = (F.col("n") < F.col("count")) & (F.struct("key", "first") == F.col("speaker"))
    judged = shared.join(equal, ["bucket", "around"]).select("key", "first", "number", (F.col("n") > 1).alias("settled"), unlike.alias("open"))
    return stored(judged.where("settled or open"), "judged-pieces")


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """``_key`` and ``_runs`` (first start, number) of all strings that also start elsewhere."""

    def by_text(pieces: DataFrame) -> DataFrame:
        return pieces.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("first", "number")).alias("_runs"))

    judged = _judged(_pieces(texts, length))
    settled = judged.where("settled")
    for width in WIDTHS:
        pieces = _pieces(texts.join(by_text(judged.where("open")), "_key"), length, width)
        if width > 1:
            judged = _judged(pieces)
            settled = settled.unionByName(judged.where("settled"))
    again = pieces.groupBy("bucket", "around").count().where("count > 1")
    single = pieces.join(again, ["bucket", "around"])
    return by_text(settled.select("key", "first", "number").unionByName(single.select("key", "first", "number")))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Put ``kept`` (the remaining bytes) in place of the text, with the bounds of what went.

    ``removed_from`` and ``removed_to`` list each removed stretch, in bytes.
    Every copy of a repeated passage goes, and so do passages that a document
    repeats itself.  Null counts as empty; texts under ``length`` bytes stay
    whole, and equal rows count as repeats of each other.  Columns with
    the names of new ones are replaced.  What is left may end
    inside a character, so it is binary.  ``length`` is a multiple of 4.
    """
    if length % 4:
        raise ValueError("the length must be a multiple of 4")
    ship_package(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # The same columns go to every join with the texts, so that Spark can shuffle them once for several.
    texts = docs.withColumns({"_key": F.xxhash64(*[F.col(c) for c in docs.columns]), "_bytes": whole}).drop(text)
    joined = texts.join(repeated_strings(texts, length), "_key", "left")

    def cut(whole: pa.Array, runs: pa.Array) -> list[pa.Array]:
        kept, starts, ends = [], [], []
        for t, r in zip(whole, runs, strict=True):
            data = np.frombuffer(t.as_buffer(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            if r.is_valid:
                first = r.values.field("first").to_numpy()
                np.add.at(edge, first, 1)
                np.add.at(edge, first + r.values.field("number").to_numpy() + (length - 1), -1)
            covered = np.cumsum(edge)[:-1] > 0
            change = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
            starts.append(np.flatnonzero(change == 1))
            ends.append(np.flatnonzero(change == -1))
            kept.append(data[~covered].tobytes())
        return [pa.array(kept, pa.binary()), list_array(starts, pa.int32()), list_array(ends, pa.int32())]

    new = {"kept": "binary", "removed_from": "array<int>", "removed_to": "array<int>"}
    return with_arrow_columns(joined, [F.col("_bytes"), F.col("_runs")], new, cut).drop("_key", "_bytes", "_runs")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Sizes of what repeats in every document, and a digest of what doesn't."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate(F.zip_with("removed_from", "removed_to", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return remove_repeats(docs).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed_from").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
