"""Align the tokens that two tokenizers make of the same texts.

Byte offsets at which tokens of both sides end cut a text into groups: the
smallest stretches that both tokenizers cover with whole tokens.  Every token
points to the token that overlaps it and ends farthest right.  Following
pointers of pointers, for all tokens of many texts at once, leads each token
to the last one of its group, which names the group.

How many documents hold a pair of overlapping tokens is a figure of the whole
corpus.  A task lists the pairs of some thousand documents once, and only these
lists are exchanged: each comes back with the corpus-wide counts of its pairs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronoframe.llm.arrow import list_array
from chronoframe.llm.piece_codec import SPACE, read_model
from chronoframe.llm.storage import stored
from chronoframe.session import ship_package

BYTE_MODEL = "byte_bpe_50k.json"

#: How byte-level tokenizers of this family split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts encoded at a time, and the pairs that a task holds before it gives them out as a list.
TEXTS, HELD_PAIRS = 256, 2_000_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, all other bytes in turn for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def farthest_tokens(left_ends: np.ndarray, right_ends: np.ndarray) -> np.ndarray:
    """For every token, left ones first, the right token that ends its group.

    Both arrays hold rising byte offsets, and their last ones agree.
    """
    n = len(left_ends)
    over_left = np.searchsorted(right_ends, left_ends)
    over_right = np.searchsorted(left_ends, right_ends)
    own = np.arange(n, n + len(right_ends))
    points = np.concatenate([n + over_left, np.where(left_ends[over_right] > right_ends, over_right, own)])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points - n
        points = further


class ByteTokenizer:
    """A byte-level tokenizer whose ids follow the order of its merges.

    Such a vocabulary needs no list of merges, which makes for a much faster
    encoder.  That one fails on very long white space, so texts with it go
    through the full tokenizer.
    """

    def __init__(self, spec: bytes):
        self.full = Tokenizer.from_buffer(spec)
        self.full.encode_special_tokens = True
        letters = byte_letters()
        special = {t["id"] for t in json.loads(spec)["added_tokens"]}
        names = [self.full.id_to_token(i) for i in range(self.full.get_vocab_size())]
        self.tokens = [t.encode() if i in special else bytes(letters[c] for c in t) for i, t in enumerate(names)]
        ranks = {t: i for i, t in enumerate(self.tokens) if i not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.long_space = re.compile(r"\s{1000}")

    def encode(self, text: str) -> list[int]:
        if self.long_space.search(text):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class TokenAligner:
    """A byte-level tokenizer on the left and a SentencePiece model on the right."""

    def __init__(self, left: bytes, right: bytes):
        self.left = ByteTokenizer(left)
        self.right = sentencepiece.SentencePieceProcessor(model_proto=right)
        self.left_bytes = self.left.tokens
        ids = range(self.right.get_piece_size())
        pieces = [self.right.id_to_piece(i) for i in ids]
        self.right_bytes = [bytes([int(p[3:-1], 16)]) if self.right.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in zip(ids, pieces, strict=True)]
        self.widths = [np.array([len(b) for b in side]) for side in (self.left_bytes, self.right_bytes)]
        size = max(len(self.left_bytes), len(pieces))
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object).reshape(3, size)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for every text; none if a side's bytes aren't those of a space and the text."""
        left = [self.left.encode(f" {t}") for t in texts]
        right = self.right.encode(texts, num_threads=1)
        none = np.array([], np.int64)
        found = []
        for text, a, b in zip(texts, left, right, strict=True):
            whole = f" {text}".encode()
            same = text and b"".join(map(self.left_bytes.__getitem__, a)) == whole == b"".join(map(self.right_bytes.__getitem__, b))
            found.append((np.array(a, np.int64), np.array(b, np.int64)) if same else (none, none))
        return found

    def align(self, texts: list[str]) -> dict[str, list]:
        """Counts, written groups and distinct overlapping pairs (with the times each occurs) of every text."""
        sides = [list(side) for side in zip(*self.encode(texts), strict=True)]
        sizes = [np.array([len(ids) for ids in side]) for side in sides]
        left, right = map(np.concatenate, sides)
        # Texts follow each other on one scale of bytes, and no group reaches over their bounds.
        ends = [np.cumsum(width[ids]) for width, ids in zip(self.widths, (left, right), strict=True)]
        text_of = [np.repeat(np.arange(len(texts)), n) for n in sizes]
        last = farthest_tokens(*ends)
        closing = np.unique(last)
        group = np.searchsorted(closing, last)
        groups = [group[: len(left)], group[len(left) :]]

        first = np.searchsorted(ends[1], ends[0] - self.widths[0][left], "right")
        overlaps = np.searchsorted(ends[1], ends[0]) - first + 1
        from_left = np.repeat(np.arange(len(left)), overlaps)
        to_right = np.arange(len(from_left)) - np.repeat(np.cumsum(overlaps) - overlaps - first, overlaps)
        span = len(self.widths[0]) * len(self.widths[1])
        codes = text_of[0][from_left] * span + left[from_left] * len(self.widths[1]) + right[to_right]
        codes, times = np.unique(codes, return_counts=True)
        cuts = np.searchsorted(codes, np.arange(1, len(texts)) * span)

        # A token stands behind all earlier groups of the other side; its mark tells what follows it.
        per_group = [np.bincount(g, minlength=len(closing)) for g in groups]
        before = [np.cumsum(n) for n in per_group]
        spots = [np.arange(len(left)) + (before[1] - per_group[1])[groups[0]], np.arange(len(right)) + before[0][groups[1]]]
        final = [np.diff(g, append=len(closing)) > 0 for g in groups]
        written = np.empty(len(left) + len(right), object)
        written[spots[0]] = self.written[np.where(final[0], 1, 0), left]
        written[spots[1]] = self.written[np.where(final[1], 2, 0), right]
        bounds = np.cumsum([0, *(sizes[0] + sizes[1])])
        n_groups = np.bincount(text_of[1][closing], minlength=len(texts))
        return {
            "n_left": sizes[0],
            "n_right": sizes[1],
            "n_groups": n_groups,
            "n_links": np.bincount(text_of[0], weights=overlaps, minlength=len(texts)).astype(np.int64),
            "groups": ["".join(written[a:b])[:-1] for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
            "pairs": np.split(codes % span, cuts),
            "times": np.split(times, cuts),
        }


@cache
def _aligner(left: bytes, right: bytes) -> TokenAligner:
    return TokenAligner(left, right)


COUNTS = ["n_left", "n_right", "n_groups", "n_links"]


def _encoded(docs: DataFrame, left: bytes, right: bytes) -> DataFrame:
    """A row for every document, and one for every list of pairs that the documents' ``places`` refer to.

    Rows with one ``part`` belong together.  Lists have ``pairs``, and ``holders``: documents of the part with each pair.
    """
    key = docs.schema[0].dataType.simpleString()
    numbers = ", ".join(f"{c} bigint" for c in COUNTS)
    schema = f"part bigint, key {key}, {numbers}, groups string, places array<int>, times array<int>, pairs array<bigint>, holders array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(left, right)
        part = TaskContext.get().partitionId() << 32
        held: list[tuple[pa.Array, dict]] = []

        def given_out() -> pa.RecordBatch:
            pairs = [p for _, found in held for p in found["pairs"]]
            listed, places, holders = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            spots = np.split(places, np.cumsum([len(p) for p in pairs])[:-1])
            n = len(pairs)

            def column(values: pa.Array, last: object = None) -> pa.Array:
                return pa.concat_arrays([values, pa.array([last], values.type)])

            keys = pa.concat_arrays([k for k, _ in held])
            columns = [pa.array(np.full(n + 1, part)), column(keys)]
            columns += [column(pa.array(np.concatenate([found[c] for _, found in held]))) for c in COUNTS]
            columns += [column(pa.array([g for _, found in held for g in found["groups"]], pa.string()))]
            columns += [column(list_array(spots, pa.int32())), column(list_array([t for _, found in held for t in found["times"]], pa.int32()))]
            columns += [pa.array([None] * n + [listed], pa.list_(pa.int64())), pa.array([None] * n + [holders], pa.list_(pa.int32()))]
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

        size = 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                keys, texts = batch.slice(at, TEXTS).columns
                found = aligner.align(texts.to_pylist())
                held.append((keys, found))
                size += sum(map(len, found["pairs"])) + len(texts)
                if size > HELD_PAIRS:
                    yield given_out()
                    held, size, part = [], 0, part + 1
        if held:
            yield given_out()

    return docs.mapInArrow(run, schema)


def align_tokens(
    docs: DataFrame, text: str = "text", key: str = "doc_id", keep: Column | None = None, left: bytes | None = None, right: bytes | None = None
) -> DataFrame:
    """Token groups of every row of ``docs``, and how common its pairs of overlapping tokens are.

    ``left`` is the JSON of a byte-level tokenizer, which gets a space before
    the text, and ``right`` a SentencePiece model, which adds one.  Returned
    are ``key``, ``n_left`` and ``n_right`` (tokens), ``n_groups``, ``n_links``
    (overlapping pairs), ``n_best`` (links whose pair no other pair of the
    same left token exceeds in documents), ``count_sum`` (documents that hold
    the pair, summed over links) and ``groups``: ids as ``1,2|3;4|5,6``.
    ``keep`` computes something smaller from ``groups`` to return in its place.

    Null and empty texts, and those that a tokenizer alters, have no tokens:
    all numbers are 0 and ``groups`` is empty.  Repeated rows are documents of
    their own, with or without a key.  Other columns are left out.
    """
    if left is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL), "rb") as f:
            left = f.read()
    right = right or read_model()
    ship_package(docs.sparkSession)
    given = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    encoded = _encoded(given, left, right)
    if keep is not None:
        encoded = encoded.withColumn("groups", keep)
    encoded = stored(encoded, "aligned-tokens")
    listed = encoded.where("pairs is not null").select("part", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p"))
    listed = listed.select("part", "place", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    width = sentencepiece.SentencePieceProcessor(model_proto=right).get_piece_size()
    counts = listed.groupBy("pair").agg(F.sum("holders").alias("documents")).withColumn("token", F.floor(F.col("pair") / width))
    highest = counts.groupBy("token").agg(F.max("documents").alias("highest"))
    counts = counts.join(highest, "token").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    answers = listed.select(F.col("part").alias("list"), "place", "pair").join(counts, "pair").select("list", "place", "documents", "best")
    rows = encoded.where("pairs is null").drop("pairs", "holders")
    result = rows.select("key", *COUNTS, F.lit(0).cast("bigint").alias("n_best"), F.lit(0).cast("bigint").alias("count_sum"), "groups").schema

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        documents, best = np.zeros(len(answers), np.int64), np.zeros(len(answers), np.int64)
        place = answers["place"].to_numpy()
        documents[place], best[place] = answers["documents"].to_numpy(), answers["best"].to_numpy()
        places, times = rows["places"].combine_chunks(), rows["times"].combine_chunks()
        row = np.repeat(np.arange(len(rows)), places.value_lengths().to_numpy(zero_copy_only=False))
        places, times = places.flatten().to_numpy(), times.flatten().to_numpy()
        sums = [np.zeros(len(rows), np.int64) for _ in range(2)]
        for total, worth in zip(sums, (best, documents), strict=True):
            np.add.at(total, row, worth[places] * times)
        columns = {"key": rows["key"]} | {c: rows[c] for c in COUNTS} | {"n_best": sums[0], "count_sum": sums[1], "groups": rows["groups"]}
        return pa.table(columns)

    return rows.groupBy("part").cogroup(answers.groupBy("list")).applyInArrow(scored, result).withColumnRenamed("key", key)


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """Alignment figures of every document, with a digest of its token groups."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = align_tokens(docs, keep=digest)
    names = {"n_left": "n_a", "n_right": "n_b", "groups": "groups_sha256"}
    return found.withColumnsRenamed(names)
