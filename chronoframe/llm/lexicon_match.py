"""Fingerprints from the telling words of a text, robust to edits.

Only terms within a band of inverse document frequency count: neither the
words that every text has nor the odd ones that hardly any other has.  A text's
distinct terms are sorted and hashed once for each of several random subsets of
the lexicon.  An edit changes only the hashes whose subset holds a changed term.
Subsets of many sizes suit short and long texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoframe.llm.arrow import lists, with_arrow_columns
from chronoframe.llm.expressions import words_between
from chronoframe.session import ship_package

NOT_TERM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SUBSETS = 64
BINS = 1 << 20


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    return F.array_distinct(F.transform(words_between(F.lower(text), NOT_TERM), lambda w: F.xxhash64(w)))


def banded_lexicon(docs: DataFrame, text: str = "text", common: float = 0.2, rare: float = 0.0002, bins: int = BINS) -> bytes:
    """The terms that stand in a share of ``rare`` to ``common`` of all documents, as a bit for each of ``bins`` hash bins.

    The bit set has the same size for any corpus, so every task can hold it.
    Terms that share a bin count together.
    """
    n = docs.count()
    counts = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy(F.pmod("term", F.lit(bins)).alias("bin")).count()
    place = F.col("bin") + 1
    rows = (
        counts.where(F.col("count").between(rare * n, common * n))
        .groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    found = {r["part"]: bytes(r["bits"]) for r in rows}
    size = 4096
    return b"".join(found.get(part, bytes(size)) for part in range(1, 1 + -(-bins // (8 * size))))


def with_lexicon_fingerprint(docs: DataFrame, lexicon: bytes, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add hex digits of one 32-bit hash for each lexicon subset; zeros where a text has no term of a subset.

    A text without any term in the band is hashed by all its terms, and a null
    or empty text gets zeros only.  Equal texts get equal fingerprints.
    """
    # The first subset is the whole lexicon, the others a quarter of it down to a 1024th.
    limit = np.array([2**64 - 1] + [2 ** (62 - k % 9) for k in range(SUBSETS - 1)], np.uint64)
    salt = np.array([xxhash.xxh64_intdigest(b"subset", seed=k) | 1 for k in range(SUBSETS)], np.uint64)

    def fingerprint(found: pa.Array) -> list[pa.Array]:
        inside = np.unpackbits(np.frombuffer(lexicon, np.uint8), bitorder="little").astype(bool)
        out = []
        for values in lists(found):
            banded = values[inside[values % len(inside)]]
            mine = np.sort(banded if len(banded) else values).view(np.uint64)
            chosen = mine[None, :] * salt[:, None] <= limit[:, None]
            digits = [xxhash.xxh32_intdigest(mine[c].tobytes(), seed=k) or 1 if c.any() else 0 for k, c in enumerate(chosen)]
            out.append("".join(f"{d:08x}" for d in digits))
        return [pa.array(out, pa.string())]

    ship_package(docs.sparkSession)
    return with_arrow_columns(docs, [terms(F.col(text))], {name: "string"}, fingerprint)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets in which either text has a term; 1 for equal fingerprints."""
    pieces = [(F.substring(a, 8 * k + 1, 8), F.substring(b, 8 * k + 1, 8)) for k in range(SUBSETS)]
    empty = F.lit("0" * 8)
    equal = sum((F.when((x == y) & (x != empty), 1).otherwise(0) for x, y in pieces), F.lit(0))
    used = sum((F.when((x != empty) | (y != empty), 1).otherwise(0) for x, y in pieces), F.lit(0))
    return F.when(a == b, F.lit(1.0)).otherwise(equal / F.greatest(used, F.lit(1)))
