"""Near-duplicate documents by min-max hashing of their word shingles.

Every permutation of the shingles gives two values, the smallest and the
largest, which each agree between two documents as often as the documents'
shingle sets overlap.  So half as many permutations fill a signature.  Bands
of the signature file documents into buckets, and documents that meet there
are compared by their full sets.

A bucket of near copies may be large, so it never gives out all its pairs.
Its members are compared with a hub, the one that meets most others.  Members
that this leaves in different components are described by the shingles in
which they differ from the hub.  Two such members can only be similar if they
share many of these differences, so they are looked up by their rarest ones.
Pairs whose signatures already differ too much are left out before their sets
are fetched.
"""

from __future__ import annotations

from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.llm.arrow import list_array, with_arrow_columns
from chronoframe.llm.components import connected_components
from chronoframe.llm.simhash import shingle_hashes
from chronoframe.llm.storage import stored
from chronoframe.session import ship_package

#: Bands and values in each.  A pair that shares 80 % of its shingles misses all bands once in 10^9 times.
BANDS, ROWS = 40, 4
PERMUTATIONS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**63, BANDS * ROWS // 2, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def minmax_values(sets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest value of every set under each permutation, a row for each permutation.

    ``sets`` holds the elements of all sets one after the other; none is empty.
    """
    least = np.empty((len(PERMUTATIONS), len(starts)), np.uint64)
    most = np.empty_like(least)
    for i, odd in enumerate(PERMUTATIONS):
        mixed = sets * odd
        np.minimum.reduceat(mixed, starts, out=least[i])
        np.maximum.reduceat(mixed, starts, out=most[i])
    return least, most


def band_names(least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Bucket names of every set, a row for each set; a band takes each of its values from another permutation."""
    half, count = ROWS // 2, len(least)
    names = np.empty((least.shape[1], BANDS), np.uint64)
    for band in range(BANDS):
        at = band * half
        values = [least[at + i] for i in range(half)] + [most[(at + half + i) % count] for i in range(half)]
        name = np.full(least.shape[1], band + 1, np.uint64)
        for value in values:
            name = (name ^ value) * _MIX
            name ^= name >> np.uint64(29)
        names[:, band] = name
    return names


def sketches(least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """One bit of every value, packed into a row of 64-bit numbers for each set."""
    mixed = np.concatenate([least, most]) * _MIX
    bits = (mixed >> np.uint64(63)).astype(np.uint8)
    rows = np.packbits(bits, axis=0).T
    return np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))).view(np.int64)


def most_unlike_bits(percent: int, risk: float = 1e-9) -> int:
    """Bits in which the sketches of two sets that share ``percent`` of their elements differ at most, but for ``risk``."""
    count, unlike = BANDS * ROWS, (100 - percent) / 200
    bits, tail = count, unlike**count
    while tail < risk:
        bits -= 1
        tail += comb(count, bits) * unlike**bits * (1 - unlike) ** (count - bits)
    return bits


def distinct_sets(hashes: pa.Array) -> list[np.ndarray]:
    """The distinct values of every list of 64-bit hashes, in order."""
    bounds = hashes.offsets.to_numpy()
    values = hashes.values.to_numpy(zero_copy_only=False).view(np.uint64)
    return [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())


def signatures(hashes: pa.Array) -> list[pa.Array]:
    """A digest of every list's distinct hashes, their number, a sketch, and bucket names."""
    sets = distinct_sets(hashes)
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    bands, sketch = [[np.array([], np.int64)] * len(sets) for _ in range(2)]
    if len(full):
        values = minmax_values(np.concatenate(sets), np.cumsum(sizes[full]) - sizes[full])
        for i, names, bits in zip(full, band_names(*values).view(np.int64), sketches(*values), strict=True):
            bands[i], sketch[i] = names, bits
    return [digests(sets), pa.array(sizes), list_array(sketch, pa.int64()), list_array(bands, pa.int64())]


def _members(groups: DataFrame) -> DataFrame:
    """Every bucket's members, if it has several, with ``score``: how much company they have in all their buckets."""
    filed = groups.select("node", "size", "sketch", F.explode("bands").alias("bucket"))
    company = filed.groupBy("bucket").agg(F.count("*").alias("company")).where("company > 1")
    met = filed.join(company, "bucket")
    return met.withColumn("score", F.sum("company").over(Window.partitionBy("node"))).withColumn("root", F.col("node"))


def _hub() -> Column:
    """The member of a group that meets most others."""
    return F.min(F.struct((-F.col("score")).alias("order"), "node", "size", "sketch")).alias("hub")


def _hub_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Members beside their hub, if they aren't connected yet and may be similar."""
    sizes = F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent
    words = range(-(-BANDS * ROWS // 64))
    unlike = reduce(lambda a, b: a + b, [F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("hub.sketch", F.lit(i)))) for i in words])
    alike = (F.col("node") != F.col("hub.node")) & sizes & (unlike <= most_unlike_bits(percent))
    return members.where(alike).select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()


def _stray_pairs(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members of different components that share enough of their differences from a common hub to be similar.

    Sets of sizes s and t are similar if they differ in at most
    (s + t) * (100 - percent) / (100 + percent) elements.  They differ from
    each other where only one of them differs from the hub.  This gives the
    number of differences they must share, and so how far down its list, the
    rarest first, each has the first one that they share.  Of two components
    one is not the hub's, and its members are known to be unlike the hub.
    """
    own, other = 100 + percent, 100 - percent
    met = members.select("node", "size", "root", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size")).distinct()
    met = met.join(roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hub")
    met = met.withColumn("stray", F.col("root") != F.col("hub_root")).drop("hub_root")
    met = met.join(sets, "node").join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_set")), "hub")
    unlike = F.concat(F.array_except("shingles", "hub_set"), F.array_except("hub_set", "shingles"))
    met = met.withColumn("unlike", unlike).drop("shingles", "hub_set").withColumn("n", F.size("unlike").cast("long"))
    listed = stored(met.withColumn("shingle", F.explode("unlike")).drop("unlike"), "differences")
    shared = listed.groupBy("hub", "shingle").agg(F.count("*").alias("holders"))
    place = F.row_number().over(Window.partitionBy("hub", "node").orderBy("holders", "shingle"))
    listed = stored(listed.join(shared, ["hub", "shingle"]).withColumn("rest", F.col("n") - place).where("holders > 1"), "differences")
    rare = listed.where(2 * (F.col("rest") + 1) * own > F.col("n") * own + (F.col("hub_size") - F.col("size")) * other).alias("m")
    strays = listed.where("stray").where((F.col("n") - F.col("rest") - 1) * percent <= F.col("size") * other).alias("s")
    enough = 2 * (F.least("m.rest", "s.rest") + 1) * own >= (F.col("m.n") + F.col("s.n")) * own - (F.col("m.size") + F.col("s.size")) * other
    once = ~F.col("m.stray") | (F.col("m.node") < F.col("s.node"))
    same = (F.col("m.hub") == F.col("s.hub")) & (F.col("m.shingle") == F.col("s.shingle"))
    found = rare.join(strays, same & (F.col("m.root") != F.col("s.root")) & once & enough)
    return found.select(F.col("m.node").alias("a"), F.col("s.node").alias("b")).distinct()


def similar_roots(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` for all nodes with links: the smallest node that links reach.

    ``sets`` holds the full set of every member (``node``, ``shingles``).
    """
    roots = stored(members.select("node", "root").distinct(), "roots")

    def connect(pairs: DataFrame, members: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge the components of similar pairs; keep the buckets that still have several."""
        for end in "a", "b":
            pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"{end}_set")), end)
        common = F.size(F.array_intersect("a_set", "b_set"))
        linked = common * 100 >= (F.size("a_set") + F.size("b_set") - common) * percent
        links = pairs.where(linked).select("a", "b")
        for end in "a", "b":
            links = links.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end)
        merged = connected_components(links.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
        merged = merged.select(F.col("node").alias("root"), F.col("root").alias("new_root"))

        def renamed(df: DataFrame) -> DataFrame:
            return df.join(merged, "root", "left").withColumn("root", F.coalesce("new_root", "root")).drop("new_root")

        members = renamed(members.where("company > 2"))
        split = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        return stored(members.join(split.select("bucket"), "bucket", "left_semi"), "bucket-members"), stored(renamed(roots), "roots")

    members = members.join(members.groupBy("bucket").agg(_hub()), "bucket")
    members, roots = connect(_hub_pairs(members, percent), members, roots)
    if members.isEmpty():
        return roots
    # Buckets whose hubs are connected take one hub together, so that a member has few of them.
    chosen = members.where(F.col("node") == F.col("hub.node")).select("bucket", "root")
    chosen = chosen.join(members.groupBy("root").agg(_hub()), "root").select("bucket", "hub")
    members = members.drop("hub").join(chosen, "bucket")
    members, roots = connect(_hub_pairs(members, percent), members, roots)
    if members.isEmpty():
        return roots
    return connect(_stray_pairs(members, roots, sets, percent), members, roots)[1]


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 2, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked if the shingles they share are at least ``percent``
    of all that either has.  ``component_id`` is the smallest key that a chain
    of links reaches, the document itself included.

    Null texts and texts without words have no shingles and no links; their
    component is their own key.  Repeated rows all stay, in one component, and
    rows that share a key but not a text are documents of their own.  Null
    keys are never a component's id while another key is there.  Other columns
    are left out.
    """
    ship_package(docs.sparkSession)
    given = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shingles = shingle_hashes(F.col("text"), shingle)
    signed = with_arrow_columns(given, [shingles], {"node": "binary", "size": "bigint", "sketch": "array<bigint>", "bands": "array<bigint>"}, signatures)
    signed = stored(signed.drop("text"), "signatures")
    # Equal sets take part as one.
    groups = signed.where("size > 0").groupBy("node").agg(F.min("key").alias("key"), *[F.first(c).alias(c) for c in ("size", "sketch", "bands")])
    members = stored(_members(groups), "bucket-members")

    def full_sets(hashes: pa.Array) -> list[pa.Array]:
        sets = distinct_sets(hashes)
        return [digests(sets), list_array([s.view(np.int64) for s in sets], pa.int64())]

    speakers = groups.join(members.select("node").distinct(), "node", "left_semi").select(F.col("key").alias("speaker"))
    texts = given.join(speakers, F.col("key").eqNullSafe(F.col("speaker")), "left_semi").distinct()
    sets = with_arrow_columns(texts, [shingles], {"node": "binary", "shingles": "array<bigint>"}, full_sets)
    sets = stored(sets.select("node", "shingles"), "shingles")
    roots = similar_roots(members, sets, percent)
    grouped = groups.select("node", "key").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("key").alias("component_id"))
    found = signed.join(grouped.join(smallest, "root").select("node", "component_id"), "node", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key"))
    return found.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
