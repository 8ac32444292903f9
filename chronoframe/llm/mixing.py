"""Interleave sources so that every stretch of the output holds them at their target weights.

A source's documents form blocks.  With weight ``w``, its block ``i`` (from 0)
may not start before slot ``i / w`` and must be out by slot ``(i + 1) / w``.
Serving the released block with the earliest deadline first meets all
deadlines, so after any slot each source is less than one block away from its
share.  Weights are exact fractions, however long the output is.

The slots are served in stretches, side by side.  What a stretch needs to know
is which sources have a released block waiting when it starts.  That follows
from the stretch before and a few of its slots, without serving it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.session import ship_package


def exact_shares(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the proportion of ``weights``."""
    parts = [Fraction(w) for w in weights]
    if min(parts) <= 0:
        raise ValueError("weights must be above 0, as every document comes at least once")
    unit = math.lcm(*[p.denominator for p in parts])
    whole = [int(p * unit) for p in parts]
    return [w // math.gcd(*whole) for w in whole]


def released(share: int, total: int, slot: int) -> int:
    """Number of a source's blocks that may start before ``slot``."""
    return -(-slot * share // total)


def forced_waits(shares: list[int], start: int, end: int) -> list[int]:
    """Slots, last first, from each of which on one more block is released than can be served before ``end``."""
    total = sum(shares)
    new = [0] * (end - start)
    for share in shares:
        for i in range(released(share, total, start), released(share, total, end)):
            new[i * total // share - start] += 1
    found, spare = [], 0
    for slot in range(end - 1, start - 1, -1):
        spare += 1 - new[slot - start]
        while spare < -len(found):
            found.append(slot)
    return found


def still_waiting(shares: list[int], start: int, end: int, before: set[int], forced: list[int]) -> set[int]:
    """Sources with a block released but not served at ``end``, from those at ``start``.

    Blocks with the latest deadlines wait, as far as the release times allow.
    """
    total = sum(shares)
    last = [(released(share, total, end) - 1, share, n) for n, share in enumerate(shares)]
    newest = sorted((i * total // share, (i + 1) * total // -share, -n) for i, share, n in last)
    size = sum(i + 1 for i, _, _ in last) - end
    latest: list[tuple[int, int]] = []
    waiting: set[int] = set()
    for slot in forced:
        while newest and newest[-1][0] >= slot:
            heapq.heappush(latest, newest.pop()[1:])
        waiting.add(-heapq.heappop(latest)[1])
    for release, deadline, n in newest:
        if release >= start or -n in before:
            heapq.heappush(latest, (deadline, n))
    while len(waiting) < size:
        waiting.add(-heapq.heappop(latest)[1])
    return waiting


def serve(shares: list[int], start: int, end: int, waiting: set[int]) -> Iterator[tuple[int, int, int]]:
    """(source, block, slot) for all slots of a stretch, earliest deadline first among released blocks."""
    total = sum(shares)
    done = [released(share, total, start) - (n in waiting) for n, share in enumerate(shares)]
    later = [(i * total // shares[n], n) for n, i in enumerate(done)]
    heapq.heapify(later)
    ready: list[tuple[int, int]] = []
    for slot in range(start, end):
        while later and later[0][0] <= slot:
            n = heapq.heappop(later)[1]
            heapq.heappush(ready, (-((done[n] + 1) * total // -shares[n]), n))
        n = heapq.heappop(ready)[1]
        yield n, done[n], slot
        done[n] += 1
        heapq.heappush(later, (done[n] * total // shares[n], n))


def stretches(spark: SparkSession, shares: list[int], slots: int, stretch: int) -> list[tuple[int, list[int]]]:
    """Start of every stretch up to ``slots``, with the sources that have a block waiting there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                forced = forced_waits(shares, i * stretch, (i + 1) * stretch)
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([forced], pa.list_(pa.int64()))], ["i", "forced"])

    found: list[tuple[int, list[int]]] = [(0, [])]
    if slots > stretch:
        inner = spark.range((slots - 1) // stretch).mapInArrow(run, "i long, forced array<long>")
        for i, forced in sorted(inner.collect()):
            start, before = found[-1]
            found.append(((i + 1) * stretch, sorted(still_waiting(shares, start, start + stretch, set(before), forced))))
    return found


def schedule(spark: SparkSession, shares: list[int], starts: list[tuple[int, list[int]]], stretch: int) -> DataFrame:
    """The slots of the given stretches: ``k`` (number of the source), ``block`` and ``slot``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, waiting in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                served = zip(*serve(shares, start, start + stretch, set(waiting)), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in served], ["k", "block", "slot"])

    return spark.createDataFrame(starts, "start long, waiting array<long>").mapInArrow(run, "k long, block long, slot long")


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    source: str = "source",
    power: float = 0.9,
    block: int = 8,
    stretch: int = 50_000,
    piece: int = 2_000,
    in_order: bool = False,
) -> DataFrame:
    """Add ``mix_position`` (order in the mixture), ``mix_slot`` and ``mix_pass`` to every row.

    ``weights`` name every source and are above 0; without them a source's
    weight is its number of documents to the ``power``, which lifts small
    sources a little.  Each document comes at least once.  Sources that run
    short of their weight start over (``mix_pass`` counts from 0), until every
    source's last document is out.  Null is a source of its own; repeated rows
    are documents of their own; an empty table stays empty.  Within a source,
    documents come in a fixed random order.  With ``in_order`` the rows also
    lie in that order: partitions of equal size, each sorted, to be written as
    they are.  Every task that serves a stretch of slots knows all sources, so
    there should be thousands at most.
    Existing columns with the new names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_position", "mix_slot", "mix_pass")
    order = F.xxhash64(*[F.col(c) for c in docs.columns if c != source])
    total = dict(docs.groupBy(source).count().collect())
    if not total:
        return docs.withColumns({c: F.lit(0).cast("long") for c in ("mix_position", "mix_slot", "mix_pass")})
    missing = set(total) - set(weights or total)
    if missing:
        raise ValueError(f"no weight for {sorted(map(str, missing))}")
    names = sorted(total, key=str)
    shares = exact_shares([weights[s] if weights else total[s] ** power for s in names])
    whole = sum(shares)
    ship_package(spark)

    # The mixture ends with the last document that comes for the first time.
    last = [(total[s] - 1) // block for s in names]
    slots = max(-((i + 1) * whole // -share) for i, share in zip(last, shares, strict=True))
    earliest = max(i * whole // share for i, share in zip(last, shares, strict=True))
    starts = stretches(spark, shares, slots, stretch)
    facts = spark.createDataFrame(
        [(s, k, total[s], last[k], released(shares[k], whole, slots) * block) for k, s in enumerate(names)],
        "_source string, k long, _n long, _last long, _most long",
    )
    ending = schedule(spark, shares, [x for x in starts if x[0] + stretch > earliest], stretch).join(F.broadcast(facts), "k")
    length = 1 + ending.where("block = _last").agg(F.max(F.col("slot") * block + (F.col("_n") - 1) % block)).first()[0]

    # A source is numbered in pieces of bounded size, so a large one is spread over many tasks.
    pieces = 1 + max(total.values()) // piece
    dealt = docs.withColumn("_order", order).withColumn("_piece", F.pmod("_order", F.lit(pieces)))
    within = Window.partitionBy(source, "_piece").orderBy("_order")
    numbered = dealt.withColumn("_number", F.row_number().over(within) - 1)
    sizes = dealt.groupBy(F.col(source).alias("s"), F.col("_piece").alias("_p")).agg(F.count("*").alias("_size"))
    before = Window.partitionBy("s").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    offsets = offsets.join(F.broadcast(facts), offsets["s"].eqNullSafe(facts["_source"])).drop("s")

    # Each pass of a piece takes a run of its source's blocks; their slots come in lists of bounded length.
    listed = 256
    plan = schedule(spark, shares, starts, stretch).groupBy("k", F.floor(F.col("block") / listed).alias("_list"))
    plan = plan.agg(F.sort_array(F.collect_list("slot")).alias("_slots"))
    passes = F.sequence(F.lit(0).cast("long"), F.greatest(F.floor((F.col("_most") - 1 - F.col("_offset")) / F.col("_n")), F.lit(0)))
    runs = (
        offsets.withColumn("_pass", F.explode(passes))
        .withColumn("_from", F.col("_offset") + F.col("_pass") * F.col("_n"))
        .withColumn("_first", F.floor(F.col("_from") / block))
        .withColumn("_end", F.floor((F.col("_from") + F.col("_size") - 1) / block) + 1)
        .withColumn("_list", F.explode(F.sequence(F.floor(F.col("_first") / listed), F.floor((F.col("_end") - 1) / listed))))
        .join(plan, ["k", "_list"])
        .withColumn("_first", F.greatest("_first", F.col("_list") * listed))
        .withColumn("_slots", F.slice("_slots", (F.col("_first") % listed + 1).cast("int"), (F.col("_end") - F.col("_first")).cast("int")))
        .select("_source", "_p", "_pass", "_from", "_list", "_first", "_slots")
    )
    number = F.col("_from") + F.col("_number")
    at = F.floor(number / block)
    placed = numbered[source].eqNullSafe(runs["_source"]) & (numbered["_piece"] == runs["_p"]) & (F.floor(at / listed) == runs["_list"])
    mixed = (
        numbered.join(runs, placed)
        .withColumn("mix_slot", F.get("_slots", (at - F.col("_first")).cast("int")))
        .withColumn("mix_position", F.col("mix_slot") * block + number % block)
        .where(F.col("mix_position") < length)
        .select(*[numbered[c] for c in docs.columns], "mix_position", "mix_slot", F.col("_pass").alias("mix_pass"))
    )
    if not in_order:
        return mixed
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor(F.col("mix_position") * parts / length).cast("int")
    return mixed.repartitionById(parts, part).sortWithinPartitions("mix_position")


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Order of all documents in a mixture of their sources."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs)
