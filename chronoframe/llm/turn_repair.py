"""Repair damaged conversations by the cheapest edits.

A sound conversation has at most one system turn, at its start, and then user
and assistant turns in pairs.  Turns are kept, given another role or deleted,
and missing ones are inserted, at the least total cost.

That cost is a shortest path, which needs the costs of all later turns.  Long
conversations are still worked on in many pieces at once: every piece starts
from a guess of the costs behind it.  Costs from a wrong guess soon differ
from the true ones by a constant only, which changes no decision.  So passes
that start from the neighbour's new costs stop there, and few are needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoframe.llm.arrow import with_arrow_columns
from chronoframe.llm.storage import stored
from chronoframe.session import ship_package

KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 2, 3, 2, 1

#: What the repaired turns so far end with: nothing, the system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
WHITE_SPACE = " \t\n\v\f\r"

#: Most turns of a conversation that are worked on as one piece.
PIECE = 4096

Costs = tuple[int, int, int, int]


def following(state: int) -> int:
    """The only state that another user or assistant turn can lead to."""
    return ASSISTANT if state == USER else USER


def _with_inserts(costs: list[int]) -> Costs:
    """Costs if turns may also be inserted first; two in a row lead everywhere."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[following(s)]) for s, c in enumerate(costs)]
    return tuple(costs)


#: Costs behind the last turn: only whole pairs, or nothing at all, may end a conversation.
END: Costs = _with_inserts([0, 99, 99, 0])


def _edits(initial: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn in ``state``: letter, cost and next state."""
    found = [("D", DELETE, state)]
    if fault not in "bd":
        extra = LEFT_TRUNCATED if fault == "t" else 0
        if (state == NOTHING and initial == "s") or initial == "nsua"[following(state)]:
            found.append(("K", KEEP + extra, SYSTEM if initial == "s" else following(state)))
        found.append(("R", REROLE + extra, following(state)))
    return found


@cache
def costs_before(initial: str, fault: str, after: Costs) -> Costs:
    """Costs from before a turn on, given those behind it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _edits(initial, fault, s)) for s in range(4)])


@cache
def relative(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


@cache
def best_edits(initial: str, fault: str, after: Costs, state: int) -> tuple[str, int, int]:
    """The first letters in ASCII order among the cheapest edits of a turn and inserts before it, their cost and the next state."""
    letters, spent = "", 0
    while True:
        total = costs_before(initial, fault, after)[state]
        options = [(letter, cost, to) for letter, cost, to in _edits(initial, fault, state) if cost + after[to] == total]
        if INSERT + costs_before(initial, fault, after)[following(state)] == total:
            options.append(("I", INSERT, following(state)))
        letter, cost, state = min(options)
        letters, spent = letters + letter, spent + cost
        if letter != "I":
            return letters, spent, state


def piece_costs(initials: str, faults: str, end: Costs, earlier: list[Costs] | None) -> list[Costs]:
    """Relative costs before each turn of a piece and behind it; those of an ``earlier`` pass are taken over once they agree."""
    found = [end]
    for i in range(len(initials) - 1, -1, -1):
        found.append(relative(costs_before(initials[i], faults[i], found[-1])))
        if earlier and earlier[i] == found[-1]:
            return earlier[:i] + found[::-1]
    return found[::-1]


def _pieces(turns: DataFrame) -> DataFrame:
    """Pieces of conversations, numbered in order: what is wrong with each turn, and how to find its text again."""
    tail = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy("turn"))
    marked = turns.select(
        "conv_id",
        "turn",
        "role",
        F.substring("text", 1, 64).alias("start"),
        F.xxhash64("text").alias("mark"),
        F.when(tail == "", "b").when(F.substring(tail, -1, 1).isin(".", "!", "?"), "-").otherwise("t").alias("fault"),
    ).withColumn("again", again)
    fault = F.when((F.col("again") > 1) & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    placed = marked.withColumn("fault", fault).orderBy("conv_id", "turn", "role", "start", "mark", "again")
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, piece bigint, initials string, faults string, turns array<bigint>, roles array<string>, marks array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, turn, role, mark, fault = (c.to_pylist() for c in batch.columns)
            first = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]] + [len(ids)]
            cuts = [(a, min(a + PIECE, end)) for start, end in zip(first[:-1], first[1:], strict=True) for a in range(start, end, PIECE)]
            initials = [r[0] if r[:1] in ("s", "u", "a") else "?" for r in role]
            rows = [[ids[a], number + i, "".join(initials[a:b]), "".join(fault[a:b]), turn[a:b], role[a:b], mark[a:b]] for i, (a, b) in enumerate(cuts)]
            number += len(cuts)
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    slim = placed.select("conv_id", F.col("turn").cast("bigint"), "role", "mark", "fault")
    names = [c.split()[0] for c in schema.split(", ")]
    longs = pa.list_(pa.int64())
    kinds = [None, pa.int64(), pa.string(), pa.string(), longs, pa.list_(pa.string()), longs]
    return slim.mapInArrow(run, schema)


def _packed(costs: list[Costs]) -> list[int]:
    return [a | b << 8 | c << 16 | d << 24 for a, b, c, d in costs]


@cache
def _unpacked(code: int) -> Costs:
    return code & 255, code >> 8 & 255, code >> 16 & 255, code >> 24


def _with_costs(pieces: DataFrame) -> DataFrame:
    """Add ``costs``, the relative costs at every place of a piece, from its own turns and all later ones."""

    def compute(initials: pa.Array, faults: pa.Array, end: pa.Array, costs: pa.Array) -> list[pa.Array]:
        found = []
        for i, f, e, c in zip(*(x.to_pylist() for x in (initials, faults, end, costs)), strict=True):
            found.append(_packed(piece_costs(i, f, _unpacked(e), c and [_unpacked(x) for x in c])))
        return [pa.array(found, pa.list_(pa.int64()))]

    in_order = Window.partitionBy("conv_id").orderBy("piece")
    end = F.lit(_packed([END])[0]).cast("bigint")
    given = ["initials", "faults", "end", "costs"]
    # The first pass takes every piece for the last one of its conversation.
    found = pieces.withColumns({"end": end, "costs": F.lit(None).cast("array<bigint>")})
    while True:
        found = stored(with_arrow_columns(found, [F.col(c) for c in given], {"costs": "array<bigint>"}, compute), "turn-costs")
        heads = found.select("conv_id", "piece", "end", F.get("costs", F.lit(0)).alias("head"))
        moved = heads.withColumn("true_end", F.coalesce(F.lead("head").over(in_order), end)).where("end != true_end")
        if moved.isEmpty():
            return found.drop("end")
        found = found.join(moved.select("piece", "true_end"), "piece", "left").withColumn("end", F.coalesce("true_end", "end")).drop("true_end")


def _trace(initials: str, faults: str, costs: list[int], state: int) -> tuple[list[str], int, int]:
    """Letters for each turn of a piece that is entered in ``state``, their cost, and the state behind it."""
    letters, total = [], 0
    for i, f, after in zip(initials, faults, costs[1:], strict=True):
        found, cost, state = best_edits(i, f, _unpacked(after), state)
        letters.append(found)
        total += cost
    return letters, total, state


def _traced(pieces: DataFrame) -> DataFrame:
    """Edits and figures of every piece."""

    def exits(*given: pa.Array) -> list[pa.Array]:
        rows = zip(*(x.to_pylist() for x in given), strict=True)
        return [pa.array([[_trace(*row, state)[2] for state in range(4)] for row in rows], pa.list_(pa.int32()))]

    def entries(exits: pa.Array) -> list[pa.Array]:
        found = []
        for pieces_of_one in exits.to_pylist():
            states = [NOTHING]
            for leads_to in pieces_of_one[:-1]:
                states.append(leads_to[states[-1]])
            found.append(states)
        return [pa.array(found, pa.list_(pa.int32()))]

    given = [F.col(c) for c in ("initials", "faults", "costs")]
    # Only conversations in several pieces need the state in which a piece is entered.
    in_order = Window.partitionBy("conv_id").orderBy("piece")
    edge = F.struct(F.substring("initials", -1, 1).alias("initial"), F.element_at("turns", -1).alias("turn"))
    ends = pieces.select("conv_id", "piece", edge.alias("edge")).withColumn("before", F.lag("edge").over(in_order))
    ends = ends.withColumn("last", F.lead("piece").over(in_order).isNull()).where("before is not null or not last").drop("edge", "conv_id")
    long = with_arrow_columns(pieces.join(ends.select("piece"), "piece", "left_semi"), given, {"exits": "array<int>"}, exits)
    chained = long.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "exits"))).alias("p"))
    chained = with_arrow_columns(chained.select("p"), [F.col("p.exits")], {"states": "array<int>"}, entries)
    entered = chained.select(F.explode(F.arrays_zip(F.col("p.piece").alias("piece"), "states")).alias("e")).select("e.piece", F.col("e.states").alias("state"))
    placed = pieces.join(ends.join(entered, "piece"), "piece", "left")

    def edit(*given: pa.Array) -> list[pa.Array]:
        found = []
        for initials, faults, costs, turns, roles, marks, state, last, before in zip(*(x.to_pylist() for x in given), strict=True):
            letters, cost, final = _trace(initials, faults, costs, state)
            rows, at = [], 0
            for i, edits in enumerate(letters):
                for e in edits:
                    if e != "D":
                        if e != "K":
                            state = following(state)
                        else:
                            state = SYSTEM if initials[i] == "s" else following(state)
                        rows.append({"place": at, "role": roles[i] if e == "K" else NAMES[state], "from_role": None if e == "I" else roles[i], "mark": None if e == "I" else marks[i]})
                    at += 1
            closing = ""
            while last and final in (SYSTEM, USER):
                final = following(final)
                rows.append({"place": at, "role": NAMES[final], "from_role": None, "mark": None})
                closing, cost, at = closing + "I", cost + INSERT, at + 1
            line = (before["initial"] if before else "") + initials
            illegal = sum(line[i : i + 2] not in ("su", "ua", "au") for i in range(len(line) - 1))
            known = [before["turn"] if before else None, *turns]
            fresh = sum(b is not None and a != b for a, b in zip(known[:-1], known[1:], strict=True))
            found.append(("".join(letters) + closing, cost, illegal, fresh, *(faults.count(f) for f in "bdt"), rows))
        columns = list(zip(*found, strict=True)) or [()] * len(new)
        row = pa.struct({"place": pa.int32(), "role": pa.string(), "from_role": pa.string(), "mark": pa.int64()})
        return [pa.array(c, t) for c, t in zip(columns, [pa.string(), *[pa.int64()] * 6, pa.list_(row)], strict=True)]

    new = {c: "bigint" for c in ("cost", "illegal", "n_turns", "blank", "duplicate", "truncated")}
    new = {"audit": "string"} | new | {"edited": "array<struct<place:int,role:string,from_role:string,mark:bigint>>"}
    state = F.coalesce("state", F.lit(NOTHING))
    more = [F.col(c) for c in ("turns", "roles", "marks")] + [state, F.coalesce("last", F.lit(True)), F.col("before")]
    edited = with_arrow_columns(placed, given + more, new, edit)
    low, high = F.array_min("turns"), F.array_max("turns")
    return edited.select("conv_id", "piece", *new, low.alias("low"), high.alias("high"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns (``conv_id``, ``piece``, ``place``, ``role``, ``text``), and a report on every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Repaired turns
    are in order of ``piece`` and ``place``.  The report counts turn numbers
    missing in between (``gaps``), blank, duplicate and truncated turns, and
    neighbours whose roles don't fit (``illegal``).  ``audit`` spells the
    edits: K for keep, R for another role, D for delete and I for insert, the
    first in ASCII order among the cheapest; ``cost`` is their sum.

    Null roles and texts count as empty.  Turns without a number come first;
    those with equal numbers follow each other by role and the start of their
    text.  Repeated rows are duplicates.  Rows without a conversation id form
    one conversation.  Other columns are left out.
    """
    ship_package(turns.sparkSession)
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    traced = stored(_traced(_with_costs(_pieces(turns))), "repaired-turns")
    audit = F.array_join(F.sort_array(F.collect_list(F.struct("piece", "audit")))["audit"], "")
    sums = ["blank", "duplicate", "truncated", "illegal", "cost"]
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("n_turns"), F.lit(0)).alias("gaps")
    report = traced.groupBy("conv_id").agg(gaps, *[F.sum(c).alias(c) for c in sums], audit.alias("audit"))

    rows = traced.select("conv_id", "piece", F.explode("edited").alias("e")).select("conv_id", "piece", "e.*")
    # No conversation keeps a role and text twice, so they tell its kept turns apart.
    texts = turns.select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.xxhash64("text").alias("_mark"), "text")
    texts = texts.dropDuplicates(["_conv", "_role", "_mark"])
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("from_role") == F.col("_role")) & (F.col("mark") == F.col("_mark"))
    kept = rows.where("mark is not null").join(texts, same).select("conv_id", "piece", "place", "role", "text")
    inserted = rows.where("mark is null").select("conv_id", "piece", "place", "role", F.lit("").alias("text"))
    return kept.unionByName(inserted), report


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, in order of ``piece`` and ``place``.

    A conversation runs through one task as a stream, however long it is.
    """
    line = F.concat("role", F.lit(":"), "text").cast("binary")
    sorted_turns = turns.select("conv_id", "piece", "place", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place")
    key = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, text in zip(batch.column(0), batch.column(1), strict=True):
                if digest is None or conv != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(text.as_buffer())
            yield _digest_rows(done, batch.column(0).type)
        if digest:
            yield _digest_rows([(current, digest.hexdigest())], current.type)

    return sorted_turns.select("conv_id", "line").mapInArrow(run, f"conv_id {key}, repaired_sha256 string")


def _digest_rows(rows: list[tuple[pa.Scalar, str]], kind: pa.DataType) -> pa.RecordBatch:
    columns = [pa.array([c.as_py() for c, _ in rows], kind), pa.array([d for _, d in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "repaired_sha256"])


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """The report on every conversation, with a digest of its repaired turns."""
    repaired, report = repair_conversations(turns)
    digests = text_digests(repaired).withColumnRenamed("conv_id", "_conv")
    found = report.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
