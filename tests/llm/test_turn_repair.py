import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chronoframe.llm import turn_repair
from chronoframe.llm.turn_repair import conversation_repairs, repair_conversations

SPACE = " \t\n\v\f\r"


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        if not text.strip(SPACE):
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if text.rstrip(SPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Search edits in order of cost, then letters, until all turns are used and the roles are sound."""
    faults = faults_of(rows)
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, ends, out = heapq.heappop(waiting)
        if i == len(rows) and ends in ("", "a"):
            return cost, audit, out
        if (i, ends) in done:
            continue
        done.add((i, ends))
        for role in ("user", "assistant"):
            if (role == "user") == (ends != "u"):
                heapq.heappush(waiting, (cost + 2, audit + "I", i, role[0], (*out, f"{role}:")))
                if i < len(rows) and faults[i] in ("", "truncated"):
                    heapq.heappush(waiting, (cost + 2 + (faults[i] != ""), audit + "R", i + 1, role[0], (*out, f"{role}:{rows[i][1]}")))
        if i < len(rows):
            heapq.heappush(waiting, (cost + 3, audit + "D", i + 1, ends, out))
            role = rows[i][0]
            if faults[i] in ("", "truncated") and re.fullmatch("s?(ua)*u?", {"": "", "s": "s", "u": "u", "a": "ua"}[ends] + role[:1]) and role:
                if role[0] != "s" or not ends:
                    heapq.heappush(waiting, (cost + (faults[i] != ""), audit + "K", i + 1, role[0], (*out, f"{role}:{rows[i][1]}")))


def expected(turns):
    chats = defaultdict(list)
    for conv, turn, role, text in turns:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = {}
    for conv, rows in chats.items():
        rows.sort()
        numbers = {t for known, t, _, _ in rows if known}
        rows = [r[2:] for r in rows]
        faults = faults_of(rows)
        initials = [r[:1] for r, _ in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials[:-1], initials[1:], strict=True))
        cost, audit, out = cheapest(rows)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        found[conv] = (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())
    return found


@pytest.fixture(scope="module")
def turns():
    """Made-up chats of all lengths with random faults, nulls and repeated rows."""
    rng = random.Random(9)
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 40])):
            role = rng.choices(["user", "assistant", "system", "", None, "tool"], [8, 8, 2, 1, 1, 1])[0]
            text = rng.choice(["Yes.", f"Number {turn}!", f"Open end {turn}", f"Line\n{turn}? \n", "", " \t", None, "漢。", f"é{turn}."])
            rows += [(conv, turn if rng.random() < 0.9 else None, role, text)] * rng.choice([1] * 9 + [2])
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("piece", [1, 3, 4096])
def test_repairs_equal_a_search(spark, monkeypatch, turns, piece):
    monkeypatch.setattr(turn_repair, "PIECE", piece)
    chats = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("mark", F.lit("clash"))
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = {r.conv_id: tuple(r[c] for c in columns) for r in conversation_repairs(chats).collect()}
    assert got == expected(turns)


def test_missing_ids_and_no_rows(spark):
    kind = "conv_id long, turn long, role string, text string"
    repaired, report = repair_conversations(spark.createDataFrame([(None, 0, "assistant", "Hello."), (None, 1, "user", "Hi.")], kind))
    assert report.first().audit == "IKKI" and report.first().conv_id is None
    assert [r.role for r in repaired.orderBy("piece", "place").collect()] == ["user", "assistant"] * 2
    repaired, report = repair_conversations(spark.createDataFrame([], kind))
    assert repaired.collect() == [] and report.collect() == []
