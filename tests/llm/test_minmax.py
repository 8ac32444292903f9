import random
import re
import string
from itertools import combinations

import pytest

from chronoframe.llm import minmax
from chronoframe.llm.minmax import document_groups, near_duplicates


def by_hand(rows, percent=80):
    """(n_shingles, component) of every document, from all pairs."""
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[key] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()}
    root = {key: key for key in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {key: (len(sets[key]), root[key]) for key in sets}


@pytest.fixture(scope="module")
def chained():
    """Made-up texts: a large group of edited copies, chains of small edits, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(400)]
    base = rng.choices(words, k=120)
    texts = []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    chain = rng.choices(words, k=60)
    for i in range(12):
        chain[5 * i] = "changed"
        texts.append(" ".join(chain))
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(60)]
    texts += [None, "", " \n", "One", "one", "ONE two", "one\ttwo", "one two three", "É", "é", "x " * 500, "x x", texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_those_of_all_pairs(spark, chained):
    docs = spark.createDataFrame(chained, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == by_hand(chained)


def test_unlike_copies_of_one_text_are_not_all_compared(spark, monkeypatch):
    """Made-up copies that share 60 to 80 % with each other, and a few that are alike but not like the original."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base)]
    for i in range(300):
        copy = list(base)
        for at in rng.sample(range(120), rng.randrange(5, 12)):
            copy[at] = f"c{i}x{at}"
        texts.append(" ".join(copy))
        if i % 50 == 0:
            texts.append(" ".join([*copy, "end"]))
    compared = []
    for name in "_hub_pairs", "_stray_pairs":
        monkeypatch.setattr(minmax, name, lambda *a, pairs=getattr(minmax, name): compared.append(pairs(*a)) or compared[-1])
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == by_hand(rows)
    assert len(compared) == 3
    assert sum(pairs.count() for pairs in compared) < 10 * len(rows)


def test_repeated_rows_null_keys_and_extra_columns(spark):
    text = "the same few words again and again in one line"
    rows = [(7, text, 1), (7, text, 1), (7, "something else", 2), (None, text, 3), (None, "only here without a key", 4), (9, text.upper(), 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int").withColumnRenamed("size", "node")
    got = sorted(near_duplicates(docs).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in got] == [(7, 7), (7, 7), (7, 7), (9, 7), (None, 7), (None, None)]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []


def test_whole_table_equals_all_pairs(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_groups(spark, sf0001).collect()}
    assert got == by_hand(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in document_groups(spark, sf0001).collect())
