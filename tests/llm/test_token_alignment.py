import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronoframe.llm import token_alignment
from chronoframe.llm.token_alignment import BYTE_MODEL, ByteTokenizer, align_tokens, byte_letters, document_alignments

#: Made-up texts with control strings, long white space, rare characters and repeated rows.
TEXTS = [
    None, "", " ", "a", "Hello, wörld! 漢字 😀", "  two  spaces \n\n and lines ", "</s><|endoftext|><s> [INST]", "the cat the cat the cat",
    "the cat the cat the cat", "▁ is no space", "x" * 3000, " " * 5000 + "end", "\n" * 1500, "naïve café​́ ½ ²", "tab\tand\r\nmore\x00zero", "1234567 89",
]


def plain_alignment(texts):
    """The expected figures of every text, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, BYTE_MODEL))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()

    def spans(tokens):
        end, found = 0, []
        for i, b in tokens:
            found.append((end, end + len(b), i))
            end += len(b)
        return found

    aligned, holders = [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in left.id_to_token(i))) for i in left.encode(f" {text or ''}", add_special_tokens=False).ids]
        names = [(i, right.id_to_piece(i)) for i in right.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()) for i, p in names]
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            aligned.append(None)
            continue
        a, b = spans(a), spans(b)
        links, groups, at = [], [], 0
        for cut in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            sides = [[t for t in side if at <= t[0] and t[1] <= cut] for side in (a, b)]
            groups.append("|".join(",".join(str(t[2]) for t in side) for side in sides))
            links += [(x[2], y[2]) for x in sides[0] for y in sides[1] if x[0] < y[1] and y[0] < x[1]]
            at = cut
        aligned.append((len(a), len(b), len(groups), links, ";".join(groups)))
        holders.update(set(links))
    best = Counter()
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    rows = []
    for found in aligned:
        if found is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        *sizes, links, groups = found
        rows.append((*sizes, len(links), sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links), groups))
    return rows


@pytest.mark.parametrize("held", [5, 2_000_000])
def test_groups_and_counts_equal_a_plain_alignment(spark, monkeypatch, held):
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", held)
    monkeypatch.setattr(token_alignment, "TEXTS", 3)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("part", F.lit("clash")).repartition(2)
    got = {r[0]: tuple(r)[1:] for r in align_tokens(docs).collect()}
    want = plain_alignment(TEXTS)
    assert [got[i] for i in range(len(TEXTS))] == want
    assert want[9] == (0, 0, 0, 0, 0, 0, "") and want[11][0] > 0


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = plain_alignment([r.text for r in docs])
    got = {r[0]: tuple(r)[1:] for r in document_alignments(spark, sf0001).collect()}
    for doc, row in zip(docs, want, strict=True):
        assert got[doc.doc_id] == (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "")


def test_no_rows_and_no_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(empty).collect() == []
    rows = align_tokens(spark.createDataFrame([(None, "same"), (None, "same")], "doc_id long, text string")).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links


def test_both_encoders_agree():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL), "rb") as f:
        tokenizer = ByteTokenizer(f.read())
    for text in filter(None, TEXTS):
        assert tokenizer.encode(text) == tokenizer.full.encode(text, add_special_tokens=False).ids
