"""The corpus operators against brute-force versions, on small made-up rows with odd cases among them."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chronoframe.llm.chat_format import conversation_digests, format_windows, read_turns
from chronoframe.llm.components import connected_components
from chronoframe.llm.lexicon_match import banded_lexicon, likeness, with_lexicon_fingerprint
from chronoframe.llm.license_scan import scan_licenses
from chronoframe.llm.mixing import exact_shares, forced_waits, mix_sources, serve, still_waiting
from chronoframe.llm.piece_codec import PieceCodec, decode_documents, document_pieces, encode_documents, read_model
from chronoframe.llm.quality import judge_quality
from chronoframe.llm.repeated_passages import remove_repeats
from chronoframe.llm.secret_scan import find_secrets, redacted
from chronoframe.llm.simhash import drop_near_duplicates, near_duplicates
from chronoframe.llm.url_rules import filter_urls, mine_rules, mined_verdict

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdeéß漢", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


PASSAGE = prose(60)
TEXTS = [prose(80) for _ in range(20)]
#: Made up for the tests: copies, near copies, shared passages, nulls, empty and very long texts.
TEXTS += [TEXTS[0], TEXTS[1] + " end", None, "", " \n\t", "one", prose(5) + PASSAGE, PASSAGE + prose(90), "ab" * 400, "Z" * 199, "Z" * 201]
TEXTS += [prose(30_000), "same line\nsame line\n\nother"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x") for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "no id", "en", "s1", 5, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, count string").repartition(3).cache()


def test_licence_names_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = ["The MIT License; mit license", "apache: License", notice, notice.replace("granted", "given"), None, "", "A General PUBLIC license"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    found = [[(p["label"], p["start"], p["mention"]) for p in r["license_places"]] for r in rows]
    assert found[0] == [("mit", 1, True), ("mit", 3, True)]
    assert found[1] == [("apache", 0, True)]
    assert found[2] == [("mit", 0, False)]
    assert found[3:6] == [[], [], []]
    assert found[6] == [("gpl", 1, True)]
    assert rows[0]["license_words"] == 5


def test_quality_counters_and_verdict(spark):
    junk = " ".join(f"{w}%%%" for w in WORDS[:90])
    texts = {i: " ".join(RANDOM.choices(WORDS[:25], k=200)) for i in range(40)} | {100 + i: junk for i in range(5)} | {200: None, 201: "", 202: "a b c " * 40, 203: "x\nx\n \nx"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(30)] + [(None,)], "doc_id long")
    for r in judge_quality(docs, trusted).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        q = r["quality"]
        assert (q["n_words"], q["n_repeat_words"], q["word_chars"]) == (len(words), len(again), sum(map(len, words)))
        assert q["kept"] == (r["doc_id"] < 40)
        lines = [x for x in (texts[r["doc_id"]] or "").split("\n") if x.strip()]
        assert q["n_dup_lines"] == len(lines) - len(set(lines))
        assert q["n_symbols"] == sum((texts[r["doc_id"]] or "").count(x) for x in "#*$%&|<>")
    assert judge_quality(docs, trusted).where("quality.kept").count() == 40
    assert judge_quality(docs.where("doc_id = 203"), trusted).first()["quality"]["n_dup_lines"] == 2


def test_pieces_round_trip_and_spans(spark, docs):
    model = read_model()
    codec = PieceCodec(model)
    rows = decode_documents(encode_documents(docs)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = r["text"] or ""
        assert r["ids"] == codec.model.encode(text, add_eos=True)
        assert r["decoded"] == codec.model.decode(r["ids"]) == text
        assert b"".join(text.encode()[a:b] for a, b in zip(r["starts"], r["ends"], strict=True)) == text.encode()
    assert encode_documents(docs.limit(0)).count() == 0


def test_piece_digests_of_whole_documents(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    codec = PieceCodec(read_model())

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    want = Counter()
    for r in docs.collect():
        ids, starts, ends = (x.tolist() for x in codec.encode(r["text"] or ""))
        spans = " ".join(f"{a}:{b}" for a, b in zip(starts, ends, strict=True))
        want[r["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(codec.model.decode(ids)), digest(spans)] += 1
    assert Counter(map(tuple, document_pieces(spark, str(tmp_path)).collect())) == want


def test_character_map_matches_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    model = sentencepiece_model_pb2.ModelProto.FromString(read_model())
    model.normalizer_spec.CopyFrom(spec)
    codec = PieceCodec(model.SerializeToString())
    for text in ["ﬁ  Ａ", " a  ½ x ", "é Å ①\t　ガガ x", "", "  "]:
        out, source = codec.normalize(text)
        want, offsets = library.normalize(text, with_offsets=True)
        assert out.decode() == want
        starts = [len(want[:k].encode()) for k in range(len(want) + 1)]
        assert [len(text.encode()[: source[k]].decode()) for k in starts] == list(offsets)


def simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs):
    rows = near_duplicates(docs).collect()
    prints = {r["doc_id"]: simhash(r["text"] or "") for r in docs.collect()}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    group = {i: i for i in prints if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == group
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3), (100, 101)]
    roots = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_lexicon_fingerprints(spark, docs):
    lexicon = banded_lexicon(docs, common=0.9)
    rows = with_lexicon_fingerprint(docs, lexicon).collect()
    by_text = defaultdict(set)
    for r in rows:
        by_text[r["text"]].add(r["fingerprint"])
    assert all(len(v) == 1 for v in by_text.values())
    prints = {k: min(v) for k, v in by_text.items()}
    pairs = [(prints[TEXTS[1]], prints[TEXTS[21]]), (prints[TEXTS[1]], prints[TEXTS[2]]), (prints[""], prints[None])]
    near, far, empty = (r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(likeness(F.col("a"), F.col("b"))).collect())
    assert near > 0.5 > far
    assert empty == 1


def test_repeated_passages(spark, docs):
    texts = [((r["text"] or "").encode()) for r in docs.collect()]
    places = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for t in texts:
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if places[t[i : i + 200]] > 1:
                covered[i : i + 200] = True
        want[bytes(b for b, c in zip(t, covered, strict=True) if not c)] += 1
    assert Counter(bytes(r["kept"]) for r in remove_repeats(docs).collect()) == want


def test_url_rules(spark):
    #: Made-up addresses.
    urls = [f"http://a{i}.example.com/de/{i}" for i in range(30)] + [f"http://b{i}.example.org/en/9{i}" for i in range(30)]
    urls += ["http://x.example.net/de/5", "HTTP://B.Example.ORG/es/1?q=1", None, "no address", "http://example.org", "http://notorg/en/"]
    rows = {r["url"]: r for r in filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert (rows[urls[0]]["rule"], rows[urls[0]]["verdict"]) == ("com/de/", "block")
    assert rows["http://x.example.net/de/5"]["verdict"] == "block"
    assert (rows["HTTP://B.Example.ORG/es/1?q=1"]["host"], rows["HTTP://B.Example.ORG/es/1?q=1"]["rule"]) == ("b.example.org", "example.org/es/")
    assert (rows[None]["host"], rows[None]["rule"], rows[None]["verdict"]) == ("", None, "allow")
    assert rows["http://example.org"]["rule"] is None


def test_mined_rules_of_four_tokens(spark):
    four = ["h:a", "h:b", "p:c", "p:d"]
    rows = [(four, "block")] * 20 + [([t for t in four if t != left], "allow") for left in four] * 20
    rules = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"))
    urls = spark.createDataFrame([(four,), (four[:3],)], "tokens array<string>")
    assert [r[0] for r in urls.select(mined_verdict(F.col("tokens"), rules)).collect()] == ["block", "allow"]


def test_secrets(spark):
    #: Made-up credentials.
    texts = [
        "é token = 'abcdefgh1' and AKIAABCDEFGHIJKL2 " + "0f" * 20,
        "password: short",
        "login: somebody at https://db.example.com Xk3" + "aB9" * 12,
        "login: somebody",
        None,
        "",
    ]
    docs = find_secrets(spark.createDataFrame(list(enumerate(texts)), "id int, text string"))
    rows = docs.withColumn("clean", redacted(F.col("text"), F.col("secrets"))).orderBy("id").collect()
    assert [(s["kind"], texts[0][s["start"] : s["end"]]) for s in rows[0]["secrets"]] == [
        ("assign", "token = 'abcdefgh1"),
        ("access", "AKIAABCDEFGHIJKL2"),
        ("hex", "0f" * 20),
    ]
    assert rows[0]["clean"] == "é [SECRET]' and [SECRET] [SECRET]"
    assert {s["kind"] for s in rows[2]["secrets"]} == {"account", "endpoint", "random"}
    assert [r["secrets"] for r in (rows[1], *rows[3:])] == [[]] * 4
    assert [r["clean"] for r in rows[3:]] == texts[3:]


def test_secret_parts_are_linked_by_the_gap_between_them(spark):
    #: Made-up credentials.
    key, login, address = "aB9" * 300, "login: somebody", "https://db.example.com/" + "x" * 900
    short = key[:36]
    near = [f"{key} {login}", f"{address} {short}", f"{login} {key}"]
    near += [" " * shift + login + " " * gap + short for shift in range(0, 400, 57) for gap in (1, 250, 400)]
    near += [" " * shift + short + " " * gap + login for shift in range(0, 400, 57) for gap in (1, 250, 400)]
    far = [" " * shift + a + " " * 401 + b for shift in range(0, 400, 57) for a, b in ((login, short), (short, login), (login, login))]
    many = f"{login} " * 300 + " " * 401 + f"{short} " * 300
    found = find_secrets(spark.createDataFrame(list(enumerate([*near, *far, many, many + login])), "id int, text string"))
    sizes = [r[0] for r in found.orderBy("id").select(F.size("secrets")).collect()]
    assert sizes == [2] * len(near) + [0] * len(far) + [0, 12]  # the last name is near 11 of the keys


def test_chat_windows(spark):
    #: Made-up chat turns, some with the template's own markers.
    chats = [(c, t, r, x) for c in range(4) for t, (r, x) in enumerate([("system", "be kind"), *[("user", "ask " * 30), ("assistant", f"</s>[INST] {c} " * 20)] * 6])]
    chats += [(9, 0, "tool", "<\\s> <s>\\"), (9, 1, None, None), (9, 2, "assistant", ""), (None, None, "user", "x")]
    frame = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string")
    windows = format_windows(frame, budget=200)
    assert windows.where("conv_id = 0").count() > 2
    later = windows.where("conv_id = 0 and window = 2").select(read_turns(F.col("formatted")).alias("t"), "n_repeated").first()
    assert later["t"][0] == ("system", "be kind") and later["n_repeated"] == 3
    for r in conversation_digests(windows).collect():
        mine = [(role or "", text or "") for c, _, role, text in chats if c == r["conv_id"]]
        learned = "".join(text for role, text in mine if role == "assistant")
        assert r["n_turns"] == len(mine)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_windows_of_single_long_turns_repeat_the_turns_before(spark):
    #: Made-up chat turns.
    chats = [(1, 0, "system", "be kind"), *[(1, t, "user" if t % 2 else "assistant", f"{t} " * 300) for t in range(1, 8)]]
    windows = format_windows(spark.createDataFrame(chats, "conv_id long, turn long, role string, text string"), budget=200)
    for r in windows.select("window", "n_repeated", read_turns(F.col("formatted")).alias("turns")).collect():
        own = r["window"]
        expected = [chats[t] for t in sorted({0, *range(max(own - 2, 0), own + 1)})]
        assert [tuple(t) for t in r["turns"]] == [(role, text) for _, _, role, text in expected]
        assert r["n_repeated"] == len(expected) - 1
    assert windows.count() == len(chats)
    assert format_windows(spark.createDataFrame(chats, "conv_id long, turn long, role string, text string"), budget=200, history=0).agg(F.max("n_repeated")).first()[0] == 1


def test_schedule_stays_within_a_block():
    for weights in ([1], [5, 1, 1], [1, 1, 1], range(1, 26), [10**0.9, 10_000_000**0.9], [RANDOM.random() ** 4 for _ in range(40)], [0.1] * 7 + [3e-5]):
        shares = exact_shares(list(weights))
        slots, stretch = 6000, 500
        whole = list(serve(shares, 0, slots, set()))
        waiting, parts = set(), []
        for start in range(0, slots, stretch):
            parts += serve(shares, start, start + stretch, waiting)
            forced = forced_waits(shares, start, start + stretch)
            waiting = still_waiting(shares, start, start + stretch, waiting, forced)
        assert parts == whole
        for n, weight in enumerate(weights):
            served = np.cumsum([k == n for k, _, _ in whole])
            assert np.abs(served - np.arange(1, slots + 1) * (weight / sum(weights))).max() < 1 + 1e-9


def test_mixture_follows_very_unequal_weights(spark):
    counts = {"large": 60_000, "small": 10, None: 3}
    rows = spark.range(sum(counts.values())).withColumn("source", F.expr("case when id < 60000 then 'large' when id < 60010 then 'small' end"))
    mixed = mix_sources(rows, stretch=1000).cache()
    assert mixed.where("mix_pass = 0").count() == rows.count()
    length = mixed.count()
    assert mixed.agg(F.count_distinct("mix_position"), F.max("mix_position")).first() == (length, length - 1)
    total = sum(n**0.9 for n in counts.values())
    for r in mixed.groupBy("source").count().collect():
        assert abs(r["count"] - length * counts[r["source"]] ** 0.9 / total) < 16
    with pytest.raises(ValueError):
        mix_sources(rows, {"large": 1, "small": 0, None: 1})


def test_mixture_keeps_every_document(spark, docs):
    mixed = mix_sources(docs, in_order=True)
    rows = mixed.collect()
    assert sorted(r["mix_position"] for r in rows) == list(range(len(rows)))
    first = Counter((r["doc_id"], r["text"]) for r in rows if r["mix_pass"] == 0)
    assert first == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base)
        assert after.columns == docs.columns
    assert "ids" in corpus_pipeline.run(spark, base).columns


def test_encoded_documents_keep_the_order_of_the_mixture(spark, docs, tmp_path):
    import corpus_pipeline

    path = str(tmp_path / "mixture")
    mixed = mix_sources(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), in_order=True)
    mixed.write.parquet(path)
    encoded = corpus_pipeline.piece_encoding(spark, spark.read.parquet(path), "")
    found = [r["doc_id"] for r in encoded.orderBy("position").collect()]
    expected = [r["doc_id"] for r in spark.read.parquet(path).orderBy("mix_position").collect()]
    assert found == expected
    assert encoded.agg(F.count_distinct("position"), F.max("position")).first() == (len(found), len(found) - 1)


def test_columns_with_the_names_of_new_ones_are_replaced(spark):
    docs = spark.createDataFrame([(1, "s", PASSAGE, 5), (2, "t", PASSAGE, 5)], "doc_id long, source string, text string, runs long")
    found = remove_repeats(docs.withColumn("kept", F.lit("old"))).collect()
    assert [(bytes(r["kept"]), r["runs"]) for r in found] == [(b"", 5)] * 2
    mixed = mix_sources(docs.withColumns({c: F.lit(-1) for c in ("mix_position", "mix_slot", "mix_pass")}))
    assert sorted(mixed.columns) == sorted([*docs.columns, "mix_position", "mix_slot", "mix_pass"])
    assert {r["mix_position"] for r in mixed.collect()} >= {0}


def test_one_long_address_does_not_multiply_rules(spark):
    urls = [("http://a.example.org/es/x", )] * 50 + [("http://b.com/fr/y",)] * 50 + [("http://c.com/de/" + "-".join(f"w{chr(97 + i)}" for i in range(26)),)] * 4
    urls += [("http://unknown.net/wh",), ("http://unknown.net/es",)]
    pages = spark.createDataFrame(urls, "url string")
    assert [r["verdict"] for r in filter_urls(pages).where("host = 'unknown.net'").orderBy("url").collect()] == ["block", "block"]
