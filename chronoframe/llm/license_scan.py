"""Find licence notices and mentions with a positional index of rare licence words.

Every notice is a short list of words.  Its rarest words, by how many
documents hold them, are filed in an index as (word -> notice, position).  A
document looks up its own rare licence words there.  Each hit proposes a place
where the notice would start; words of one notice agree on that place exactly
when they stand at the same distances in both texts.  A place counts when
enough rare words agree and the notice's key phrase stands there in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.llm.expressions import ascii_lower, bind, words_between

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """``words``: the notice in lower case; ``key``: the part that must stand word for word."""

    label: str
    words: str
    key: str

    @property
    def mention(self) -> bool:
        return self.words == self.key


#: Names of licences; every place where one stands is reported.
MENTIONS = (
    Notice("mit", "mit license", "mit license"),
    Notice("apache", "apache license", "apache license"),
    Notice("gpl", "general public license", "general public license"),
)

#: Opening sentences of common licences and notices, as their publishers word them.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", "except in compliance with the license"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "terms of the gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc-by", "licensed under cc by 4 0", "under cc by 4"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "under cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "under cc by nc"),
)


def document_frequencies(words: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """In how many rows of ``words`` (one array column) each word of the small vocabulary stands."""
    known = F.array(*[F.lit(w) for w in sorted(vocabulary)])
    found = words.select(F.explode(F.array_intersect(F.col(words.columns[0]), known)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _places(words: Column, notices: tuple[Notice, ...], frequency: dict[str, int], rare: int, share: float) -> Column:
    """Places of all notices in one document's words: (notice, start, agreement)."""
    postings: dict[str, list[tuple[int, int]]] = {}
    chosen = []
    for n, notice in enumerate(notices):
        parts = notice.words.split()
        rarest = sorted(set(parts), key=lambda w: (frequency.get(w, 0), w))[:rare]
        chosen.append([(i, w) for i, w in enumerate(parts) if w in rarest])
        for i, w in chosen[-1]:
            postings.setdefault(w, []).append((n, i))

    def pair(a: str, x: int, b: str, y: int | str) -> Column:
        return F.struct(F.lit(x).alias(a), F.lit(y).alias(b))

    index = F.create_map(
        *[c for w, p in sorted(postings.items()) for c in (F.lit(w), F.array(*[pair("notice", n, "at", i) for n, i in p]))]
    )
    book = F.array(
        *[
            F.struct(
                F.array(*[pair("at", i, "word", w) for i, w in rarest]).alias("rare"),
                F.lit(notice.words[: notice.words.index(notice.key)].count(" ")).alias("key_at"),
                F.array(*[F.lit(w) for w in notice.key.split()]).alias("key"),
            )
            for notice, rarest in zip(notices, chosen, strict=True)
        ]
    )
    hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*postings), i)), lambda i: i.isNotNull())
    # One number for (notice, start), so that equal proposals are removed by hashing.
    width = 1 << 40
    proposed = F.flatten(
        F.transform(
            hits,
            lambda i: F.transform(
                index[F.get(words, i)],
                lambda p: F.when(i >= p["at"], p["notice"] * F.lit(width) + i - p["at"]),
            ),
        )
    )

    def verified(code: Column) -> Column:
        start = (code % width).cast("int")
        return bind(
            F.get(book, F.floor(code / width).cast("int")),
            lambda n: F.when(
                F.slice(words, start + n["key_at"] + 1, F.size(n["key"])) == n["key"],
                F.struct(
                    F.floor(code / width).cast("int").alias("notice"),
                    start.alias("start"),
                    (
                        F.size(F.filter(n["rare"], lambda r: F.get(words, start + r["at"]) == r["word"]))
                        / F.size(n["rare"])
                    ).alias("agreement"),
                ),
            ),
        )

    places = F.transform(F.filter(F.array_distinct(proposed), lambda c: c.isNotNull()), verified)
    return F.array_sort(F.filter(places, lambda p: p["agreement"] >= share))


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    mentions: tuple[Notice, ...] = MENTIONS,
    notices: tuple[Notice, ...] = NOTICES,
    rare: int = 8,
    share: float = 0.6,
) -> DataFrame:
    """Add ``license_words`` (word count) and ``license_places`` to every document.

    A place has its ``label``, ``start`` (in words from 0), ``agreement`` (share
    of the notice's ``rare`` rarest words that stand where they should) and
    whether it is a mere ``mention`` of the licence's name.  Null and empty
    texts have no words and no places.  Columns of ``docs`` with the names of
    new ones are replaced; equal rows each get their own result.
    """
    everything = tuple(mentions) + tuple(notices)
    words = words_between(ascii_lower(F.coalesce(F.col(text), F.lit(""))), NOT_WORD)
    vocabulary = {w for n in everything for w in n.words.split()}
    frequency = document_frequencies(docs.select(words.alias("words")), vocabulary)
    label = F.array(*[F.lit(n.label) for n in everything])
    mention = F.array(*[F.lit(n.mention) for n in everything])
    found = bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n"),
            F.transform(
                _places(w, everything, frequency, rare, share),
                lambda p: F.struct(
                    F.get(label, p["notice"]).alias("label"),
                    p["start"].cast("long").alias("start"),
                    p["agreement"].alias("agreement"),
                    F.get(mention, p["notice"]).alias("mention"),
                ),
            ).alias("places"),
        ),
    )
    return (
        docs.withColumn("license_places", found)
        .withColumn("license_words", F.col("license_places.n"))
        .withColumn("license_places", F.col("license_places.places"))
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of every document, with the places of plain licence names.

    The score is 1 for a full notice and half the agreement for a mere name.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    named = F.filter("license_places", lambda p: p["mention"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(named, lambda p: p["start"])
    strength = F.transform("license_places", lambda p: F.when(p["mention"], p["agreement"] / 2).otherwise(p["agreement"]))
    return scan_licenses(docs).select(
        "doc_id",
        F.col("license_words").alias("n_words"),
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("license_places")).alias("labels"),
        F.coalesce(F.array_max(strength), F.lit(0.0)).alias("score"),
    )
