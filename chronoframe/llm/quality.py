"""Quality rules: plain text counters and a likelihood ratio between trusted and raw text.

Words and word pairs are hashed into a fixed number of bins.  Two multinomials
over the bins, one of trusted documents and one of the whole corpus, give each
bin a log ratio.  A document's score is the mean ratio of its bins, so long and
short texts compare.  Every document is judged by the same fixed threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.llm.expressions import WHITE_SPACE, bind, literal_array, words_between

BINS = 1 << 16
SYMBOLS = "#*$%&|<>"


def word_bins(words: Column, bins: int = BINS) -> Column:
    """Bins of all words and of all pairs of neighbours."""
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(bins)).cast("int"))
    pairs = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
        lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(bins)).cast("int"),
    )
    return F.concat(single, pairs)


def repeated_words(words: Column, span: int = 3) -> Column:
    """How many words lie in a window of ``span`` words that stands twice or more in the text."""
    windows = F.slice(words, F.lit(1), F.greatest(F.size(words) - (span - 1), F.lit(0)))
    # Sorting by hash brings equal windows together.
    ordered = F.sort_array(
        F.transform(
            windows,
            lambda w, i: F.struct(F.xxhash64(w, *[F.get(words, i + k) for k in range(1, span)]).alias("hash"), i.alias("at")),
        )
    )
    again = bind(
        ordered,
        lambda s: F.filter(
            s, lambda x, k: (x["hash"] == F.get(s, k + 1)["hash"]) | (x["hash"] == F.get(s, k - 1)["hash"])
        ),
    )
    return bind(
        F.sort_array(F.transform(again, lambda x: x["at"])),
        lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(span), F.coalesce(F.get(at, k + 1) - i, F.lit(span)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        ),
    )


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def bin_ratios(
    docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id", bins: int = BINS, most: int = 20_000
) -> list[float]:
    """Log ratio of trusted to raw probability for every bin.

    The raw side counts all of ``docs``.  The trusted side counts at most
    ``most`` of the documents whose keys ``trusted`` lists, chosen by a hash of
    the key, so that the list can be sent to every task.  Add-one smoothing.
    """
    names = trusted.select(F.col(key).alias("_key")).where("_key is not null").distinct()
    names = names.orderBy(F.xxhash64("_key"), "_key").limit(most).withColumn("_trusted", F.lit(1))
    words = words_between(F.col(text), WHITE_SPACE)
    counted = (
        docs.select(F.col(key).alias("_key"), bind(words, lambda w: word_bins(w, bins)).alias("_bins"))
        .join(F.broadcast(names), "_key", "left")
        .select("_trusted", F.explode("_bins").alias("bin"))
        .groupBy("bin")
        .agg(F.count("*").alias("raw"), F.count("_trusted").alias("trusted"))
        .collect()
    )
    # The raw counts are scaled to the size of the trusted side before smoothing, so a bin with its fair share scores 0 in any corpus.
    scale = sum(r["trusted"] for r in counted) / max(1, sum(r["raw"] for r in counted))
    ratios = [0.0] * bins
    for r in counted:
        ratios[r["bin"]] = round(math.log((r["trusted"] + 1) / (r["raw"] * scale + 1)), 5)
    return ratios


def judge_quality(
    docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = -0.2, bins: int = BINS
) -> DataFrame:
    """Add a ``quality`` struct to every document: counters, ``score``, ``failed`` and ``kept``.

    ``failed`` marks texts under 50 words and texts that mostly repeat
    themselves.  ``kept`` needs that rule passed and a score of ``threshold``
    or more.  Null and empty texts have no words and fail; equal rows get equal
    verdicts.  With no trusted documents all ratios are flat and only the
    counters decide.  A column named ``quality`` is replaced.
    """
    ratios = literal_array(bin_ratios(docs, trusted, text, key, bins), "float")
    whole = F.coalesce(F.col(text), F.lit(""))

    def measured(words: Column) -> Column:
        score = bind(
            word_bins(words, bins),
            lambda b: F.aggregate(b, F.lit(0.0), lambda total, x: total + F.get(ratios, x)) / F.greatest(F.size(b), F.lit(1)),
        )
        counters = F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            score.alias("score"),
        )
        return bind(counters, judged)

    def judged(c: Column) -> Column:
        failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
        return F.struct(
            *[c[name].alias(name) for name in ("n_words", "word_chars", "n_repeat_words", "score")],
            failed.alias("failed"),
            (~failed & (c["score"] >= threshold)).alias("kept"),
        )

    plain = whole
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    # The verdict is made in one bound expression, so a filter on it reads each text's words once.
    return docs.withColumn("quality", bind(words_between(whole, WHITE_SPACE), measured)).withColumn(
        "quality",
        F.struct(
            "quality.n_words",
            "quality.word_chars",
            (F.char_length(whole) - F.char_length(plain)).cast("long").alias("n_symbols"),
            repeated_lines(whole).alias("n_dup_lines"),
            "quality.n_repeat_words",
            "quality.score",
            "quality.failed",
            "quality.kept",
        ),
    )


def trusted_labels(spark: SparkSession, base: str) -> DataFrame:
    """Documents that people marked as good and not toxic."""
    return spark.read.parquet(f"{base}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counters, score and verdict of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    q = judge_quality(docs, trusted_labels(spark, base))
    return q.select(
        "doc_id",
        "quality.n_words",
        "quality.word_chars",
        "quality.n_symbols",
        "quality.n_dup_lines",
        "quality.n_repeat_words",
        F.col("quality.failed").alias("base_failed"),
        "quality.kept",
        "quality.score",
    )
