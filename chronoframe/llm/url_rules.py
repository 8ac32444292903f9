"""Filter URLs by written rules and by association rules mined from the URLs those decide.

A URL is split into tokens (labels of the host, parts of the path, names of
query fields).  FP-growth finds token combinations that go with one verdict
among labelled URLs.  Rules that are rare, unsure or no surer than a shorter
one are dropped.  The rest are filed under one of their tokens, so that a URL
is held only against rules that share a token with it.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.llm.expressions import ascii_lower, bind

ALLOW, BLOCK = "allow", "block"

#: Written rules: (host, path prefix, verdict).  A host includes its subdomains.
SITE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, with A to Z in lower case."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Distinct features of a URL: ``h:`` host parts, ``p:`` path parts, ``q:`` query names; digits become ``0``."""

    def parts(prefix: str, text: Column, separators: str) -> Column:
        pieces = F.array_remove(F.split(F.regexp_replace(text, "[0-9]+", "0"), separators), "")
        return F.transform(pieces, lambda x: F.concat(F.lit(prefix), x))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    return F.array_distinct(
        F.concat(
            parts("h:", url_host(url), r"[.\-]+"),
            parts("p:", url_path(url), r"[/._\-]+"),
            parts("q:", F.regexp_replace(query, "=[^&]*", ""), "&+"),
        )
    )


def written_rule(host: Column, path: Column, rules=SITE_RULES) -> Column:
    """The longest written rule that fits, as (rule, verdict); null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def twin_tokens(labelled: DataFrame, least: float) -> dict[str, list[str]]:
    """Tokens that ``least`` or more URLs hold and that always occur together, by the first of them.

    There are no more of them than tokens in a URL, divided by the mining's support.
    """
    urls = F.xxhash64(F.array_sort("tokens")).cast("decimal(38,0)")
    tokens = labelled.select(F.explode("tokens").alias("token"), urls.alias("urls"))
    common = tokens.groupBy("token").agg(F.count("*").alias("n"), F.sum("urls").alias("urls")).where(F.col("n") >= least)
    twins = common.groupBy("n", "urls").agg(F.sort_array(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    return {r["tokens"][0]: r["tokens"] for r in twins.collect()}


def mine_rules(
    labelled: DataFrame, support: float = 0.002, confidence: float = 0.9, least: int = 3
) -> list[tuple[frozenset[str], str, float]]:
    """Token combinations that decide a verdict: (tokens, verdict, confidence).

    ``labelled`` has ``tokens`` and ``verdict``.  ``support`` bounds the number
    of results: each covers that share of all labelled URLs, and ``least`` of
    them.  Equal URLs count as often as they occur.

    Tokens that always occur together are mined as one, else a single long
    address would have a combination for each subset of its words.  Each of
    them then stands in a rule of its own.
    """
    total = labelled.count()
    if not total:
        return []
    support = min(1.0, max(support, least / total))
    twins = twin_tokens(labelled, support * total)
    others = [t for tokens in twins.values() for t in tokens[1:]]
    tokens = F.array_except("tokens", F.lit(others)) if others else F.col("tokens")
    baskets = labelled.select(F.array_append(tokens, F.concat(F.lit("="), "verdict")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    sure = rules.where(F.col("consequent")[0].startswith("=")).collect()
    kept: list[tuple[frozenset[str], str, float]] = []
    for r in sorted(sure, key=lambda r: (len(r["antecedent"]), -r["confidence"], sorted(r["antecedent"]))):
        tokens, verdict = frozenset(r["antecedent"]), r["consequent"][0][1:]
        if not any(t <= tokens and v == verdict and c >= r["confidence"] for t, v, c in kept):
            kept.append((tokens, verdict, r["confidence"]))
    return [(frozenset(t), verdict, sure) for tokens, verdict, sure in kept for t in product(*(twins.get(t, [t]) for t in sorted(tokens)))]


def mined_verdict(tokens: Column, rules: list[tuple[frozenset[str], str, float]], default: str = ALLOW) -> Column:
    """The verdict of the surest mined rule whose tokens all stand in the URL; ``block`` wins a tie."""
    if not rules:
        return F.lit(default)
    index: dict[str, list[Column]] = {}
    for words, verdict, confidence in rules:
        entry = F.struct(
            F.lit(float(confidence)).alias("confidence"),
            F.lit(verdict).alias("verdict"),
            F.array(*[F.lit(w) for w in sorted(words)]).alias("tokens"),
        )
        index.setdefault(min(words, key=lambda w: (sum(w in r[0] for r in rules), w)), []).append(entry)
    filed = F.create_map(*[c for token, entries in sorted(index.items()) for c in (F.lit(token), F.array(*entries))])
    return bind(
        tokens,
        lambda mine: F.coalesce(
            F.array_max(
                F.filter(
                    F.flatten(F.filter(F.transform(mine, lambda t: filed[t]), lambda r: r.isNotNull())),
                    lambda r: F.size(F.array_except(r["tokens"], mine)) == 0,
                )
            )["verdict"],
            F.lit(default),
        ),
    )


def filter_urls(pages: DataFrame, url: str = "url", rules=SITE_RULES, support: float = 0.002, confidence: float = 0.9) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    A written rule decides where one fits; its verdicts are the labels from
    which rules for all other URLs are mined.  Null URLs and those without
    ``://`` have an empty host and path and are allowed.  Equal rows get equal
    verdicts; existing columns with these names are replaced.
    """
    split = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    split = split.withColumn("rule", written_rule(F.col("host"), F.col("path"), rules))
    labelled = split.where("rule is not null").select(url_tokens(F.col(url)).alias("tokens"), "rule.verdict")
    mined = mine_rules(labelled, support, confidence)
    return split.withColumn(
        "verdict", F.when(F.col("rule").isNull(), mined_verdict(url_tokens(F.col(url)), mined)).otherwise(F.col("rule.verdict"))
    ).withColumn("rule", F.col("rule.rule"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, written rule and verdict of every page."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
