"""Find credentials in texts, alone or as parts that belong together.

Strong patterns are reported wherever they match.  Weak ones (an account name,
a random-looking string, a service address) prove nothing alone.  They are
reported only when a complementary part is near, with a short stretch of text
between the two at most: a name or address needs a secret, and a lone random
string needs a name or an address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.llm.expressions import bind, running, running_sums


@dataclass(frozen=True)
class Pattern:
    """``role``: identifier, secret or endpoint; ``value`` names the group that needs ``least`` characters."""

    kind: str
    regex: str
    role: str
    value: int = 0
    least: int = 1


STRONG = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret", 2, 8),
    Pattern("access", r"AKIA[A-Z0-9]+", "identifier", 0, 16),
    Pattern("hex", r"[0-9a-f]{32,}+", "secret"),
)
WEAK = (
    Pattern("account", r"""(?i)\b(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+""", "identifier"),
    Pattern("endpoint", r"""\b(?:jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp|ftp|https?)://[^\s"'<>]+""", "endpoint"),
    Pattern("random", r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}+", "secret"),
)


def _matches(text: Column, pattern: Pattern, order: int) -> Column:
    """Non-overlapping matches as (start, order, end), in code points."""
    empty = F.array().cast("array<struct<start:bigint,order:int,end:bigint>>")

    def located(found: Column) -> Column:
        # What lies between two matches tells where the next one starts.
        between = F.transform(F.split(text, pattern.regex), F.char_length)
        length = F.transform(found, F.char_length)
        steps = bind(length, lambda n: F.zip_with(between, n, lambda a, b: a + F.coalesce(b, F.lit(0))))
        values = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.value)) if pattern.value else found
        ends = bind(steps, lambda s: F.zip_with(running_sums(s), s, lambda a, b: a + b))
        spans = bind(
            F.arrays_zip(ends.alias("end"), length.alias("length"), values.alias("value")),
            lambda z: F.transform(
                F.filter(z, lambda m: F.char_length(m["value"]) >= pattern.least),
                lambda m: F.struct((m["end"] - m["length"]).alias("start"), F.lit(order).alias("order"), m["end"].alias("end")),
            ),
        )
        return spans

    return bind(
        F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, empty).otherwise(located(found)),
    )


def _linked(spans: Column, patterns: tuple[Pattern, ...], strong: int, scope: int) -> Column:
    """Strong spans, and weak ones with a complementary part at most ``scope`` characters away.

    ``spans`` are in order of their starts.  Of the parts that start before a
    span, the one that reaches furthest is nearest; of those after it, the first.
    """
    secrets = [i for i, p in enumerate(patterns) if p.role == "secret"]
    none = F.lit(None).cast("long")

    def reach(secret: bool) -> Column:
        ends = F.transform(spans, lambda s: F.when(s["order"].isin(secrets) == secret, s["end"]))
        return running(ends, none, lambda a, x: F.greatest(a, x))

    def following(secret: bool) -> Column:
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["order"].isin(secrets) == secret, s["start"]))
        return F.reverse(running(starts, none, lambda a, x: F.least(a, x)))

    def chosen(near: Column) -> Column:
        def meets(s: Column, i: Column, kind: str) -> Column:
            before = s["start"] - F.get(near[f"{kind}_before"], i) <= scope
            after = F.get(near[f"{kind}_after"], i) - s["end"] <= scope
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return F.filter(
            spans,
            lambda s, i: (s["order"] < strong)
            | F.when(s["order"].isin(secrets), meets(s, i, "partner")).otherwise(meets(s, i, "secret")),
        )

    near = F.struct(
        reach(True).alias("secret_before"),
        following(True).alias("secret_after"),
        reach(False).alias("partner_before"),
        following(False).alias("partner_after"),
    )
    # Without a weak span there is nothing to link.
    return F.when(F.exists(spans, lambda s: s["order"] >= strong), bind(near, chosen)).otherwise(spans)


def find_secrets(
    docs: DataFrame, text: str = "text", strong: tuple[Pattern, ...] = STRONG, weak: tuple[Pattern, ...] = WEAK, scope: int = 400
) -> DataFrame:
    """Add ``secrets`` to every document: spans with ``kind``, ``start`` and ``end`` in code points, in order.

    ``scope`` is the longest gap between parts that belong together.  Null and
    empty texts have none.  Spans of different kinds may overlap.
    Equal rows get equal spans; a column named ``secrets`` is replaced.
    """
    patterns = tuple(strong) + tuple(weak)
    whole = F.coalesce(F.col(text), F.lit(""))
    kinds = F.array(*[F.lit(p.kind) for p in patterns])
    spans = F.array_sort(F.concat(*[_matches(whole, p, i) for i, p in enumerate(patterns)]))
    named = bind(
        spans,
        lambda s: F.transform(
            F.when(F.size(s) == 0, s).otherwise(_linked(s, patterns, len(strong), scope)),
            lambda x: F.struct(F.get(kinds, x["order"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end")),
        ),
    )
    return docs.withColumn("secrets", named)


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every stretch that ``spans`` cover replaced by ``mark``; null stays null."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("done"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, (so_far["done"] + 1).cast("int"), (span["start"] - so_far["done"]).cast("int"))
        return (
            F.when(span["end"] <= so_far["done"], so_far)
            .when(
                (span["start"] < so_far["done"]) & (so_far["done"] > 0),
                F.struct(so_far["out"].alias("out"), span["end"].alias("done")),
            )
            .otherwise(F.struct(F.concat(so_far["out"], gap, F.lit(mark)).alias("out"), span["end"].alias("done")))
        )

    rest = F.char_length(text)
    replaced = F.aggregate(
        spans, start, step, lambda s: F.concat(s["out"], F.substring(text, (s["done"] + 1).cast("int"), rest))
    )
    return F.when(F.size(spans) == 0, text).otherwise(replaced)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials of every document: counts of the strong kinds, and all spans."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("secrets", lambda s: s["kind"].isin([p.kind for p in STRONG]))
    return find_secrets(docs).select(
        "doc_id",
        *[count(p.kind) for p in STRONG],
        F.sha2(joined(strong), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
