"""Items that share the most members, such as products with the same buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoframe.operators.ranking import top_n
from chronoframe.session import bounded_broadcast, materialize


def most_shared(links: DataFrame, item: str, member: str, n: int, wide: int = 1000) -> DataFrame:
    """For each item the ``n`` others with the most members in common: ``item``, ``rank``, ``other``, ``shared``.

    ``links`` names the members of every item; repeated links count once, and
    links without an item or a member are left out.  Ties go to the smaller
    other item.

    Members of at most ``wide`` items are counted pair by pair.  A crawler that
    bought half the shop would make far too many pairs, so members of more
    items are counted by kinds: items with exactly the same wide members are
    one kind, and differ only in their ids.  Only kinds are paired, and of each
    kind only the ``n + 1`` smallest ids can enter a ranking.
    """
    links = materialize(
        links.select(F.col(item).alias("item"), F.col(member).alias("member")).dropna().distinct()
    )
    busy = bounded_broadcast(links.groupBy("member").count().where(F.col("count") > wide).select("member"))

    narrow = links.join(busy, "member", "left_anti")
    pairs = (
        narrow.join(narrow.withColumnRenamed("item", "other"), "member")
        .where("item < other")
        .groupBy("item", "other")
        .agg(F.count(F.lit(1)).alias("shared"))
    )

    crowd = links.join(busy, "member", "left_semi")
    # Two 64-bit sums over the wide members stand for the set of them.
    kind = F.struct(F.bit_xor(F.xxhash64("member")), F.bit_xor(F.xxhash64(F.lit(1), "member")))
    kinds = materialize(crowd.groupBy("item").agg(kind.alias("kind")))
    holders = crowd.join(kinds, "item").select("kind", "member").distinct()
    overlaps = materialize(
        holders.join(holders.withColumnRenamed("kind", "other_kind"), "member")
        .groupBy("kind", "other_kind")
        .agg(F.count(F.lit(1)).alias("overlap"))
    )

    others = kinds.select(F.col("item").alias("other"), F.col("kind").alias("other_kind"))
    counted = (
        pairs.join(kinds, "item", "left")
        .join(others, "other", "left")
        .join(overlaps, ["kind", "other_kind"], "left")
        .withColumn("shared", F.col("shared") + F.coalesce("overlap", F.lit(0)))
        .select(
            F.explode(F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))).alias("pair"),
            "shared",
        )
        .select("pair.*", "shared")
    )
    smallest = top_n(others, ["other_kind"], [F.col("other")], n + 1)
    by_shared = [F.col("shared").desc(), F.col("other")]
    by_kind = top_n(
        overlaps.join(smallest.drop("rank"), "other_kind").select("kind", "other", F.col("overlap").alias("shared")),
        ["kind"], by_shared, n + 1,
    )
    candidates = kinds.join(by_kind, "kind").where("item <> other").select("item", "other", "shared")

    # A pair may stand here twice, once without its narrow members; twice as many rows surely hold n pairs.
    best = top_n(counted.unionByName(candidates), ["item"], by_shared, 2 * n)
    best = best.groupBy("item", "other").agg(F.max("shared").alias("shared"))
    return top_n(best, ["item"], by_shared, n).select("item", "rank", "other", "shared")
