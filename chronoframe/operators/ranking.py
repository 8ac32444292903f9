"""Top-N per group.

``row_number() <= n`` lets Spark plan a partial ``WindowGroupLimit`` before
the shuffle, so each task ships at most ``n`` rows per group and a group with
a huge number of candidates never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """Keep ranks 1..n per ``group`` by ``order`` (ties must be broken by ``order``)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n).withColumn(
        rank_name, F.col(rank_name).cast("int")
    )


#: Counts that a ranking task holds at once; a bound on memory, not on groups.
CELLS = 2_000_000


def interval_top_n(
    intervals: DataFrame,
    group: Sequence[str],
    n: int,
    block: int,
    count_name: str = "cnt",
    rank_name: str = "rank",
    rows_per_task: int = 500_000,
) -> DataFrame:
    """Top ``n`` groups per window end, from weighted intervals of window ends.

    ``intervals`` has the ``group`` columns, ``m_from`` (inclusive),
    ``m_to`` (exclusive) and ``w``: the group gains ``w`` in every window
    whose end index lies in ``[m_from, m_to)``.  A hopping-window count is
    such a sum: a pane's partial count covers the ``size / slide`` windows
    containing the pane.

    Copying every pane partial into each of its windows grows the data by
    ``size / slide``.  Instead the window-end axis is cut into blocks of
    ``block`` ends, and each interval is clipped to the (at most two, when
    ``block`` is at least the interval length) blocks it touches.  A task
    notes where counts rise and fall, and running sums along the block give
    every group's count in every window.  A block with more than
    ``rows_per_task`` intervals is dealt by group to several tasks, and a
    last ranking of each task's best ``n`` picks the overall ones, which is
    exact because every group lives in one task.  Ranks order by count
    descending, then by the group columns ascending with nulls first.
    Returns ``m``, ``rank``, the group columns and ``count_name``.
    """
    names = list(group)
    b = F.col("_block")
    first = F.floor(F.col("m_from") / F.lit(block))
    last = F.floor((F.col("m_to") - F.lit(1)) / F.lit(block))
    blocks = F.explode(F.sequence(first, last)).alias("_block")
    # At most one row for every rows_per_task intervals, so it can be broadcast.
    busy = (
        intervals.select(blocks)
        .groupBy("_block")
        .agg(F.ceil(F.count(F.lit(1)) / rows_per_task).alias("_shards"))
        .where("_shards > 1")
    )
    clipped = (
        intervals.select("*", blocks)
        .join(F.broadcast(busy), "_block", "left")
        .select(
            "_block",
            F.pmod(F.xxhash64(*names), F.coalesce("_shards", F.lit(1))).alias("_shard"),
            *names,
            (F.greatest(F.col("m_from"), b * block) - b * block).alias("_from"),
            (F.least(F.col("m_to"), (b + 1) * block) - b * block).alias("_to"),
            F.col("w").cast("long").alias("w"),
        )
    )
    schema = StructType(
        [StructField("m", LongType())]
        + [StructField(name, intervals.schema[name].dataType) for name in names]
        + [StructField(count_name, LongType())]
    )

    def best(pdf):
        import numpy as np

        if names:
            pdf = pdf.sort_values(names, na_position="first")
            number = pdf.groupby(names, dropna=False, sort=False).ngroup().to_numpy()
        else:
            number = np.zeros(len(pdf), np.int64)
        starts = np.append(np.flatnonzero(np.diff(number, prepend=-1)), len(pdf))
        rise, fall, w = (pdf[c].to_numpy() for c in ("_from", "_to", "w"))
        ends = np.arange(block)
        counts, owners = np.zeros((0, block), np.int64), np.zeros((0, block), np.int64)
        step = max(1, CELLS // block)
        for at in range(0, len(starts) - 1, step):
            some = np.arange(at, min(at + step, len(starts) - 1))
            rows = slice(starts[at], starts[some[-1] + 1])
            change = np.zeros((len(some), block + 1), np.int64)
            np.add.at(change, (number[rows] - at, rise[rows]), w[rows])
            np.subtract.at(change, (number[rows] - at, fall[rows]), w[rows])
            # Earlier groups stand first, and argmax takes the first of equal counts.
            counts = np.concatenate([counts, np.cumsum(change[:, :-1], axis=1)])
            owners = np.concatenate([owners, np.broadcast_to(some[:, None], (len(some), block))])
            chosen = []
            for _ in range(min(n, len(counts))):
                top = counts.argmax(axis=0)
                chosen.append((counts[top, ends], owners[top, ends]))
                counts[top, ends] = -1
            counts, owners = (np.stack(x) for x in zip(*chosen))
        rank, end = np.nonzero(counts > 0)
        out = pdf[names].iloc[starts[owners[rank, end]]].reset_index(drop=True)
        out.insert(0, "m", int(pdf["_block"].iloc[0]) * block + end)
        out[count_name] = counts[rank, end]
        return out

    order = [F.col(count_name).desc()] + [F.col(g).asc_nulls_first() for g in names]
    # Few bytes mean much counting here, so Spark must not merge small partitions: a stated number is left alone.
    spark = intervals.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = clipped.repartition(tasks, "_block", "_shard").groupBy("_block", "_shard")
    ranked = top_n(dealt.applyInPandas(best, schema), ["m"], order, n, rank_name)
    return ranked.select("m", rank_name, *names, count_name)
