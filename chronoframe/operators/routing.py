"""Per-row transforms: routing, side outputs, flat maps, redistribution, iteration.

Routing is a column, not a set of separate scans: one pass tags every row
with its route, and each output is a filter on that tag, so writing all
outputs reads the input once (``partitionBy("route")`` or one
``foreachBatch``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoframe.session import materialize


def route(df: DataFrame, cases: Sequence[tuple[str, Column]], default: str, name: str = "route") -> DataFrame:
    """Tag each row with the first matching route, or ``default``; null predicates do not match."""
    expr = None
    for label, predicate in cases:
        expr = (F.when(predicate, F.lit(label)) if expr is None else expr.when(predicate, F.lit(label)))
    return df.withColumn(name, F.lit(default) if expr is None else expr.otherwise(F.lit(default)))


def route_outputs(routed: DataFrame, labels: Iterable[str], name: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route label."""
    return {label: routed.where(F.col(name) == label).drop(name) for label in labels}


def write_routes(routed: DataFrame, path: str, name: str = "route") -> None:
    """Write every route as its own folder in one pass over the input."""
    routed.write.mode("errorifexists").partitionBy(name).parquet(path)


def tap(df: DataFrame, predicate: Column, *extra: Column) -> tuple[DataFrame, DataFrame]:
    """Pass every row through unchanged and also emit a side row for rows matching ``predicate``."""
    return df, df.where(predicate).select(*extra)


def split_by_filters(df: DataFrame, branches: Sequence[tuple[str, Column]], name: str = "branch") -> DataFrame:
    """Independent filters on one input: a row appears once per branch it matches."""
    tagged = df.withColumn(
        "_branches",
        F.filter(F.array(*[F.when(p, F.lit(label)) for label, p in branches]), lambda x: x.isNotNull()),
    )
    return tagged.select(F.explode("_branches").alias(name), *df.columns)


def filter_with(df: DataFrame, predicate: Column | Callable[[DataFrame], Column]) -> DataFrame:
    """Keep rows matching a user predicate: a ``Column`` or a callable returning one.

    Callables include named functions, parameterised predicate objects
    (classes with ``__call__``) and inline lambdas; all compile to a column
    expression, so the filter stays in the JVM and is pushed into the scan.
    """
    return df.where(predicate(df) if callable(predicate) and not isinstance(predicate, Column) else predicate)


def redistribute(df: DataFrame, how: str, n: int, by: str | Column | None = None) -> DataFrame:
    """Spread rows over ``n`` partitions: ``hash`` by key, ``random``, ``round_robin``, ``single`` or ``custom``.

    ``custom`` takes ``by`` as an integer partition-id expression.  ``random``
    uses a hash of the whole row, so a retried task sends every row to the
    same partition again.
    """
    if how == "hash":
        return df.repartition(n, by)
    if how == "random":
        return df.repartition(n, F.xxhash64(*df.columns))
    if how == "round_robin":
        return df.repartition(n)
    if how == "single":
        return df.repartition(1)
    if how == "custom":
        return df.repartitionById(n, by)
    raise ValueError(f"unknown distribution {how!r}")


def iterate(
    seeds: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    keep: Callable[[DataFrame], Column],
    round_col: str = "round",
) -> DataFrame:
    """Feed rows back through ``step`` while ``keep`` holds; return every fed-back row.

    Each round runs on the distributed frontier and is checkpointed, so the
    lineage stays one round long; the loop ends when a round keeps no row.
    Rows that fail ``keep`` leave the loop and are not returned.
    """
    frontier = seeds
    rounds = []
    r = 0
    while True:
        r += 1
        nxt = step(frontier)
        nxt = materialize(nxt.where(keep(nxt)).withColumn(round_col, F.lit(r)))
        if nxt.isEmpty():
            break
        rounds.append(nxt)
        frontier = nxt.drop(round_col)
    if not rounds:
        return seeds.limit(0).withColumn(round_col, F.lit(0))
    return reduce(DataFrame.unionByName, rounds)


def map_with_setup(
    df: DataFrame,
    open_fn: Callable[[int], object],
    fn: Callable[[object, object, int], object],
    close_fn: Callable[[object], None],
    schema: str,
) -> DataFrame:
    """Map Arrow batches with per-task set-up and tear-down and the task index.

    ``open_fn(task_index)`` runs once per task before the first batch and
    returns a resource; ``fn(resource, batch, task_index)`` maps each pandas
    batch; ``close_fn(resource)`` runs after the last batch, also on failure.
    """

    def run(batches: Iterator) -> Iterator:
        from pyspark import TaskContext

        index = TaskContext.get().partitionId()
        resource = open_fn(index)
        try:
            for batch in batches:
                yield fn(resource, batch, index)
        finally:
            close_fn(resource)

    return df.mapInPandas(run, schema)
