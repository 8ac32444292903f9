"""Columns computed in Python, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame


def with_arrow_columns(
    df: DataFrame, given: list[Column], new: dict[str, str], compute: Callable[..., list[pa.Array]], rows: int = 256
) -> DataFrame:
    """Add columns ``new`` (name to type) that ``compute`` makes from the Arrow arrays of ``given``.

    It gets ``rows`` rows at a time, which bounds what a task holds, and runs
    once for them, however often the new columns are used later.  All
    other columns pass through; those with the names of new ones are replaced.
    """
    kept = [c for c in df.columns if c not in new]
    source = df.select(*[df[c] for c in kept], *[c.alias(f"_given_{i}") for i, c in enumerate(given)])
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(kept).schema]
    schema = ", ".join(types + [f"`{n}` {t}" for n, t in new.items()])
    names = kept + list(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                columns = batch.slice(at, rows).columns
                yield pa.RecordBatch.from_arrays([*columns[: len(kept)], *compute(*columns[len(kept) :])], names)

    return source.mapInArrow(run, schema)


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow array of lists."""
    offsets = np.cumsum([0, *map(len, parts)])
    values = np.concatenate(parts) if parts else np.array([], np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def lists(array: pa.Array) -> Iterator[np.ndarray]:
    """The lists of an Arrow array of numbers, none of them null."""
    bounds = array.offsets.to_numpy()
    values = array.values.to_numpy(zero_copy_only=False)
    return (values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
