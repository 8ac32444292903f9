"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column that a lambda mentions may be inlined into it and computed anew
    for every array element; a bound value is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words_between(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between matches of ``separators``; null counts as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def running(values: Column, start: Column, merge: Callable[[Column, Column], Column], block: int = 128) -> Column:
    """``merge`` of the elements before each position, with work far below the square of the length.

    ``merge`` is associative and leaves ``start`` without effect.  Elements are
    merged inside blocks, and a second level merges whole blocks.
    """

    def total(part: Column) -> Column:
        return F.aggregate(part, start, lambda a, x: merge(a, x))

    def inside(v: Column) -> Column:
        whole = F.transform(
            F.sequence(F.lit(0), F.floor(F.size(v) / block).cast("int")),
            lambda b: total(F.slice(v, b * block + 1, F.lit(block))),
        )
        before = bind(whole, lambda w: F.transform(w, lambda _, b: total(F.slice(w, F.lit(1), b))))
        return bind(
            before,
            lambda p: F.transform(
                v,
                lambda _, i: merge(
                    F.get(p, F.floor(i / block).cast("int")), total(F.slice(v, i - i % block + 1, i % block))
                ),
            ),
        )

    return bind(values, inside)


def running_sums(values: Column, block: int = 128) -> Column:
    """Sums of the elements before each position."""
    return running(F.transform(values, lambda x: x.cast("long")), F.lit(0).cast("long"), lambda a, x: a + x, block)


def literal_array(values: Sequence[float], kind: str) -> Column:
    """A constant array of numbers, sent as one text and parsed once when the query is planned."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")
