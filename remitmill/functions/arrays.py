"""Helpers for Spark's higher-order array functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An expression used inside an array lambda is re-evaluated for every element.
    Binding it first keeps the cost linear in the document length.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def let_all(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Bind multiple values with ``let``, evaluating them in order."""
    if not values:
        return body()
    return let(
        values[0], lambda first: let_all(values[1:], lambda *rest: body(first, *rest))
    )


def find_first(array: Column, predicate: Callable[..., Column]) -> Column:
    """Return the first element that matches the predicate, or null if none does."""
    return F.get(F.filter(array, predicate), 0)


def build_key_index(keys: Column) -> Column:
    """Join an array of integer keys into a comma-separated index for ``lookup_by_key``."""
    return F.array_join(keys.cast("array<string>"), ",", "")


def lookup_by_key(key: Column, index: Column, values: Column) -> Column:
    """Return the value at the key's first position in the index, or null if the key is missing.

    Uses ``find_in_set`` because ``array_position`` is much slower inside a lambda.
    """
    return F.get(values, F.find_in_set(key.cast("string"), index) - 1)


def size_or_zero(array: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(array), F.lit(0))


def drop_first(array: Column) -> Column:
    """Return the array without its first element."""
    return F.filter(array, lambda _, position: position > 0)


def map_segments(
    array: Column, start_offsets: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, segment)`` to each slice from one start offset to the next, or to the end of the array."""

    def map_segment(offsets: Column, i: Column) -> Column:
        start = offsets[i]
        end = F.coalesce(F.get(offsets, i + 1), F.size(array))
        return func(start, F.slice(array, start + 1, end - start))

    return let(
        start_offsets,
        lambda offsets: F.transform(offsets, lambda _, i: map_segment(offsets, i)),
    )


def sequence_up_to(count: Column) -> Column:
    """Return the array 1, 2, ..., ``count``, or null if ``count`` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(1), count))
