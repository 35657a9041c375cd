"""Array helpers for cases where Spark's built-in functions pad, fail or remove too many elements.

Indexes are zero-based, null elements are preserved, and a null array returns null.
"""

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def index_of(items: Column, value: Any) -> Column:
    """Return the index of the first element equal to ``value``, or -1 if not found."""
    return (F.array_position(items, value) - 1).cast("int")


def count_of(items: Column, value: Any) -> Column:
    """Count the elements equal to ``value``."""
    return F.array_size(items) - F.array_size(F.array_remove(items, value))


def insert_at(items: Column, position: int, value: Any) -> Column:
    """Insert ``value`` at ``position``, or append it if the array is too short."""
    if position < 0:
        raise ValueError("The position must not be negative")
    return F.array_insert(
        items, F.least(F.lit(position), F.array_size(items)) + 1, F.lit(value)
    )


def take_first(items: Column, count: Column | int) -> Column:
    """Return the first ``count`` elements."""
    return F.slice(items, 1, count)


def pop_last(items: Column) -> tuple[Column, Column]:
    """Return ``(remaining elements, last element)``. An empty array returns an empty array and null."""
    return take_first(
        items, F.greatest(F.array_size(items) - 1, F.lit(0))
    ), F.try_element_at(items, F.lit(-1))


def remove_first(items: Column, value: Any) -> Column:
    """Remove only the first occurrence of ``value``, if present."""
    position = index_of(items, value)
    remaining = F.concat(
        take_first(items, position), F.slice(items, position + 2, F.array_size(items))
    )
    return F.when(position >= 0, remaining).otherwise(items)


def chunk_array(items: Column, chunk_size: int) -> Column:
    """Split an array into subarrays of ``chunk_size`` elements. The last chunk may be shorter."""
    size = F.array_size(items)
    offsets = F.sequence(F.lit(0), size, F.lit(chunk_size))
    return F.transform(
        F.filter(offsets, lambda i: i < size),
        lambda i: F.slice(items, i + 1, chunk_size),
    )
