"""Array column functions with SQL array semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_all(xs: Column, ys: Column) -> Column:
    """``xs @> ys``: every element of ``ys`` is in ``xs``; order and repeats ignored.

    NULL when ``xs`` is NULL.
    """
    return F.when(xs.isNotNull(), F.forall(ys, lambda y: F.coalesce(F.array_contains(xs, y), F.lit(False))))


def any_equals(xs: Column, value) -> Column:
    """``value = ANY(xs)``; NULL for a NULL array."""
    return F.array_contains(xs, value)


def sorted_set(values: Column) -> Column:
    """Aggregate: the distinct non-NULL values of a group, sorted by code point."""
    return F.array_sort(F.collect_set(values))


def as_text(xs: Column) -> Column:
    """The SQL text form of an array, ``{a,b}``."""
    return F.concat(F.lit("{"), F.array_join(xs, ","), F.lit("}"))
