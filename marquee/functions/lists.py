"""Comma-joined list columns (genres, professions, person and title ids).

The catalogue stores lists as text such as ``nm1,nm2``.  These helpers turn
them into arrays with Spark's own ``split`` so the work stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entries(col: Column | str) -> Column:
    """Array of the comma-separated pieces; NULL text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, ",")


def entry_count(col: Column | str) -> Column:
    """Number of comma-separated pieces, repeats counted; NULL for NULL text."""
    return F.size(entries(col))


def has_entry(col: Column | str, value: str) -> Column:
    """True when one whole entry equals ``value`` (``nm1`` does not match ``nm12``)."""
    return F.array_contains(entries(col), value)


def nonempty_entries(col: Column | str) -> Column:
    """The pieces with empty ones removed."""
    return F.filter(entries(col), lambda x: x != F.lit(""))


def sublists(column: str) -> Column:
    """Every selection of a list's entries in their order, 2 ** size of them with the empty one; for short lists of long."""
    return F.aggregate(column, F.array(F.array().cast("array<bigint>")), lambda found, entry: F.concat(
        found, F.transform(found, lambda some: F.concat(some, F.array(entry)))))
