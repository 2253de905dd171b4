"""Expressions shared by several queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(col: str | Column, scale: int = 4) -> Column:
    """Mean of a one-decimal rating column, summed exactly.

    Summing doubles gives answers that depend on the order rows are added
    in, which changes with partitioning.  Summing as a decimal and dividing
    once makes the mean the same on any cluster layout.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.sum(c.cast(f"decimal(12,{scale})")).cast("double")
            / F.count(c)).cast("double")


def mean_or_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) > 0, exact_mean(c))
