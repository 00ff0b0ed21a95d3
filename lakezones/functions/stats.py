"""Aggregate expressions shared by the delay reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 (ANSI mode raises on division by zero)."""
    return F.when(den > 0, num.cast("double") / den)


def sum_or_zero(col: str | Column) -> Column:
    """Sum of non-null values, 0.0 when there are none."""
    return F.coalesce(F.sum(col).cast("double"), F.lit(0.0))
