"""Normalising codes and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_code(col: str | Column) -> Column:
    """Upper-cased and trimmed; null when null or empty after trimming."""
    c = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c != "", c)


def month_text(date_col: str | Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM")


def partition_value(col: str | Column) -> Column:
    """A string key as a partitioned write stores it: empty and null share one (null) partition."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)
