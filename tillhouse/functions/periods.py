"""Predicates for validity periods ``[effective_from, effective_to)``, where a null end means open-ended."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ends_after(end: Column, timestamp: Column) -> Column:
    """Return true where ``end`` is null (open-ended) or strictly after ``timestamp``."""
    return end.isNull() | (end > timestamp)


def period_contains(
    timestamp: Column, start_col: str = "effective_from", end_col: str = "effective_to"
) -> Column:
    """Return true where ``timestamp`` falls within ``[start_col, end_col)``."""
    return (F.col(start_col) <= timestamp) & ends_after(F.col(end_col), timestamp)


def is_positive_period() -> Column:
    """Return true where the validity period is open-ended or ends after it starts."""
    return F.expr("effective_to is null or effective_to > effective_from")
