"""Aggregate helpers that keep NaN out of order statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_nan(x: Column) -> Column:
    """NULL for NaN, so that aggregates skip it (Spark orders NaN last)."""
    return F.nanvl(x, F.lit(None).cast("double"))


def exact_median(x: Column) -> Column:
    """Exact median; even counts average the two middle values."""
    return F.median(x)


def median_where(x: Column, cond: Column) -> Column:
    return F.median(F.when(cond, x))
