"""Guarded arithmetic: never infinite, never an error under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is NULL or 0."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0)))


def pct_change(current: Column, previous: Column) -> Column:
    """Percentage change ``(current - previous) / previous * 100``.

    NULL when ``previous`` is NULL or 0.
    """
    return safe_ratio(current - previous, previous) * F.lit(100.0)


def deflate(nominal: Column, index: Column) -> Column:
    """Inflation-adjusted value ``nominal / (index / 100)``, with no rebasing.

    NULL when the index is NULL or 0.
    """
    return safe_ratio(nominal, index / F.lit(100.0))
