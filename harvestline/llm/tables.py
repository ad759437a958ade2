"""Stored intermediate tables and joins with tables of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a table of a few short columns is sent to every executor (some 10 MB).
SMALL_ROWS = 200_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder once and go on from there."""
    return df.checkpoint()


def join_stored(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join with a stored table: broadcast if its rows are few, else by shuffling both sides."""
    return left.join(F.broadcast(right) if right.count() <= SMALL_ROWS else right, on, how)
