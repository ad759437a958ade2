"""Cleaning rules for raw quotes: one price type, seven columns, per-kg prices.

All of these are narrow transformations (no shuffle); Catalyst pushes the
price-type filter and the column selection into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.functions import per_kg_price

CLEAN_COLUMNS = ["region", "commodity", "date", "pricetype", "priceflag", "unit", "price"]


def project_prices(prices: DataFrame) -> DataFrame:
    """Keep the seven columns the analysis uses; ``admin1`` becomes ``region``."""
    return prices.select(
        F.col("admin1").alias("region"),
        "commodity", "date", "pricetype", "priceflag", "unit", "price",
    )


def filter_pricetype(prices: DataFrame, pricetype: str = "Wholesale") -> DataFrame:
    """Keep quotes whose ``pricetype`` equals the value exactly.

    Case and white space matter and NULL never matches. ``priceflag`` is
    deliberately not filtered, so estimated and observed quotes both stay.
    """
    return prices.where(F.col("pricetype") == F.lit(pricetype))


def price_per_kg(prices: DataFrame) -> DataFrame:
    """Add ``price_per_kg`` to every quote; rows without a weight unit get NULL."""
    return prices.withColumn("price_per_kg", per_kg_price(F.col("price"), F.col("unit")))


def drop_incomplete(table: DataFrame, columns: Sequence[str] = ("price_per_kg",)) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``; repeats are kept."""
    return table.dropna(how="any", subset=list(columns))


def prices_clean(prices: DataFrame, pricetype: str = "Wholesale") -> DataFrame:
    """Wholesale quotes, seven columns and a per-kg price.

    Rows whose unit is not a readable weight stay, with NULL ``price_per_kg``,
    so they can still be audited.
    """
    return (
        filter_pricetype(prices, pricetype)
        .transform(project_prices)
        .transform(price_per_kg)
    )
