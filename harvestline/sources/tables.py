"""Typed reads of stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.schemas import PRICES_SCHEMA


class MissingColumnsError(ValueError):
    """A stored table lacks columns the pipeline needs."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_prices(prices: DataFrame) -> DataFrame:
    """Check and type the 16 columns of raw price quotes.

    Columns are bound by name, never by position, and cast to the declared
    types; extra columns are dropped. A missing column raises
    ``MissingColumnsError`` before any job runs.
    """
    missing = [f.name for f in PRICES_SCHEMA.fields if f.name not in prices.columns]
    if missing:
        raise MissingColumnsError(f"price quotes lack columns: {', '.join(missing)}")
    return prices.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICES_SCHEMA.fields]
    )


def read_market_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read raw quotes stored as Parquet at ``path``, checked and typed."""
    return conform_prices(spark.read.parquet(path))


INPUT_TABLES = ("market_prices", "weather_responses", "cpi_responses", "price_feed_lines")


def register_views(spark: SparkSession, data_dir: str, extra: dict[str, DataFrame] | None = None) -> list[str]:
    """Make the input tables under ``data_dir`` (and any ``extra`` DataFrames) queryable by name.

    Registers session temporary views, so ``spark.sql`` can join stored tables
    with derived ones such as the mart. Returns the registered names.
    """
    names = []
    for name in INPUT_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        names.append(name)
    for name, df in (extra or {}).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
