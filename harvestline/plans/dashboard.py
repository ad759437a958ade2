"""The one-series dashboard view: history and three-month forecast side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.operators.forecast import SeriesModels
from harvestline.operators.mart import region_month_mart


def series_forecast_view(prices: DataFrame, weather_responses: DataFrame, cpi_responses: DataFrame,
                         region: str, commodity: str) -> DataFrame:
    """History and forecast by month for one picked series, or nothing when it is too short.

    The pick is applied to the raw quotes, so Catalyst pushes it into the
    Parquet scan and only that series is read. No other series influences a
    series' model, so the rows equal the batch job's rows for this series.
    """
    picked = prices.where((F.col("admin1") == F.lit(region)) & (F.col("commodity") == F.lit(commodity)))
    mart = region_month_mart(picked, weather_responses, cpi_responses)
    return SeriesModels(mart).stitched()
