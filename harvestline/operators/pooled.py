"""The pooled, weather-aware model: one fit per commodity across all its regions.

For a commodity, every region's monthly rows get the trend windows (computed
along each region's series first), a calendar month and the month's rainfall.
Rows missing any feature are dropped, the rest are ordered by month and then
region, and the first 80 percent train; the cut may fall inside a month. One
linear model per commodity is fitted with rainfall as a fourth feature and
backtested against naive persistence. It gives no forecast.

Scale notes. A row's position in the pooled order is "rows in earlier months
of its commodity" plus its rank by region within its month. The first term
comes from a per-(commodity, month) count table, bounded by the calendar, so
no window ever spans all rows of a commodity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestline.operators.analysis import trend_columns
from harvestline.operators.forecast import backtest_mae
from harvestline.operators.ols import fit_groups, fitted_value
from harvestline.schemas import POOLED_FEATURES

POOLED_COEFS = ["coef_prev", "coef_rolling", "coef_rainfall", "coef_month"]
SPLIT_COLUMNS = ["region", "month", "avg_price", "prev_month_price", "rolling_3mo_avg",
                 "rainfall_mm", "month_num", "is_train"]


def pooled_split_all(mart: DataFrame, fraction: float = 0.8, commodity: str | None = None) -> DataFrame:
    """Pooled chronological split for every non-NULL commodity (or just ``commodity``).

    Returns ``commodity`` plus the split columns; only commodities with at
    least one usable row appear.
    """
    rows = mart.where(F.col("region").isNotNull())
    rows = rows.where(F.col("commodity") == F.lit(commodity)) if commodity is not None \
        else rows.where(F.col("commodity").isNotNull())
    rows = trend_columns(
        rows.select("commodity", "region", "month", "avg_price", "rainfall_mm"), ["commodity", "region"]
    ).withColumn("month_num", F.month("month"))
    usable = rows.dropna(subset=["prev_month_price", "rolling_3mo_avg", "rainfall_mm", "month"])

    per_month = usable.groupBy("commodity", "month").agg(F.count(F.lit(1)).alias("_m"))
    by_month = Window.partitionBy("commodity").orderBy("month")
    offsets = per_month.select(
        "commodity", "month",
        F.coalesce(F.sum("_m").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_m").over(Window.partitionBy("commodity")).alias("_total"),
    )
    within = F.row_number().over(Window.partitionBy("commodity", "month").orderBy(F.col("region").asc()))
    # offsets holds one row per (commodity, month): bounded by the calendar, safe to broadcast.
    placed = usable.withColumn("_within", within).join(F.broadcast(offsets), ["commodity", "month"], "inner")
    cut = F.floor(F.lit(float(fraction)) * F.col("_total"))
    return placed.select(
        "commodity", *SPLIT_COLUMNS[:-1],
        ((F.col("_before") + F.col("_within")) <= cut).alias("is_train"),
    )


def pooled_fits(split: DataFrame) -> DataFrame:
    """One least-squares fit per commodity over its pooled training rows."""
    train = split.where(F.col("is_train"))
    return fit_groups(train, ["commodity"], POOLED_FEATURES, "avg_price", POOLED_COEFS)


def pooled_predictions(split: DataFrame, fits: DataFrame) -> DataFrame:
    """Pooled test rows scored from their observed four features, beside the baseline."""
    test = split.where(~F.col("is_train"))
    return test.join(fits.drop("n_rows"), "commodity", "inner").select(
        "commodity", "region", "month", "avg_price",
        fitted_value(POOLED_FEATURES, POOLED_COEFS).alias("predicted"),
        F.col("prev_month_price").alias("baseline"),
    )


def pooled_mae(predictions: DataFrame) -> DataFrame:
    """Model and baseline errors over each commodity's pooled test rows."""
    return backtest_mae(predictions, ["commodity"])


def pooled_scorecard(mae: DataFrame) -> DataFrame:
    """Both errors, their difference and whether the pooled model strictly wins."""
    return mae.select(
        "commodity", "baseline_mae", "model_mae",
        (F.col("model_mae") - F.col("baseline_mae")).alias("mae_delta"),
        F.coalesce(F.col("model_mae") < F.col("baseline_mae"), F.lit(False)).alias("beats_baseline"),
    )


def pooled_time_split(mart: DataFrame, commodity: str = "Maize", fraction: float = 0.8) -> DataFrame:
    """The pooled split of one commodity."""
    return pooled_split_all(mart, fraction, commodity).select(*SPLIT_COLUMNS)


def pooled_ols_fit(mart: DataFrame, commodity: str = "Maize") -> DataFrame:
    """The pooled fit of one commodity: intercept, four coefficients and n_rows."""
    return pooled_fits(pooled_split_all(mart, commodity=commodity))


def pooled_backtest_predictions(mart: DataFrame, commodity: str = "Maize") -> DataFrame:
    """The pooled model's test-row predictions for one commodity."""
    split = pooled_split_all(mart, commodity=commodity)
    return pooled_predictions(split, pooled_fits(split)).drop("commodity")


def pooled_backtest_mae(mart: DataFrame, commodity: str = "Maize") -> DataFrame:
    """The pooled model's and the baseline's errors for one commodity."""
    split = pooled_split_all(mart, commodity=commodity)
    return pooled_mae(pooled_predictions(split, pooled_fits(split)))


def pooled_model_scorecard(mart: DataFrame, commodity: str = "Maize") -> DataFrame:
    """Whether the pooled model beats persistence for one commodity."""
    return pooled_scorecard(pooled_backtest_mae(mart, commodity))


def pooled_scorecard_by_commodity(mart: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The pooled scorecard for every commodity with at least two usable rows, at once."""
    split = pooled_split_all(mart, fraction)
    return pooled_scorecard(pooled_mae(pooled_predictions(split, pooled_fits(split))))
