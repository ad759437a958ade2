"""Per-series price models: features, chronological backtest and a recursive forecast.

Every (region, commodity) series with enough history gets its own linear
model of ``avg_price`` on the previous price, a three-row rolling mean and the
calendar month. All series are handled in one job:

- features come from one window partitioned by series (bounded by the calendar);
- the 80/20 split is a row position within the series, never a random draw;
- fits are grouped moments solved in a batch (``harvestline.operators.ols``);
- the three-step forecast folds over a price array with ``aggregate``, so each
  prediction feeds the next step without any driver-side loop.

By default the rolling feature includes the price being predicted, which
flatters the backtest; ``rolling_frame=(-3, -1)`` gives the leak-free variant.
Only mart rows with non-NULL region, commodity and month take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestline.operators.analysis import series_window
from harvestline.operators.ols import fitted_value, moment_aggregates, solve_moments
from harvestline.schemas import SERIES_FEATURES, SERIES_KEYS

COEFS = ["coef_prev", "coef_rolling", "coef_month"]
FEATURE_COLUMNS = ["region", "commodity", "month", "avg_price", "prev_month_price",
                   "rolling_3mo_avg", "month_num", "rainfall_mm"]
LEAKY_FRAME = (-2, 0)
LEAK_FREE_FRAME = (-3, -1)


def model_rows(mart: DataFrame) -> DataFrame:
    """Mart rows usable by the models: region, commodity and month all present."""
    return mart.where(
        F.col("region").isNotNull() & F.col("commodity").isNotNull() & F.col("month").isNotNull()
    )


def _feature_rows(mart: DataFrame, rolling_frame: tuple[int, int] = LEAKY_FRAME) -> DataFrame:
    """Features plus ``_pos`` (1-based feature position) and ``_nfeat`` (feature rows in the series)."""
    w = series_window()
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEYS))
    rows = model_rows(mart).select(
        "region", "commodity", "month", "avg_price", "rainfall_mm",
        F.lag("avg_price").over(w).alias("prev_month_price"),
        F.avg("avg_price").over(w.rowsBetween(*rolling_frame)).alias("rolling_3mo_avg"),
        F.month("month").alias("month_num"),
        F.row_number().over(w).alias("_rn"),
        n_rows.alias("_nrows"),
    )
    return rows.where(F.col("_rn") > 1).select(
        *FEATURE_COLUMNS,
        (F.col("_rn") - 1).alias("_pos"),
        (F.col("_nrows") - 1).alias("_nfeat"),
    )


def forecast_features(mart: DataFrame, rolling_frame: tuple[int, int] = LEAKY_FRAME) -> DataFrame:
    """Per series and month: previous price, rolling mean, calendar month; first row dropped."""
    return _feature_rows(mart, rolling_frame).select(*FEATURE_COLUMNS)


def series_time_split(mart: DataFrame, fraction: float = 0.8, min_rows: int = 12,
                      rolling_frame: tuple[int, int] = LEAKY_FRAME) -> DataFrame:
    """Features of forecastable series with ``is_train`` for the first ``floor(fraction * n)`` rows.

    A series is forecastable with at least ``min_rows`` mart rows (counted
    before its first row is dropped): a 12-row series has 11 feature rows,
    8 training and 3 test.
    """
    return _split_rows(mart, fraction, min_rows, rolling_frame).drop("_pos", "_nfeat")


def _split_rows(mart: DataFrame, fraction: float = 0.8, min_rows: int = 12,
                rolling_frame: tuple[int, int] = LEAKY_FRAME) -> DataFrame:
    """``series_time_split`` keeping ``_pos`` and ``_nfeat`` for the model table."""
    rows = _feature_rows(mart, rolling_frame).where(F.col("_nfeat") >= min_rows - 1)
    cut = F.floor(F.lit(float(fraction)) * F.col("_nfeat"))
    return rows.withColumn("is_train", F.col("_pos") <= cut)


def naive_baseline(split: DataFrame) -> DataFrame:
    """Persistence forecast for each test row: the previous observed price."""
    return split.where(~F.col("is_train")).select(
        "region", "commodity", "month", "avg_price", F.col("prev_month_price").alias("baseline")
    )


def series_model_table(split: DataFrame) -> DataFrame:
    """One row per forecastable series with both fits and the tail that seeds the forecast.

    ``split`` comes from ``_split_rows``. A single aggregate over it computes the moments of the 'train'
    fit (training rows only) and the 'full' fit (all feature rows), plus the
    last month, last price and last three prices; one batched solve then turns
    both moment sets into coefficients. Columns: ``train_*`` and ``full_*``
    (intercept, coefficients, n_rows), ``last_month``, ``last_price``,
    ``recent`` and ``n_months``.
    """
    tail_point = F.when(F.col("_pos") > F.col("_nfeat") - 3, F.struct("month", "avg_price"))
    moments = split.groupBy(*SERIES_KEYS).agg(
        *moment_aggregates(SERIES_FEATURES, "avg_price", F.col("is_train"), "train_"),
        *moment_aggregates(SERIES_FEATURES, "avg_price", None, "full_"),
        F.max("month").alias("last_month"),
        F.max_by("avg_price", "month").alias("last_price"),
        F.transform(F.array_sort(F.collect_list(tail_point)), lambda t: t["avg_price"]).alias("recent"),
        (F.max("_nfeat") + 1).alias("n_months"),
    )
    return solve_moments(moments, SERIES_KEYS, COEFS, prefixes=["train_", "full_"],
                         passthrough=["last_month", "last_price", "recent", "n_months"])


def series_ols_fit(split: DataFrame) -> DataFrame:
    """Two fits per series: 'train' over training rows, 'full' over all feature rows."""
    table = series_model_table(split)
    fits = [
        F.struct(F.lit(fit).alias("fit"), F.col(f"{fit}_intercept").alias("intercept"),
                 *[F.col(f"{fit}_{c}").alias(c) for c in COEFS], F.col(f"{fit}_n_rows").alias("n_rows"))
        for fit in ("train", "full")
    ]
    return table.select(*SERIES_KEYS, F.inline(F.array(*fits)))


def backtest_predictions(split: DataFrame, table: DataFrame) -> DataFrame:
    """Test rows scored one step ahead from their observed features by the 'train' fit."""
    train = table.select(*SERIES_KEYS, F.col("train_intercept").alias("intercept"),
                         *[F.col(f"train_{c}").alias(c) for c in COEFS])
    test = split.where(~F.col("is_train"))
    return test.join(train, SERIES_KEYS, "inner").select(
        "region", "commodity", "month", "avg_price",
        fitted_value(SERIES_FEATURES, COEFS).alias("predicted"),
        F.col("prev_month_price").alias("baseline"),
    )


def backtest_mae(predictions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean absolute error of model and baseline over each group's test rows."""
    keys = SERIES_KEYS if keys is None else keys
    return predictions.groupBy(*keys).agg(
        F.avg(F.abs(F.col("avg_price") - F.col("baseline"))).alias("baseline_mae"),
        F.avg(F.abs(F.col("avg_price") - F.col("predicted"))).alias("model_mae"),
        F.count(F.lit(1)).alias("n_test"),
    )


def series_backtest_mae(mart: DataFrame, rolling_frame: tuple[int, int] = LEAKY_FRAME) -> DataFrame:
    """Backtest errors per forecastable series, end to end from the mart."""
    split = _split_rows(mart, rolling_frame=rolling_frame)
    return backtest_mae(backtest_predictions(split, series_model_table(split)))


def series_tail_state(mart: DataFrame) -> DataFrame:
    """Per series: last month, last price, the last three prices (oldest first), row count.

    Only each series' last three rows are gathered, so the collected list is
    bounded by 3 whatever the history length.
    """
    w = series_window()
    rows = model_rows(mart).select(
        *SERIES_KEYS, "month", "avg_price",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEYS)).alias("_n"),
    )
    tail = rows.where(F.col("_rn") > F.col("_n") - 3)
    return tail.groupBy(*SERIES_KEYS).agg(
        F.max("month").alias("last_month"),
        F.max_by("avg_price", "month").alias("last_price"),
        F.transform(F.array_sort(F.collect_list(F.struct("month", "avg_price"))),
                    lambda s: s["avg_price"]).alias("recent"),
        F.max("_n").cast("bigint").alias("n_months"),
    )


def _mean_last3(values):
    last = F.slice(values, F.greatest(F.size(values) - 2, F.lit(1)), 3)
    return F.aggregate(last, F.lit(0.0), lambda acc, x: acc + x) / F.size(last)


def forecast_points(horizon: int = 3, fit: str = "full"):
    """Array of ``(step, month, forecast)`` for steps 1..horizon by one ``fit``, over ``series_model_table`` columns.

    Step s predicts from the latest price, the mean of the latest three values
    and month s's calendar month, then appends the prediction to the history.
    The fold is an ``aggregate`` over ``sequence(1, horizon)``, so the plan has
    the same size for any horizon. Nothing is clamped at zero.
    """
    def step(acc, s):
        month = F.add_months(F.col("last_month"), s)
        value = (F.col(f"{fit}_intercept") + F.col(f"{fit}_coef_prev") * acc["p"]
                 + F.col(f"{fit}_coef_rolling") * _mean_last3(acc["recent"])
                 + F.col(f"{fit}_coef_month") * F.month(month))
        point = F.struct(s.alias("step"), month.alias("month"), value.alias("forecast"))
        return F.struct(
            value.alias("p"),
            F.concat(acc["recent"], F.array(value)).alias("recent"),
            F.concat(acc["out"], F.array(point)).alias("out"),
        )

    init = F.struct(
        F.col("last_price").alias("p"),
        F.col("recent").alias("recent"),
        F.array().cast("array<struct<step:int,month:date,forecast:double>>").alias("out"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"]


def recursive_forecast(table: DataFrame, horizon: int = 3) -> DataFrame:
    """Roll each forecastable series ``horizon`` months ahead with its 'full' fit.

    ``table`` is ``series_model_table``; each step's prediction is fed back as
    the next step's history.
    """
    return table.select(*SERIES_KEYS, F.inline(forecast_points(horizon))).select(
        *SERIES_KEYS, F.col("step").cast("int"), "month", "forecast"
    )


def forecast_with_bridge(table: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast line per series: step 0 at the last actual price, then the forecasts.

    Bridge and forecast rows come out of one array per series, so the model
    table is read once.
    """
    bridge = F.array(F.struct(F.lit(0).alias("step"), F.col("last_month").alias("month"),
                              F.col("last_price").alias("forecast")))
    return table.select(*SERIES_KEYS, F.inline(F.concat(bridge, forecast_points(horizon)))).select(
        *SERIES_KEYS, F.col("step").cast("int"), "month", "forecast"
    )


def stitch_history_forecast(mart: DataFrame, forecast: DataFrame, min_rows: int = 12) -> DataFrame:
    """History and forecast by month per forecastable series: n + horizon rows.

    Equal to a full outer match of the history with the bridged forecast line,
    computed without one: the bridge month is the last history month, so its
    forecast is that row's own price, and the future months are appended.
    """
    history = model_rows(mart).select(
        *SERIES_KEYS, "month", "avg_price",
        F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEYS)).alias("_n"),
        F.max("month").over(Window.partitionBy(*SERIES_KEYS)).alias("_last"),
    ).where(F.col("_n") >= min_rows)
    past = history.select(
        *SERIES_KEYS, "month", F.col("avg_price").alias("actual"),
        F.when(F.col("month") == F.col("_last"), F.col("avg_price")).alias("forecast"),
    )
    future = forecast.select(*SERIES_KEYS, "month", F.lit(None).cast("double").alias("actual"), "forecast")
    return past.unionByName(future)


def model_scorecard(split: DataFrame, table: DataFrame) -> DataFrame:
    """Per series: both errors, their difference, whether the model wins, next month's forecast.

    The model wins only when its error is strictly lower. Next month's
    forecast rides along the join that scores the test rows, so the model
    table is read once.
    """
    train = table.select(
        *SERIES_KEYS, F.col("train_intercept").alias("intercept"),
        *[F.col(f"train_{c}").alias(c) for c in COEFS],
        forecast_points(1)[0]["forecast"].alias("next_month_forecast"),
    )
    scored = split.where(~F.col("is_train")).join(train, SERIES_KEYS, "inner").select(
        *SERIES_KEYS, "avg_price", "next_month_forecast",
        fitted_value(SERIES_FEATURES, COEFS).alias("predicted"),
        F.col("prev_month_price").alias("baseline"),
    )
    mae = scored.groupBy(*SERIES_KEYS).agg(
        F.avg(F.abs(F.col("avg_price") - F.col("baseline"))).alias("baseline_mae"),
        F.avg(F.abs(F.col("avg_price") - F.col("predicted"))).alias("model_mae"),
        F.max("next_month_forecast").alias("next_month_forecast"),
    )
    return mae.select(
        *SERIES_KEYS, "baseline_mae", "model_mae",
        (F.col("model_mae") - F.col("baseline_mae")).alias("mae_delta"),
        F.coalesce(F.col("model_mae") < F.col("baseline_mae"), F.lit(False)).alias("beats_baseline"),
        "next_month_forecast",
    )


class SeriesModels:
    """The per-series model flow over one mart, built lazily and shared by its outputs."""

    def __init__(self, mart: DataFrame, fraction: float = 0.8, min_rows: int = 12, horizon: int = 3,
                 rolling_frame: tuple[int, int] = LEAKY_FRAME):
        self.mart = mart
        self.min_rows = min_rows
        self.horizon = horizon
        self.split = _split_rows(mart, fraction, min_rows, rolling_frame)
        self.table = series_model_table(self.split)

    def fits(self) -> DataFrame:
        return series_ols_fit(self.split)

    def predictions(self) -> DataFrame:
        return backtest_predictions(self.split, self.table)

    def mae(self) -> DataFrame:
        return backtest_mae(self.predictions())

    def forecast(self) -> DataFrame:
        return recursive_forecast(self.table, self.horizon)

    def bridged(self) -> DataFrame:
        return forecast_with_bridge(self.table, self.horizon)

    def stitched(self) -> DataFrame:
        return stitch_history_forecast(self.mart, self.forecast(), self.min_rows)

    def scorecard(self) -> DataFrame:
        return model_scorecard(self.split, self.table)
