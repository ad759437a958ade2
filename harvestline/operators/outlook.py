"""What the mart says about the months ahead, and what moves prices.

- ``currency_effect``: yearly price changes split into dollar price and exchange rate.
- ``seasonal_price_index``: when in the year a staple is dear or cheap.
- ``forecast_band``: bounds around the forecast, from how far replayed forecasts missed.
- ``price_drivers``: how much of the price movement weather, currency and season explain.
- ``price_shock_warning``: the chance of a price shock within the next three rows.
- ``recommendation_report``: one line of advice per staple.

Everything but ``currency_effect`` works on the mart; its windows are keyed by
series and so bounded by the calendar. Tables with one row per calendar month
are broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.functions import pct_change, per_kg_price, safe_ratio
from harvestline.operators.analysis import series_volatility, series_window
from harvestline.operators.cleaning import filter_pricetype
from harvestline.operators.forecast import SeriesModels, forecast_points, model_rows
from harvestline.operators.mart import exact_mean
from harvestline.schemas import SERIES_KEYS

SHOCK_HISTORY = 12
SHOCK_DEVIATIONS = 2.0
ROWS_AHEAD = 3
#: How many rows at the overall shock rate each group of similar rows is mixed with.
PRIOR_ROWS = 50.0


def _month_index() -> Column:
    return F.year("month") * 12 + F.month("month")


def _calendar_window() -> Window:
    """Series rows by calendar month, so that frames count months and not rows."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(_month_index())


def _mean_of(column: str) -> Column:
    return exact_mean(F.avg(column), F.min(column), F.max(column))


def currency_effect(prices: DataFrame) -> DataFrame:
    """Per series and month: mean local and dollar price per kg, their ratio, and each one's yearly change.

    Only wholesale quotes with both prices, a weight unit, a date, a region and a
    commodity count. A change is NULL if the same month a year earlier is missing or 0.
    """
    quotes = filter_pricetype(prices).select(
        F.col("admin1").alias("region"), "commodity", F.trunc("date", "month").alias("month"),
        per_kg_price(F.col("price"), F.col("unit")).alias("local"), per_kg_price(F.col("usdprice"), F.col("unit")).alias("usd"),
    ).dropna()
    monthly = quotes.groupBy(*SERIES_KEYS, "month").agg(_mean_of("local").alias("local_price"), _mean_of("usd").alias("usd_price"))
    rated = monthly.withColumn("exchange_rate", safe_ratio(F.col("local_price"), F.col("usd_price")))
    year_ago = _calendar_window().rangeBetween(-12, -12)
    changes = {"local_price": "local_yoy_pct", "usd_price": "usd_yoy_pct", "exchange_rate": "currency_yoy_pct"}
    return rated.select("*", *[pct_change(F.col(c), F.first(c).over(year_ago)).alias(name) for c, name in changes.items()])


def seasonal_price_index(mart: DataFrame) -> DataFrame:
    """Per series and calendar month: 100 times the mean ratio of price to centred yearly mean.

    Only months with all six months before and after them count.
    """
    year = _calendar_window().rangeBetween(-6, 6)
    price = F.col("avg_price")
    ends = (F.first(price).over(year) + F.last(price).over(year)) / 2
    rows = model_rows(mart).select(
        *SERIES_KEYS, F.month("month").alias("month_num"), "avg_price", F.count(F.lit(1)).over(year).alias("n"),
        exact_mean((F.sum(price).over(year) - ends) / 12, F.min(price).over(year), F.max(price).over(year)).alias("trend"),
    ).where("n = 13")
    ratios = rows.withColumn("ratio", safe_ratio(price, F.col("trend"))).where("ratio IS NOT NULL")
    return ratios.groupBy(*SERIES_KEYS, "month_num").agg((100 * _mean_of("ratio")).alias("seasonal_index"), F.count(F.lit(1)).alias("n_years"))


def forecast_band(mart: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The three-month forecast with bounds that at least ``coverage`` of past forecasts would have met.

    The training fit is replayed from each month of the series' test period, with
    the prices known by then. Bounds are NULL where no replayed forecast can be checked.
    """
    models = SeriesModels(mart)
    w = series_window()
    ahead = F.array(*[F.first("avg_price").over(_calendar_window().rangeBetween(k, k)) for k in range(1, models.horizon + 1)])
    origins = models.split.select(
        *SERIES_KEYS, "_pos", "_nfeat", F.col("month").alias("last_month"), F.col("avg_price").alias("last_price"),
        F.collect_list("avg_price").over(w.rowsBetween(-2, 0)).alias("recent"), ahead.alias("ahead"),
        F.sum(F.col("is_train").cast("int")).over(Window.partitionBy(*SERIES_KEYS)).alias("n_train"),
    ).where("_pos >= n_train AND _pos < _nfeat")
    fits = models.table.select(*SERIES_KEYS, *[c for c in models.table.columns if c.startswith("train_")])
    replayed = origins.join(fits, SERIES_KEYS).select(*SERIES_KEYS, "ahead", F.inline(forecast_points(models.horizon, "train")))
    errors = replayed.select(*SERIES_KEYS, "step", F.abs(F.get("ahead", F.col("step") - 1) - F.col("forecast")).alias("error"))
    margins = errors.groupBy(*SERIES_KEYS, "step").agg(F.sort_array(F.collect_list("error")).alias("errors"))
    n = F.size("errors")
    met = F.greatest(F.ceil(coverage * n - 1e-9), F.lit(1)).cast("int")
    margins = margins.select(*SERIES_KEYS, "step", n.cast("long").alias("n_errors"), F.get("errors", met - 1).alias("margin"))
    return models.forecast().join(margins, [*SERIES_KEYS, "step"], "left").select(
        *SERIES_KEYS, "step", "month", "forecast", (F.col("forecast") - F.col("margin")).alias("lower"),
        (F.col("forecast") + F.col("margin")).alias("upper"), F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"))


def _rain_before(weather: DataFrame, months: int) -> DataFrame:
    """Rainfall by the month that comes ``months`` later (one row per calendar month)."""
    return weather.select(F.add_months("month", months).alias("month"), F.col("rainfall_mm").alias(f"rain_{months}"))


def _currency_moves(prices: DataFrame) -> DataFrame:
    """Per month, the log change of the exchange rate since the month before."""
    both = prices.where("price IS NOT NULL AND usdprice IS NOT NULL AND date IS NOT NULL")
    rates = both.groupBy(F.trunc("date", "month").alias("month")).agg(safe_ratio(F.sum("price"), F.sum("usdprice")).alias("rate")).where("rate > 0")
    before = rates.select(F.add_months("month", 1).alias("month"), F.col("rate").alias("before"))
    return rates.join(before, "month").select("month", F.log(F.col("rate") / F.col("before")).alias("currency"))


def _explained(seasons: pd.DataFrame) -> pd.DataFrame:
    """R² of one commodity's moves and each driver's share, from the moments of its (at most 12) calendar months."""
    names = ["move", "rain_1", "rain_2", "currency"]
    n = seasons["n"].to_numpy(float)
    means = seasons[names].to_numpy(float)
    within = np.array([[(n * seasons[f"{min(a, b)}_{max(a, b)}"]).sum() for b in range(4)] for a in range(4)])
    apart = means - n @ means / n.sum()
    total = within + (apart * n[:, None]).T @ apart

    def r2(scatter: np.ndarray, drivers: list[int]) -> float:
        size = np.sqrt(np.diag(total)[drivers])
        used = [d for d, s in zip(drivers, size) if scatter[d, d] > 1e-12 * s * s]
        scale = np.sqrt(np.diag(scatter)[used])
        link = scatter[used, 0] / scale
        fitted = link @ np.linalg.pinv(scatter[np.ix_(used, used)] / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ link if used else 0.0
        return 1 - max(scatter[0, 0] - fitted, 0.0) / total[0, 0]

    row = {"commodity": seasons["commodity"].iloc[0], "n_moves": int(n.sum()), "r2_all": None, "weather_share": None, "currency_share": None, "season_share": None}
    if seasons["high"].max() - seasons["low"].min() > 1e-9:
        full = r2(within, [1, 2, 3])
        row |= {"r2_all": full, "weather_share": full - r2(within, [3]), "currency_share": full - r2(within, [1, 2]), "season_share": full - r2(total, [1, 2, 3])}
    return pd.DataFrame([row])


def price_drivers(mart: DataFrame, weather: DataFrame, prices: DataFrame) -> DataFrame:
    """Per commodity: how much of its log price moves weather, currency and season explain together and each alone.

    A driver's share is how far R² falls without it. Spark reduces the moves to
    moments per commodity and calendar month; a season effect is what differs between those.
    """
    w = series_window()
    before, since = F.lag("avg_price").over(w), _month_index() - F.lag(_month_index()).over(w)
    moves = model_rows(mart).select("commodity", "month", "avg_price", before.alias("before"), since.alias("since")) \
        .where("since = 1 AND avg_price > 0 AND before > 0").select("commodity", "month", F.log(F.col("avg_price") / F.col("before")).alias("move"))
    for driver in (_rain_before(weather, 1), _rain_before(weather, 2), _currency_moves(prices)):
        moves = moves.join(F.broadcast(driver.dropna()), "month")
    names = ["move", "rain_1", "rain_2", "currency"]
    products = [F.covar_pop(names[a], names[b]).alias(f"{a}_{b}") for a in range(4) for b in range(a, 4)]
    seasons = moves.groupBy("commodity", F.month("month").alias("season")).agg(
        F.count(F.lit(1)).alias("n"), F.min("move").alias("low"), F.max("move").alias("high"), *[F.avg(c).alias(c) for c in names], *products)
    return seasons.groupBy("commodity").applyInPandas(
        _explained, "commodity string, n_moves long, r2_all double, weather_share double, currency_share double, season_share double")


def price_shock_warning(mart: DataFrame) -> DataFrame:
    """Per mart row: the chance that one of the series' next three rows is a price shock.

    A shock is a change far above the series' last twelve. The chance is the shock
    rate among older rows of the same calendar month whose last change stood out
    as much, mixed with the overall rate. ``split`` tells which rows it was learned from.
    """
    w = series_window()
    rows = model_rows(mart).select(*SERIES_KEYS, "month", pct_change(F.col("avg_price"), F.lag("avg_price").over(w)).alias("change"))
    past = w.rowsBetween(-SHOCK_HISTORY, -1)
    rows = rows.select(*SERIES_KEYS, "month", "change", F.avg("change").over(past).alias("mean"), F.stddev_samp("change").over(past).alias("sd"),
                       F.count("change").over(past).alias("n"))
    shock = F.coalesce((F.col("n") >= 2) & (F.col("change") > F.col("mean") + SHOCK_DEVIATIONS * F.col("sd")), F.lit(False))
    stands_out = F.coalesce(F.greatest(F.lit(-2), F.least(F.lit(2), F.floor(safe_ratio(F.col("change") - F.col("mean"), F.col("sd"))))), F.lit(-3)).cast("int")
    rows = rows.select(*SERIES_KEYS, "month", shock.alias("shock"), stands_out.alias("level"))
    rows = rows.select(*SERIES_KEYS, "month", "level", F.lead("month", ROWS_AHEAD).over(w).alias("known"),
                       F.max("shock").over(w.rowsBetween(1, ROWS_AHEAD)).alias("any")) \
        .withColumn("shock_ahead", F.when(F.col("known").isNotNull(), F.col("any"))).checkpoint()
    months = rows.where("known IS NOT NULL").agg(F.sort_array(F.collect_set("month")).alias("m"))
    cutoff = months.select(F.get("m", F.floor(F.size("m") * 4 / 5).cast("int") - 1)).scalar()
    split = (F.when(F.col("known").isNull(), "open").when(F.coalesce(F.col("month") > cutoff, F.lit(True)), "test")
             .when(F.col("known") <= cutoff, "train").otherwise("gap"))
    rows = rows.withColumn("split", split)
    train = rows.where("split = 'train'").withColumn("hit", F.col("shock_ahead").cast("double"))
    base = train.agg(F.avg("hit")).scalar()
    rates = train.groupBy(F.month("month").alias("season"), "level").agg(F.sum("hit").alias("hits"), F.count("hit").alias("seen"))
    known = rows.withColumn("season", F.month("month")).join(F.broadcast(rates), ["season", "level"], "left").withColumn("base_rate", base)
    prior = F.coalesce("base_rate", F.lit(0.5))
    chance = (F.coalesce("hits", F.lit(0.0)) + PRIOR_ROWS * prior) / (F.coalesce("seen", F.lit(0)) + PRIOR_ROWS)
    return known.select(*SERIES_KEYS, "month", "split", "shock_ahead", "base_rate", chance.alias("probability"))


def shock_warning_error(warnings: DataFrame) -> DataFrame:
    """Mean log loss of the warnings and of the plain shock rate, on the rows learned from and on later ones."""
    def loss(chance: str) -> Column:
        likely = F.when(F.col("shock_ahead"), F.col(chance)).otherwise(1 - F.col(chance))
        return F.avg(-F.log(F.greatest(likely, F.lit(1e-15))))
    return warnings.where("split IN ('train', 'test')").groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), loss("probability").alias("model_log_loss"), loss("base_rate").alias("base_log_loss"))


def recommendation_report(mart: DataFrame, weather: DataFrame, min_months: int = 12) -> DataFrame:
    """Per commodity, its most volatile region with over ``min_months`` months: price rise, rainfall link, model gain and outlook."""
    rows = model_rows(mart)
    spread = series_volatility(rows).where(F.col("n_months") > min_months)
    picks = spread.groupBy("commodity").agg(F.min(F.struct((-F.col("price_stddev")).alias("sd"), "region")).alias("pick")).select("commodity", "pick.region")
    rows = rows.join(picks, SERIES_KEYS, "left_semi")
    priced = F.when(F.col("real_price").isNotNull(), F.col("month"))
    facts = F.struct("avg_price", "cpi", "real_price")
    changes = rows.select("*", pct_change(F.col("avg_price"), F.lag("avg_price").over(series_window())).alias("change"))
    for months in (1, 2):
        changes = changes.join(F.broadcast(_rain_before(weather, months)), "month", "left")
    link = [F.nanvl(F.corr("change", f"rain_{k}"), F.lit(None).cast("double")).alias(f"rain_corr_{k}") for k in (1, 2)]
    series = changes.groupBy(*SERIES_KEYS).agg(F.min_by(facts, priced).alias("first"), F.max_by(facts, priced).alias("last"), *link)
    models = SeriesModels(rows)
    gain = models.mae().select(*SERIES_KEYS, (100 * safe_ratio(F.col("baseline_mae") - F.col("model_mae"), F.col("baseline_mae"))).alias("mae_gain_pct"))
    outlook = models.table.select(*SERIES_KEYS, pct_change(forecast_points(3)[2]["forecast"], F.col("last_price")).alias("outlook_pct"))
    rain = weather.where("rainfall_mm IS NOT NULL AND month IS NOT NULL").groupBy(F.month("month").alias("month_num")).agg(_mean_of("rainfall_mm").alias("rain"))
    wettest = rain.agg(F.min(F.struct((-F.col("rain")).alias("dry"), "month_num")).alias("top")).select("top.month_num").scalar()
    rise = {"avg_price": "nominal_rise_pct", "cpi": "cpi_rise_pct", "real_price": "real_rise_pct"}
    return series.join(gain, SERIES_KEYS, "left").join(outlook, SERIES_KEYS, "left").select(
        "commodity", "region", *[pct_change(F.col(f"last.{c}"), F.col(f"first.{c}")).alias(name) for c, name in rise.items()],
        "rain_corr_1", "rain_corr_2", "mae_gain_pct", "outlook_pct", wettest.alias("wettest_month"))
