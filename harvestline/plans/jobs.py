"""One job per query: each reads the input tables under ``data_dir`` and returns a lazy DataFrame.

``data_dir`` holds ``market_prices.parquet``, ``weather_responses.parquet``,
``cpi_responses.parquet`` and ``price_feed_lines.parquet``. Parameters that
pick a series or commodity default to the staple ``Maize`` in the largest
region ``GREATER VESARO``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestline.operators import analysis, cleaning, forecast, indicators, markets, mart as mart_ops, outlook, pooled, quality, regimes, revisions, spells
from harvestline.plans import build, dashboard, ingest, refresh
from harvestline.plans.release_tables import ReleaseTable
from harvestline.plans.workspace import job_folder
from harvestline.sources import (
    cpi_by_year as _cpi_by_year,
    decode_cpi_json as _decode_cpi_json,
    decode_weather_json as _decode_weather_json,
    read_market_prices,
    read_table,
    release_file_audit as _release_file_audit,
    table_path,
    weather_daily as _weather_daily,
)

STAPLE = "Maize"
HOT_REGION = "GREATER VESARO"


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quotes, column-checked and typed."""
    return read_market_prices(spark, table_path(data_dir, "market_prices"))


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed weather-service responses, as stored."""
    return read_table(spark, data_dir, "weather_responses")


def cpi_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CPI-service responses, as stored."""
    return read_table(spark, data_dir, "cpi_responses")


def price_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed release files of quotes, one row per text line."""
    return read_table(spark, data_dir, "price_feed_lines")


# --- Sources ------------------------------------------------------------------------


def decode_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per successful weather response and day; failed or malformed responses yield nothing."""
    return _decode_weather_json(weather_responses(spark, data_dir))


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather row per day, from the newest successful response listing the day."""
    return _weather_daily(weather_responses(spark, data_dir))


def decode_cpi_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per successful CPI response and year; failed or malformed responses yield nothing."""
    return _decode_cpi_json(cpi_responses(spark, data_dir))


def cpi_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CPI value per year, from the newest successful response listing the year."""
    return _cpi_by_year(cpi_responses(spark, data_dir))


def scan_prices_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quote rows from landed release files with the exact header; malformed lines are quarantined.

    The quotes, the quarantined lines and the file audit are stored as tables
    under ``spark.checkpoint.dir``; the stored quotes are returned.
    """
    root = job_folder(spark, "release_loads", data_dir)
    return ingest.load_release_lines(spark, price_feed_lines(spark, data_dir), root)


def release_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release file: accepted or rejected, and how many lines became rows, were quarantined or skipped."""
    return _release_file_audit(price_feed_lines(spark, data_dir))


# --- Cleaning -----------------------------------------------------------------------


def project_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven quote columns the analysis uses, admin1 renamed to region."""
    return cleaning.project_prices(prices(spark, data_dir))


def filter_pricetype(spark: SparkSession, data_dir: str, pricetype: str = "Wholesale") -> DataFrame:
    """Quotes of one price type (exact match, default Wholesale)."""
    return cleaning.filter_pricetype(prices(spark, data_dir), pricetype)


def price_per_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with its price per kilogram where the unit is a readable weight."""
    return cleaning.price_per_kg(prices(spark, data_dir))


def prices_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale quotes, seven columns and a per-kg price."""
    return cleaning.prices_clean(prices(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str, columns=("price_per_kg",)) -> DataFrame:
    """Cleaned quotes without NULLs in the given columns (default price_per_kg)."""
    return cleaning.drop_incomplete(prices_clean(spark, data_dir), columns)


# --- Mart ---------------------------------------------------------------------------


def weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rainfall total and mean daily maximum temperature."""
    return mart_ops.weather_monthly(weather_daily(spark, data_dir))


def prices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-kg wholesale price per region, commodity and month."""
    return mart_ops.prices_monthly(prices_clean(spark, data_dir))


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly prices with the month's national weather."""
    return mart_ops.join_weather(prices_monthly(spark, data_dir), weather_monthly(spark, data_dir))


def join_annual_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly prices with the CPI of the month's year."""
    return mart_ops.join_annual_cpi(prices_monthly(spark, data_dir), cpi_by_year(spark, data_dir))


def deflate_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly prices with CPI and the inflation-adjusted price."""
    return mart_ops.deflate_price(join_annual_cpi(spark, data_dir))


def region_month_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: monthly per-kg wholesale price per region and commodity, with weather and CPI."""
    return mart_ops.region_month_mart(
        prices(spark, data_dir), weather_responses(spark, data_dir), cpi_responses(spark, data_dir)
    )


# --- Audits -------------------------------------------------------------------------


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw quotes and of the mart."""
    return quality.row_counts(prices(spark, data_dir), region_month_mart(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote keys seen more than once, with their counts."""
    return quality.duplicate_keys(prices(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing region, date, commodity and price counts, and the total, in one pass."""
    return quality.null_audit(prices(spark, data_dir))


def excluded_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale quotes without a per-kg price, by commodity and unit."""
    return quality.excluded_units(prices_clean(spark, data_dir))


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality report of a build."""
    return quality.audit_report(prices(spark, data_dir), region_month_mart(spark, data_dir))


# --- Analysis -----------------------------------------------------------------------


def lag_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart row with the previous row's price in its series."""
    return analysis.lag_price(region_month_mart(spark, data_dir)).select(
        "region", "commodity", "month", "avg_price", "prev_month_price")


def mom_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart row with its percentage change from the previous row."""
    return analysis.mom_pct_change(region_month_mart(spark, data_dir)).select(
        "region", "commodity", "month", "avg_price", "prev_month_price", "mom_pct_change")


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart row with the three-row rolling mean price."""
    return analysis.rolling_average(region_month_mart(spark, data_dir)).select(
        "region", "commodity", "month", "avg_price", "rolling_3mo_avg")


def region_volatility(spark: SparkSession, data_dir: str, commodity: str = STAPLE) -> DataFrame:
    """Per region, the standard deviation of one commodity's monthly price."""
    return analysis.region_volatility(region_month_mart(spark, data_dir), commodity)


def join_region_volatility(spark: SparkSession, data_dir: str, commodity: str = STAPLE) -> DataFrame:
    """One commodity's monthly rows with their region's price standard deviation."""
    return analysis.join_region_volatility(region_month_mart(spark, data_dir), commodity)


def row_volatility_rank(spark: SparkSession, data_dir: str, commodity: str = STAPLE) -> DataFrame:
    """One commodity's monthly rows ranked by their region's volatility, counting rows."""
    return analysis.row_volatility_rank(region_month_mart(spark, data_dir), commodity)


def staple_analysis(spark: SparkSession, data_dir: str, commodity: str = STAPLE) -> DataFrame:
    """Trend and volatility table for one commodity across regions."""
    return analysis.staple_analysis(region_month_mart(spark, data_dir), commodity)


def staple_analysis_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staple trend and volatility table for every commodity at once."""
    return analysis.staple_analysis_by_commodity(region_month_mart(spark, data_dir))


def series_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the standard deviation of the monthly price and its month count."""
    return analysis.series_volatility(region_month_mart(spark, data_dir))


def series_volatility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series ranked by price volatility, with no history threshold."""
    return analysis.series_volatility_rank(region_month_mart(spark, data_dir))


def min_history_filter(spark: SparkSession, data_dir: str, min_rows: int = 12) -> DataFrame:
    """Mart rows of the series with at least min_rows rows."""
    return analysis.min_history_filter(region_month_mart(spark, data_dir), min_rows)


def top_volatile_series(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most volatile series with more than twelve months, labelled for display."""
    return analysis.top_volatile_series(region_month_mart(spark, data_dir), k)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct regions and commodities of the mart, sorted."""
    return analysis.dimension_values(region_month_mart(spark, data_dir))


def series_slice(spark: SparkSession, data_dir: str, commodity: str = STAPLE,
                 region: str | None = HOT_REGION) -> DataFrame:
    """One series (or one commodity across regions) in month order."""
    return analysis.series_slice(region_month_mart(spark, data_dir), commodity, region)


def series_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels per series, raw and with the region title-cased."""
    return analysis.series_label(region_month_mart(spark, data_dir))


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n mart rows by region, commodity and month."""
    return analysis.ordered_preview(region_month_mart(spark, data_dir), n=n)


# --- Per-series models --------------------------------------------------------------


def _models(spark: SparkSession, data_dir: str, **kw) -> forecast.SeriesModels:
    return forecast.SeriesModels(region_month_mart(spark, data_dir), **kw)


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month: previous price, rolling mean and calendar month."""
    return forecast.forecast_features(region_month_mart(spark, data_dir))


def series_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 80/20 split of every forecastable series' feature rows."""
    return forecast.series_time_split(region_month_mart(spark, data_dir))


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecast for every test row."""
    return forecast.naive_baseline(series_time_split(spark, data_dir))


def series_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecastable series, the 'train' and 'full' least-squares fits."""
    return _models(spark, data_dir).fits()


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored one step ahead, beside the actual price and the baseline."""
    return _models(spark, data_dir).predictions()


def backtest_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, model and baseline mean absolute errors on the test rows."""
    return _models(spark, data_dir).mae()


def leak_free_backtest_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-series backtest with a rolling feature that excludes the predicted price."""
    return _models(spark, data_dir, rolling_frame=forecast.LEAK_FREE_FRAME).mae()


def series_tail_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the last month, last price and last three prices."""
    return forecast.series_tail_state(region_month_mart(spark, data_dir))


def recursive_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Every forecastable series forecast three months ahead, each step fed back."""
    return _models(spark, data_dir, horizon=horizon).forecast()


def forecast_with_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the forecast line: a bridge row at the last price, then the forecasts."""
    return _models(spark, data_dir).bridged()


def stitch_history_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, history and forecast side by side by month."""
    return _models(spark, data_dir).stitched()


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, both errors, their difference, whether the model wins, next month's forecast."""
    return _models(spark, data_dir).scorecard()


# --- Pooled model -------------------------------------------------------------------


def pooled_time_split(spark: SparkSession, data_dir: str, commodity: str = STAPLE) -> DataFrame:
    """Chronological 80/20 split of one commodity's rows pooled over regions."""
    return pooled.pooled_time_split(region_month_mart(spark, data_dir), commodity)


def pooled_ols_fit(spark: SparkSession, data_dir: str, commodity: str = STAPLE) -> DataFrame:
    """The pooled, rainfall-aware least-squares fit of one commodity."""
    return pooled.pooled_ols_fit(region_month_mart(spark, data_dir), commodity)


def pooled_backtest_predictions(spark: SparkSession, data_dir: str, commodity: str = STAPLE) -> DataFrame:
    """The pooled model's test-row predictions, beside the baseline."""
    return pooled.pooled_backtest_predictions(region_month_mart(spark, data_dir), commodity)


def pooled_backtest_mae(spark: SparkSession, data_dir: str, commodity: str = STAPLE) -> DataFrame:
    """The pooled model's and the baseline's errors for one commodity."""
    return pooled.pooled_backtest_mae(region_month_mart(spark, data_dir), commodity)


def pooled_model_scorecard(spark: SparkSession, data_dir: str, commodity: str = STAPLE) -> DataFrame:
    """Whether the pooled model beats persistence for one commodity."""
    return pooled.pooled_model_scorecard(region_month_mart(spark, data_dir), commodity)


def pooled_scorecard_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled scorecard for every commodity at once."""
    return pooled.pooled_scorecard_by_commodity(region_month_mart(spark, data_dir))


def series_forecast_view(spark: SparkSession, data_dir: str, region: str = HOT_REGION,
                         commodity: str = STAPLE) -> DataFrame:
    """History and three-month forecast of one picked series, or nothing when it is too short."""
    return dashboard.series_forecast_view(
        prices(spark, data_dir), weather_responses(spark, data_dir), cpi_responses(spark, data_dir),
        region, commodity,
    )


# --- Published tables ---------------------------------------------------------------


def build_region_month_mart(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The published mart for ``data_dir``, kept under ``spark.checkpoint.dir``."""
    root = job_folder(spark, "published_mart", data_dir)
    return build.build_region_month_mart(
        spark, root, prices(spark, data_dir), weather_responses(spark, data_dir),
        cpi_responses(spark, data_dir), force=force,
    )


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with every landed release file merged once, under its own publication root."""
    root = job_folder(spark, "mart_with_releases", data_dir)
    return refresh.incremental_mart_refresh(
        spark, root, prices(spark, data_dir), weather_responses(spark, data_dir),
        cpi_responses(spark, data_dir), price_feed_lines(spark, data_dir),
    )


# --- Market indicators --------------------------------------------------------------


def regional_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity and month, how far apart regional prices are (range, ratio, coefficient of variation)."""
    return indicators.regional_price_dispersion(region_month_mart(spark, data_dir))


def nominal_vs_real_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month, the year-over-year change in nominal and in CPI-deflated price."""
    return indicators.nominal_vs_real_yoy(region_month_mart(spark, data_dir))


def price_shock_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month, the month-over-month change scored against the series' recent changes."""
    return indicators.price_shock_flags(region_month_mart(spark, data_dir))


def lagged_rainfall_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity, correlation of monthly price changes with rainfall 0 to 3 months earlier."""
    return indicators.lagged_rainfall_effect(region_month_mart(spark, data_dir), weather_monthly(spark, data_dir))


# --- Outlook ------------------------------------------------------------------------


def currency_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month, the yearly price change split into dollar price and exchange rate."""
    return outlook.currency_effect(prices(spark, data_dir))


def seasonal_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and calendar month, how far prices stand above or below their yearly level."""
    return outlook.seasonal_price_index(region_month_mart(spark, data_dir))


def forecast_band(spark: SparkSession, data_dir: str, coverage: float = 0.8) -> DataFrame:
    """Every series' three-month forecast with a lower and an upper bound."""
    return outlook.forecast_band(region_month_mart(spark, data_dir), coverage)


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity, how much of its price movement weather, currency and season explain."""
    return outlook.price_drivers(region_month_mart(spark, data_dir), weather_monthly(spark, data_dir), prices(spark, data_dir))


def price_shock_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month, the chance of a price shock in the next three rows."""
    return outlook.price_shock_warning(region_month_mart(spark, data_dir))


def shock_warning_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the shock warnings hold on later months, beside the plain shock rate."""
    return outlook.shock_warning_error(price_shock_warning(spark, data_dir))


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staple, the region to watch with its price rise, rainfall link, model gain and outlook."""
    return outlook.recommendation_report(region_month_mart(spark, data_dir), weather_monthly(spark, data_dir))


# --- Markets and levels ---------------------------------------------------------------


def retail_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retail quote beside the latest wholesale price of the same market and commodity."""
    return markets.retail_margin(prices(spark, data_dir))


def nearby_market_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, commodity and month, the price against that of markets within 100 km."""
    return markets.nearby_market_gap(prices(spark, data_dir))


def market_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One key for every market that stays the same when the market is renamed."""
    return markets.market_identity(prices(spark, data_dir))


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the periods of steady price growth and the jumps between them."""
    return regimes.price_regimes(prices_monthly(spark, data_dir))


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale prices by region, commodity and year, with all subtotals."""
    return indicators.price_rollup(prices_clean(spark, data_dir))


def dry_spell_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity and calendar month, price moves during dry spells and without one."""
    return spells.dry_spell_effect(prices_monthly(spark, data_dir), weather_daily(spark, data_dir))


def suspect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes that were probably mistyped, far from the median of their peers."""
    return quality.suspect_quotes(prices(spark, data_dir))


# --- Tables kept current by releases --------------------------------------------------


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every released quote, with the dates between which it held."""
    table = ReleaseTable(job_folder(spark, "quote_revisions", data_dir), revisions.quote_states, revisions.number_versions, "date")
    return revisions.quote_revisions(table.update(spark, price_feed_lines(spark, data_dir)))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of the wholesale quotes of every region, commodity and month, releases included."""
    table = ReleaseTable(job_folder(spark, "price_quantiles", data_dir), revisions.price_sketches, revisions.merge_sketches, "month")
    return revisions.price_quantiles(table.update(spark, price_feed_lines(spark, data_dir), prices(spark, data_dir)))
