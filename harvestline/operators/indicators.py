"""Market indicators on the mart beyond trend and volatility.

- ``regional_price_dispersion``: how far apart regional prices of a commodity
  are in a month; widely spread prices point to poorly connected markets.
- ``nominal_vs_real_yoy``: each series' change from the same calendar month a
  year earlier, in nominal and in CPI-deflated terms, separating inflation
  from real price movements.
- ``price_shock_flags``: month-over-month changes that stand out from the
  series' own recent changes.
- ``lagged_rainfall_effect``: per commodity, how monthly price changes move with
  the rainfall of the same and the previous three months.

Both are partial aggregates or windows keyed by series or (commodity, month),
so they scale with the mart, not with the raw quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestline.functions import pct_change, safe_ratio
from harvestline.operators.analysis import series_window

SHOCK_WINDOW = 12
SHOCK_THRESHOLD = 2.0
MIN_SHOCK_HISTORY = 3
RAINFALL_LAGS = (0, 1, 2, 3)


def regional_price_dispersion(mart: DataFrame) -> DataFrame:
    """Per (commodity, month): spread of per-kg prices across regions.

    Rows with a NULL region, commodity or month are left out. ``n_regions`` is
    the number of regions priced; ``price_cv`` the sample standard deviation
    over the mean (NULL for one region or a zero mean); ``max_min_ratio`` the
    highest over the lowest price (NULL when the lowest is 0).
    """
    rows = mart.where(F.col("region").isNotNull() & F.col("commodity").isNotNull() & F.col("month").isNotNull())
    stats = rows.groupBy("commodity", "month").agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
        F.avg("avg_price").alias("mean_price"),
        F.stddev_samp("avg_price").alias("_sd"),
    )
    return stats.select(
        "commodity", "month", "n_regions", "min_price", "max_price", "mean_price",
        safe_ratio(F.col("_sd"), F.col("mean_price")).alias("price_cv"),
        safe_ratio(F.col("max_price"), F.col("min_price")).alias("max_min_ratio"),
    )


def nominal_vs_real_yoy(mart: DataFrame) -> DataFrame:
    """Per series and month: year-over-year change of the nominal and the real price, in percent.

    The comparison month is the same calendar month one year earlier, matched
    by date (not by row), so a gap gives NULL rather than a wrong base. Rows
    with a NULL region, commodity or month are left out. A change is NULL when
    the earlier value is missing or 0.
    """
    rows = mart.where(F.col("region").isNotNull() & F.col("commodity").isNotNull() & F.col("month").isNotNull())
    index = F.year("month") * 12 + F.month("month")
    year_ago = (Window.partitionBy("region", "commodity").orderBy(index)
                .rangeBetween(-12, -12))
    prev_nominal = F.first("avg_price").over(year_ago)
    prev_real = F.first("real_price").over(year_ago)
    return rows.select(
        "region", "commodity", "month", "avg_price", "real_price",
        pct_change(F.col("avg_price"), prev_nominal).alias("nominal_yoy_pct"),
        pct_change(F.col("real_price"), prev_real).alias("real_yoy_pct"),
    )


def price_shock_flags(mart: DataFrame, window: int = SHOCK_WINDOW, threshold: float = SHOCK_THRESHOLD,
                      min_history: int = MIN_SHOCK_HISTORY) -> DataFrame:
    """Per series and month: the month-over-month change and whether it is a shock.

    ``shock_z`` compares the change with the mean and sample standard
    deviation of up to ``window`` earlier changes of the same series (rows, as
    everywhere on the mart); ``is_shock`` is ``|shock_z| > threshold``. Both
    are NULL with fewer than ``min_history`` earlier changes or when those
    changes do not vary. Rows with a NULL region, commodity or month are left out.
    """
    rows = mart.where(F.col("region").isNotNull() & F.col("commodity").isNotNull() & F.col("month").isNotNull())
    w = series_window()
    change = rows.select(
        "region", "commodity", "month", "avg_price",
        pct_change(F.col("avg_price"), F.lag("avg_price").over(w)).alias("mom_pct_change"),
    )
    earlier = w.rowsBetween(-window, -1)
    history = F.count("mom_pct_change").over(earlier)
    z = safe_ratio(F.col("mom_pct_change") - F.avg("mom_pct_change").over(earlier),
                   F.stddev_samp("mom_pct_change").over(earlier))
    flagged = change.select("*", F.when(history >= min_history, z).alias("shock_z"))
    return flagged.withColumn("is_shock", F.abs(F.col("shock_z")) > F.lit(threshold))


def lagged_rainfall_effect(mart: DataFrame, weather: DataFrame, lags=RAINFALL_LAGS) -> DataFrame:
    """Per commodity and lag: correlation of price changes with rainfall ``lag`` months earlier.

    Changes are month-over-month along each series; rainfall is the national
    monthly total. ``n_pairs`` counts the (change, rainfall) pairs with both
    present; ``correlation`` is Pearson's, NULL when fewer than two pairs or
    no variation. Weather has one row per calendar month, so it is broadcast
    once per lag; the correlation is a partial aggregate per (commodity, lag).
    """
    rows = mart.where(F.col("region").isNotNull() & F.col("commodity").isNotNull() & F.col("month").isNotNull())
    w = series_window()
    changes = rows.select(
        "commodity", "month",
        pct_change(F.col("avg_price"), F.lag("avg_price").over(w)).alias("mom_pct_change"),
    ).where(F.col("mom_pct_change").isNotNull())
    lag_table = F.explode(F.array(*[F.lit(int(lag)) for lag in lags])).alias("lag_months")
    paired = changes.select("*", lag_table).withColumn(
        "rain_month", F.add_months(F.col("month"), -F.col("lag_months")))
    # weather_monthly: one row per month of coverage, bounded by the calendar.
    rain = weather.select(F.col("month").alias("rain_month"), "rainfall_mm").where(F.col("rainfall_mm").isNotNull())
    joined = paired.join(F.broadcast(rain), "rain_month", "inner")
    return joined.groupBy("commodity", "lag_months").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("mom_pct_change", "rainfall_mm").alias("correlation"),
    ).select("commodity", F.col("lag_months").cast("int"), "n_pairs",
             F.when(F.isnan("correlation"), None).otherwise(F.col("correlation")).alias("correlation"))


def price_rollup(clean: DataFrame) -> DataFrame:
    """Wholesale prices by region, commodity and year, with every subtotal and the grand total.

    Quotes are first reduced to one row per region, commodity and year; only these
    are counted towards the eight groupings. ``all_regions``, ``all_commodities`` and
    ``all_years`` tell a subtotal from a group whose key is NULL in the data.
    """
    price = F.col("price_per_kg")
    cells = clean.where(price.isNotNull()).groupBy("region", "commodity", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(price).alias("total"), F.min(price).alias("low"), F.max(price).alias("high"))
    mean = F.when(F.min("low") == F.max("high"), F.min("low")).otherwise(F.sum("total") / F.sum("n"))
    flags = [(F.grouping(c) == 1).alias(f) for c, f in (("region", "all_regions"), ("commodity", "all_commodities"), ("year", "all_years"))]
    return cells.cube("region", "commodity", "year").agg(
        *flags, F.sum("n").alias("n_quotes"), mean.alias("avg_price"), F.min("low").alias("min_price"), F.max("high").alias("max_price"))
