"""What releases change over time: corrected quotes, price quantiles and market activity, in forms that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestline.operators.cleaning import prices_clean
from harvestline.schemas import MART_KEYS

QUOTE_KEYS = ["region", "market", "commodity", "date", "pricetype"]
#: Size of a quantile sketch. Its error is about 0.1 % of the quotes, far below the 1 % that results may be off.
SKETCH_SIZE = 2048


def quote_states(quotes: DataFrame) -> DataFrame:
    """What each release date says of each quote: the unit and price of its last row of that date.

    The release date is the day after ``release_`` in the file's name; rows of files without one are left out.
    """
    released = F.try_to_date(F.regexp_extract("file_name", "release_([0-9]{8})", 1), "yyyyMMdd")
    dated = quotes.withColumnRenamed("admin1", "region").withColumn("release_date", released).where("release_date is not null")
    return _last_states(dated.select(*QUOTE_KEYS, "release_date", "file_name", "line_no", "unit", "price"))


def _last_states(states: DataFrame) -> DataFrame:
    last = F.max(F.struct("file_name", "line_no", "unit", "price")).alias("last")
    return states.groupBy(*QUOTE_KEYS, "release_date").agg(last).select(*QUOTE_KEYS, "release_date", "last.*")


def number_versions(states: DataFrame) -> DataFrame:
    """All states in order of release, with ``version``, ``valid_to`` and whether the state ``begins`` its version.

    States that repeat the one before stay in the table, because a release that
    arrives late may come between the two. A quote has one state per release date.
    """
    by_release = Window.partitionBy(*QUOTE_KEYS).orderBy("release_date")
    said = F.struct("unit", "price")
    begins = _last_states(states).withColumn("begins", ~said.eqNullSafe(F.lag(said).over(by_release)))
    later = by_release.rowsBetween(1, Window.unboundedFollowing)
    return begins.withColumns({
        "version": F.count_if("begins").over(by_release).cast("int"),
        "valid_to": F.min(F.when(F.col("begins"), F.col("release_date"))).over(later)})


def quote_revisions(states: DataFrame) -> DataFrame:
    """One row per quote and version, with the dates between which it held."""
    return states.where("begins").select(*QUOTE_KEYS, "version", "unit", "price", F.col("release_date").alias("valid_from"), "valid_to")


def price_sketches(quotes: DataFrame) -> DataFrame:
    """Per region, commodity and month, the number of wholesale per-kg prices and a sketch of their distribution."""
    cells = prices_clean(quotes).groupBy("region", "commodity", F.trunc("date", "month").alias("month"))
    return cells.agg(F.count("price_per_kg").alias("n_quotes"), F.kll_sketch_agg_double("price_per_kg", SKETCH_SIZE).alias("sketch")).where("n_quotes > 0")


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per cell."""
    return sketches.groupBy(*MART_KEYS).agg(F.sum("n_quotes").alias("n_quotes"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def price_quantiles(sketches: DataFrame) -> DataFrame:
    """Quartiles and median per cell; each is the price of one of the cell's quotes."""
    shares = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    return sketches.select(*MART_KEYS, "n_quotes", *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(q) for q, p in shares.items()])


def monthly_activity(quotes: DataFrame) -> DataFrame:
    """Quotes per market, month and commodity; rows without a market or a date are left out."""
    known = quotes.where("market_id is not null and date is not null")
    return known.groupBy("market_id", F.trunc("date", "month").alias("month"), "commodity").agg(F.count(F.lit(1)).alias("n_quotes"))


def activity_windows(monthly: DataFrame, months: int = 3) -> DataFrame:
    """Quotes and distinct commodities per market in windows of some months, each named by its last month."""
    ends = F.explode(F.array(*[F.add_months("month", k) for k in range(months)])).alias("last_month")
    by_commodity = monthly.select("market_id", ends, "commodity", "n_quotes").groupBy("market_id", "last_month", "commodity").agg(F.sum("n_quotes").alias("n"))
    return by_commodity.groupBy("market_id", "last_month").agg(F.sum("n").alias("n_quotes"), F.count("commodity").alias("n_commodities"))
