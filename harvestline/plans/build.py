"""Build, verify and publish the mart; reuse a published one unless forced.

Layout under a publication root (shared storage):

    builds/<build_id>/prices                 raw quotes as read (16 checked columns)
    builds/<build_id>/prices_clean
    builds/<build_id>/weather_daily
    builds/<build_id>/cpi_by_year
    builds/<build_id>/weather_monthly
    builds/<build_id>/monthly_price_sums     per-cell sum and count, for incremental merges
    builds/<build_id>/prices_monthly
    builds/<build_id>/region_month_mart
    builds/<build_id>/applied_files          release files already merged into this build
    _published/                              one small JSON record per publication

Every build goes to a fresh directory and each stage is read back from its
written table, which cuts lineage and makes a rerun independent of any
half-written earlier attempt. The mart is verified (schema, row count, unique
key) before publication. Publishing appends one marker record, a single-file
commit, so readers see either the previous publication or the new one and
never a partial build. A failed or stopped build publishes nothing and leaves
the previous mart readable and unchanged.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestline.operators.cleaning import prices_clean as clean_prices
from harvestline.operators.mart import assemble_mart, exact_mean, weather_monthly as monthly_weather
from harvestline.schemas import MART_COLUMNS, MART_KEYS
from harvestline.sources.cpi import cpi_by_year as annual_cpi
from harvestline.sources.tables import conform_prices
from harvestline.sources.weather import weather_daily as daily_weather

MART_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("rainfall_mm", T.DoubleType()),
    T.StructField("avg_temp_c", T.DoubleType()),
    T.StructField("cpi", T.DoubleType()),
    T.StructField("real_price", T.DoubleType()),
])


class BuildError(RuntimeError):
    """A build did not pass verification; nothing was published."""


@dataclass(frozen=True)
class Publication:
    root: str
    build_id: str

    @property
    def build_dir(self) -> str:
        return f"{self.root}/builds/{self.build_id}"

    def table(self, name: str) -> str:
        return f"{self.build_dir}/{name}"


def current_publication(spark: SparkSession, root: str, table: str = "region_month_mart") -> Publication | None:
    """The newest published build under ``root`` whose ``table`` can be read, or None."""
    try:
        marks = spark.read.schema("build_id string, published_at timestamp").json(f"{root}/_published")
    except AnalysisException:
        return None
    for mark in marks.orderBy(F.col("published_at").desc(), F.col("build_id").desc()).toLocalIterator():
        found = Publication(root, mark["build_id"])
        if is_readable(spark, found, table):
            return found
    return None


def is_readable(spark: SparkSession, pub: Publication, table: str = "region_month_mart") -> bool:
    """Whether a published table is there and can be read; a mart must also have its columns."""
    columns = MART_COLUMNS if table == "region_month_mart" else ["*"]
    try:
        spark.read.parquet(pub.table(table)).select(*columns).limit(1).collect()
    except PySparkException:
        return False
    return True


def new_build(root: str) -> Publication:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return Publication(root, f"{stamp}-{uuid.uuid4().hex[:8]}")


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a fresh ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def sums_to_monthly(sums: DataFrame) -> DataFrame:
    """Monthly mean price from per-cell sums and counts (the mean Spark's ``avg`` computes)."""
    mean = exact_mean(F.col("price_sum") / F.col("n_quotes"), F.col("lowest"), F.col("highest"))
    return sums.select(*MART_KEYS, mean.alias("avg_price"))


def monthly_price_sums(clean: DataFrame) -> DataFrame:
    """Per (region, commodity, month): sum, count and extremes of per-kg prices; mergeable across loads."""
    return (
        clean.groupBy("region", "commodity", F.trunc("date", "month").alias("month"))
        .agg(F.sum("price_per_kg").alias("price_sum"), F.count("price_per_kg").alias("n_quotes"),
             F.min("price_per_kg").alias("lowest"), F.max("price_per_kg").alias("highest"))
        .where(F.col("n_quotes") > 0)
    )


def verify_mart(mart: DataFrame, expected_rows: int) -> None:
    """Raise ``BuildError`` unless the stored mart is complete and well formed."""
    got = [(f.name, f.dataType) for f in mart.schema.fields]
    want = [(f.name, f.dataType) for f in MART_SCHEMA.fields]
    if got != want:
        raise BuildError(f"mart schema {got} differs from {want}")
    stats = mart.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(*[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in MART_KEYS]),
                         F.struct(*[F.col(k).isNull() for k in MART_KEYS])).alias("keys"),
        F.count(F.when(F.col("avg_price").isNull(), 1)).alias("no_price"),
    ).collect()[0]
    if stats["n"] != expected_rows:
        raise BuildError(f"mart has {stats['n']} rows, expected {expected_rows}")
    if stats["keys"] != stats["n"]:
        raise BuildError("mart key (region, commodity, month) is not unique")
    if stats["no_price"]:
        raise BuildError("mart has rows without avg_price")


def publish(spark: SparkSession, pub: Publication) -> None:
    """Append the publication marker: the single atomic step of a build."""
    mark = spark.createDataFrame(
        [(pub.build_id, dt.datetime.now(dt.timezone.utc))],
        "build_id string, published_at timestamp",
    )
    mark.coalesce(1).write.mode("append").json(f"{pub.root}/_published")


def build_mart_tables(spark: SparkSession, pub: Publication, prices: DataFrame,
                      weather_responses: DataFrame, cpi_responses: DataFrame) -> DataFrame:
    """Write every stage of a build under ``pub`` and return the stored, verified mart."""
    stored_prices = write_table(spark, conform_prices(prices), pub.table("prices"))
    clean = write_table(spark, clean_prices(stored_prices), pub.table("prices_clean"))
    daily = write_table(spark, daily_weather(weather_responses), pub.table("weather_daily"))
    cpi = write_table(spark, annual_cpi(cpi_responses), pub.table("cpi_by_year"))
    if cpi.groupBy("year").count().where("count > 1").limit(1).count():
        raise BuildError("CPI lists a year twice; joining it would repeat monthly rows")
    wx = write_table(spark, monthly_weather(daily), pub.table("weather_monthly"))
    sums = write_table(spark, monthly_price_sums(clean), pub.table("monthly_price_sums"))
    monthly = write_table(spark, sums_to_monthly(sums), pub.table("prices_monthly"))
    mart = write_table(spark, assemble_mart(monthly, wx, cpi).select(*MART_COLUMNS), pub.table("region_month_mart"))
    write_table(spark, spark.createDataFrame([], "file_name string"), pub.table("applied_files"))
    verify_mart(mart, monthly.count())
    return mart


def build_region_month_mart(spark: SparkSession, root: str, prices: DataFrame,
                            weather_responses: DataFrame, cpi_responses: DataFrame,
                            force: bool = False) -> DataFrame:
    """The published mart under ``root``: reused when complete, else built, verified and published.

    With ``force`` a new build is made even when one is published. Missing
    price columns raise before anything is written.
    """
    conform_prices(prices)
    current = current_publication(spark, root)
    if current is not None and not force:
        return spark.read.parquet(current.table("region_month_mart"))
    pub = new_build(root)
    build_mart_tables(spark, pub, prices, weather_responses, cpi_responses)
    publish(spark, pub)
    return spark.read.parquet(pub.table("region_month_mart"))
