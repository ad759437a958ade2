"""Merge newly landed release rows into a published mart, once per release file.

The published build keeps, per (region, commodity, month) cell, the sum and
count of per-kg prices, plus a ledger of release files already merged. A
refresh:

1. takes the quote rows that the CSV release scan accepts from files not in
   the ledger;
2. cleans them and aggregates them to per-cell sums and counts (a partial
   aggregate, so the raw history is never re-read);
3. adds those to the stored sums, recomputes only the touched cells with the
   build's weather and CPI, and keeps every other mart row as stored;
4. writes a new build with the extended ledger, verifies it and publishes it.

A rerun, or a restart after a stop, finds the files in the published ledger
and changes nothing; a stop before publication leaves the previous mart in
place, and the rerun redoes the merge from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.operators.cleaning import prices_clean as clean_prices
from harvestline.operators.mart import assemble_mart
from harvestline.plans.build import (
    Publication,
    build_region_month_mart,
    current_publication,
    monthly_price_sums,
    new_build,
    publish,
    sums_to_monthly,
    verify_mart,
    write_table,
)
from harvestline.schemas import MART_COLUMNS, MART_KEYS, PRICE_COLUMNS
from harvestline.sources.price_csv import file_status, scan_prices_csv


def _same_cell(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in MART_KEYS])


def merge_release_rows(spark: SparkSession, pub: Publication, release_lines: DataFrame) -> Publication | None:
    """Write a new build merging the unmerged release files; None when there is nothing new."""
    applied = spark.read.parquet(pub.table("applied_files"))
    lines = release_lines.join(applied, "file_name", "left_anti")
    new_files = file_status(lines).where("accepted").select("file_name")  # a rejected file may land again, corrected
    if not new_files.limit(1).count():
        return None

    rows = scan_prices_csv(lines).select(*PRICE_COLUMNS)
    nxt = new_build(pub.root)
    delta = write_table(spark, monthly_price_sums(clean_prices(rows)), nxt.table("merged_price_sums"))
    old_sums = spark.read.parquet(pub.table("monthly_price_sums"))
    touched = delta.select(*MART_KEYS).distinct()

    sums = (
        old_sums.unionByName(delta)
        .groupBy(*MART_KEYS)
        .agg(F.sum("price_sum").alias("price_sum"), F.sum("n_quotes").alias("n_quotes"),
             F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    )
    sums = write_table(spark, sums, nxt.table("monthly_price_sums"))
    touched = write_table(spark, touched, nxt.table("touched_cells"))

    wx = write_table(spark, spark.read.parquet(pub.table("weather_monthly")), nxt.table("weather_monthly"))
    cpi = write_table(spark, spark.read.parquet(pub.table("cpi_by_year")), nxt.table("cpi_by_year"))
    changed_sums = sums.join(touched, _same_cell(sums, touched), "left_semi")
    changed = assemble_mart(sums_to_monthly(changed_sums), wx, cpi)
    old_mart = spark.read.parquet(pub.table("region_month_mart"))
    kept = old_mart.join(touched, _same_cell(old_mart, touched), "left_anti")
    mart = write_table(spark, kept.unionByName(changed).select(*MART_COLUMNS), nxt.table("region_month_mart"))
    write_table(spark, applied.unionByName(new_files), nxt.table("applied_files"))
    verify_mart(mart, sums.count())
    return nxt


def incremental_mart_refresh(spark: SparkSession, root: str, prices: DataFrame, weather_responses: DataFrame,
                             cpi_responses: DataFrame, release_lines: DataFrame) -> DataFrame:
    """The published mart under ``root`` with every landed release file merged exactly once."""
    build_region_month_mart(spark, root, prices, weather_responses, cpi_responses)
    pub = current_publication(spark, root)
    nxt = merge_release_rows(spark, pub, release_lines)
    if nxt is not None:
        publish(spark, nxt)
        pub = nxt
    return spark.read.parquet(pub.table("region_month_mart"))
