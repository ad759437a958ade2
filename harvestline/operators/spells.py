"""Price moves during dry spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestline.functions.numeric import pct_change


def dry_months(daily: DataFrame, days: int = 10, dry_below: float = 1.0) -> DataFrame:
    """Months with a day of a dry spell: at least ``days`` consecutive days with less rain than ``dry_below`` mm.

    A spell is made of runs of exactly ``days`` dry days. Each dry day counts
    towards every run that it may belong to, and the runs that reach ``days``
    are complete, so days never need to be put in order.
    """
    starts = daily.where(F.col("precipitation_sum") < dry_below).select(
        F.explode(F.sequence(F.date_sub("time", days - 1), F.col("time"))).alias("start"))
    runs = starts.groupBy("start").count().where(F.col("count") == days)
    first, last = F.trunc("start", "month"), F.trunc(F.date_add("start", days - 1), "month")
    return runs.select(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")).distinct()


def dry_spell_effect(monthly: DataFrame, daily: DataFrame, days: int = 10) -> DataFrame:
    """Per commodity and calendar month, the mean price move of months with and without a dry spell.

    A move is the percentage change between two consecutive months of a series and
    belongs to the later one. Moves of months without any weather are left out. The
    weather has one row per month, so it is broadcast.
    """
    known = monthly.dropna(subset=["region", "commodity", "month"])
    series = Window.partitionBy("region", "commodity").orderBy("month")
    before = known.withColumns({"earlier": F.lag("avg_price").over(series), "earlier_month": F.lag("month").over(series)})
    moves = before.where((F.add_months("earlier_month", 1) == F.col("month")) & (F.col("earlier") != 0)).select(
        "commodity", "month", pct_change(F.col("avg_price"), F.col("earlier")).alias("move"))
    observed = daily.select(F.trunc("time", "month").alias("month")).distinct()
    weather = observed.join(dry_months(daily, days).withColumn("dry", F.lit(True)), "month", "left")
    dry = F.coalesce("dry", F.lit(False))
    return moves.join(F.broadcast(weather), "month").groupBy("commodity", F.month("month").alias("month_num")).agg(
        F.count_if(dry).alias("dry_moves"), F.avg(F.when(dry, F.col("move"))).alias("dry_change_pct"),
        F.count_if(~dry).alias("other_moves"), F.avg(F.when(~dry, F.col("move"))).alias("other_change_pct"))
