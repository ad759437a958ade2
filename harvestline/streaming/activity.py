"""Which markets report: quotes per market in moving windows, counted as release files land.

Each micro-batch adds its quotes per market, month and commodity to the outputs
of the release ingestion, which holds every file exactly once. Windows are made
from these counts when they are read, so a quote counts in its own windows
however late it arrives, and no state has to be kept open for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestline.operators.revisions import activity_windows, monthly_activity
from harvestline.streaming.releases import read_output, start_release_ingest

SUMMARIES = {"activity": monthly_activity}
COUNTS_SCHEMA = "market_id bigint, month date, commodity string, n_quotes bigint"


def current_market_activity(spark: SparkSession, out_dir: str, months: int = 3) -> DataFrame:
    """Quotes and distinct commodities per market and window, over all files counted so far.

    The ingestion must have been started with ``SUMMARIES``.
    """
    return activity_windows(read_output(spark, out_dir, "activity", COUNTS_SCHEMA), months)


def market_activity(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Count every landed release file not yet counted, then return all windows."""
    start_release_ingest(spark, landing_dir, out_dir, checkpoint_dir, files_per_trigger, summaries=SUMMARIES).awaitTermination()
    return current_market_activity(spark, out_dir)
