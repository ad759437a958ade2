"""Batch load of landed release lines: quotes, quarantine and file audit as stored tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.schemas import PRICE_COLUMNS
from harvestline.sources.price_csv import audit_parsed_lines, parse_release_lines, split_parsed_lines


def load_release_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Write the accepted quote rows, the quarantined lines and the per-file audit; return the quotes.

    Each load goes to a new folder ``<root>/loads/<id>`` holding ``quotes``,
    ``quarantine`` and ``files``, so a load never touches an earlier one. Every
    line is parsed once, into a stored table that the three are made from. The
    finished load is recorded, so ``loaded_table`` finds its tables.
    """
    load = uuid.uuid4().hex
    base = f"{root.rstrip('/')}/loads/{load}"
    parse_release_lines(lines).write.parquet(f"{base}/lines")
    parsed = spark.read.parquet(f"{base}/lines")
    audit_parsed_lines(parsed).write.parquet(f"{base}/files")
    quotes, quarantine = split_parsed_lines(parsed, spark.read.parquet(f"{base}/files"))
    quotes.write.parquet(f"{base}/quotes")
    quarantine.write.parquet(f"{base}/quarantine")
    record = spark.createDataFrame([(load, dt.datetime.now(dt.timezone.utc))], "load_id string, loaded_at timestamp")
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_loads")
    return spark.read.parquet(f"{base}/quotes").select("file_name", "line_no", *PRICE_COLUMNS)


def loaded_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``quotes``, ``quarantine`` or ``files`` of the newest finished load under ``root``."""
    loads = spark.read.schema("load_id string, loaded_at timestamp").json(f"{root.rstrip('/')}/_loads")
    newest = loads.orderBy(F.desc("loaded_at"), F.desc("load_id")).first()
    return spark.read.parquet(f"{root.rstrip('/')}/loads/{newest['load_id']}/{name}")
