"""Continuous ingestion of landed CSV release files of price quotes.

Landing layout: each release file lands whole as a text file inside a folder
named ``file_name=<release path>`` under the landing folder (the layout
Spark's partitioned text writer produces). The stream reads files line by line
in ordinary splits, so many tasks share a large file. A micro-batch always
holds whole files, so each is accepted or rejected by its header exactly as the
batch scan does it.

Exactly-once: the file source records in its checkpoint which files each
micro-batch holds, so a replayed batch holds the same files. Every attempt at
a batch writes into its own folder and, once all its outputs are written,
appends one record to ``_commits``. Readers take exactly one committed attempt
per batch, so an attempt cut short by a failure is never read and nothing is
deleted. Restarting with the same checkpoint resumes after the last batch the
stream committed, so no file is loaded twice or skipped.

Outputs under ``out_dir``:

    lines/batch_id=N/attempt=A        every line, parsed once; the other outputs are made from it
    quotes/batch_id=N/attempt=A       accepted rows: file_name, line_no and the 16 typed columns
    quarantine/batch_id=N/attempt=A   malformed data lines: file_name, line_no, line
    files/batch_id=N/attempt=A        per-file audit (status and line counts)
    <summary>/batch_id=N/attempt=A    optional summaries of the accepted rows
    _commits/                         one JSON record (batch_id, attempt) per finished attempt
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harvestline.schemas import PRICES_SCHEMA
from harvestline.sources.price_csv import SCAN_PRICES_CSV_SQL, audit_parsed_lines, number_lines, parse_release_lines, split_parsed_lines

LANDED_SCHEMA = "value string, file_name string"
ATTEMPT_SCHEMA = "batch_id bigint, attempt string"
#: Size up to which landed files share a micro-batch.
BATCH_BYTES = 256 << 20
#: Names of extra outputs, and what makes each from a micro-batch's accepted rows.
Summaries = Mapping[str, Callable[[DataFrame], DataFrame]]


def read_landed_releases(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of landed release files, with the file and split each was read from.

    Every micro-batch has a fixed cost of some seconds. So unless their number is
    given, as many files share one as ``BATCH_BYTES`` allows.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").schema(LANDED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.load(landing_dir).select(
        "file_name", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def ingest_release_batch(landed: DataFrame, batch_id: int, out_dir: str, summaries: Summaries | None = None) -> None:
    """Parse the lines of one micro-batch, write its outputs, then record the attempt."""
    attempt = uuid.uuid4().hex
    spark = landed.sparkSession
    parse_release_lines(number_lines(landed)).write.parquet(_attempt_dir(out_dir, "lines", batch_id, attempt))
    parsed = spark.read.parquet(_attempt_dir(out_dir, "lines", batch_id, attempt))
    audit_parsed_lines(parsed).write.parquet(_attempt_dir(out_dir, "files", batch_id, attempt))
    rows, bad = split_parsed_lines(parsed, spark.read.parquet(_attempt_dir(out_dir, "files", batch_id, attempt)))
    rows.write.parquet(_attempt_dir(out_dir, "quotes", batch_id, attempt))
    bad.write.parquet(_attempt_dir(out_dir, "quarantine", batch_id, attempt))
    for name, summarise in (summaries or {}).items():
        stored = spark.read.parquet(_attempt_dir(out_dir, "quotes", batch_id, attempt))
        summarise(stored).write.parquet(_attempt_dir(out_dir, name, batch_id, attempt))
    record = spark.createDataFrame([(int(batch_id), attempt)], ATTEMPT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{out_dir}/_commits")


def _attempt_dir(out_dir: str, table: str, batch_id: int, attempt: str) -> str:
    return f"{out_dir}/{table}/batch_id={batch_id}/attempt={attempt}"


def start_release_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_trigger: int | None = None, available_now: bool = True,
                         summaries: Summaries | None = None) -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it stops once every landed file is in."""
    writer = (
        read_landed_releases(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: ingest_release_batch(df, bid, out_dir, summaries))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_output(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """Rows of one output, from one finished attempt per micro-batch (the first by attempt id)."""
    try:
        commits = spark.read.schema(ATTEMPT_SCHEMA).json(f"{out_dir}/_commits")
    except AnalysisException:  # nothing has been ingested yet
        return spark.createDataFrame([], schema)
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    rows = spark.read.schema(f"{schema}, {ATTEMPT_SCHEMA}").parquet(f"{out_dir}/{table}")
    return rows.join(chosen, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def ingested_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quote rows written by the ingestion stream so far."""
    schema = ", ".join(["file_name string", "line_no bigint"]
                       + [f"{f.name} {f.dataType.simpleString()}" for f in PRICES_SCHEMA.fields])
    return read_output(spark, out_dir, "quotes", schema)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quarantined lines written by the ingestion stream so far."""
    return read_output(spark, out_dir, "quarantine", "file_name string, line_no bigint, line string")


def stream_price_releases(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every landed release file not yet ingested, then return all ingested quote rows."""
    query = start_release_ingest(spark, landing_dir, out_dir, checkpoint_dir, files_per_trigger)
    query.awaitTermination()
    return ingested_quotes(spark, out_dir)


# Reference SQL (DuckDB), used by the tests: once every landed file is in, the
# streamed quotes equal the batch scan of the same release lines.
STREAMED_QUOTES_SQL = SCAN_PRICES_CSV_SQL
