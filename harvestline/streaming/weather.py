"""Keep the daily weather table current from a stream of landed weather responses.

Responses land as Parquet files of rows ``(fetch_id, fetched_at, latitude,
longitude, start_date, end_date, http_status, body)``, in any order and any
batches. Each micro-batch is decoded, and a streaming aggregate keeps, per day,
the values of the newest successful response that lists it (latest
``fetched_at``, then larger ``fetch_id``). Because the aggregate is a maximum,
a late response that is older than one already applied never overrides it.
The aggregate's state is checkpointed, so a restart resumes where it stopped;
the state holds one row per calendar day.

Each micro-batch appends the days it changed to ``updates``. The current table
resolves all updates by the same newest-response rule, which gives the same
answer however often a replayed batch appended its rows, so nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harvestline.schemas import WEATHER_RESPONSES_SCHEMA
from harvestline.sources.weather import WEATHER_DAILY_SQL, decode_weather_json

_UPDATE_SCHEMA = ("time date, fetched_at timestamp, fetch_id bigint, "
                  "precipitation_sum double, temperature_2m_max double")


def newest_per_day(decoded: DataFrame) -> DataFrame:
    """Per day, the newest response's values, with its ``fetched_at`` and ``fetch_id``."""
    best = F.max(F.struct("fetched_at", "fetch_id", "precipitation_sum", "temperature_2m_max"))
    return decoded.groupBy("time").agg(best.alias("b")).select(
        "time", "b.fetched_at", "b.fetch_id", "b.precipitation_sum", "b.temperature_2m_max"
    )


def start_weather_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the daily-weather stream; with ``available_now`` it stops once every landed file is in."""
    reader = spark.readStream.schema(WEATHER_RESPONSES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    best = newest_per_day(decode_weather_json(reader.parquet(landing_dir)))

    def write_updates(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("append").parquet(f"{out_dir}/updates")

    writer = (
        best.writeStream.outputMode("update").foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_weather_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily weather table as of the last committed micro-batch."""
    try:
        updates = spark.read.schema(_UPDATE_SCHEMA).parquet(f"{out_dir}/updates")
    except AnalysisException:
        updates = spark.createDataFrame([], _UPDATE_SCHEMA)
    return newest_per_day(updates).select("time", "precipitation_sum", "temperature_2m_max")


def stream_weather_daily(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Apply every landed response not yet applied, then return the current daily table."""
    query = start_weather_stream(spark, landing_dir, out_dir, checkpoint_dir, files_per_trigger)
    query.awaitTermination()
    return current_weather_daily(spark, out_dir)


# Reference SQL (DuckDB), used by the tests: once every landed response is in,
# the streamed table equals the batch daily weather.
STREAMED_WEATHER_DAILY_SQL = WEATHER_DAILY_SQL
