"""Landed daily-weather service responses.

A response body is JSON of the shape
``{"daily": {"time": [...], "precipitation_sum": [...], "temperature_2m_max": [...]}, ...}``
holding parallel arrays, one position per day. Responses are landed as rows
``(fetch_id, fetched_at, ..., http_status, body)``; later fetches may re-cover
earlier days with revised values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.functions.json import is_number_or_null, json_document, json_text

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _valid_days(times: Column) -> Column:
    """Every entry is a real YYYY-MM-DD date and no day is listed twice."""
    days = F.transform(times, json_text)
    return F.forall(
        days,
        lambda t: t.isNotNull() & t.rlike(_ISO_DAY) & F.try_to_date(t, "yyyy-MM-dd").isNotNull(),
    ) & (F.size(F.array_distinct(days)) == F.size(days))


def decode_weather_json(responses: DataFrame) -> DataFrame:
    """One row per (successful response, day): fetch_id, fetched_at, time and the two values.

    A response counts only when its status is 200, its body is valid JSON and
    nothing else, and ``daily`` holds the three arrays with equal lengths, valid,
    distinct days, and numbers or nulls as values. Other responses yield no rows.
    JSON null becomes NULL. The work is a per-row generator: no shuffle.
    """
    parsed = (
        responses
        .where(F.col("http_status") == 200)
        .select("fetch_id", "fetched_at", json_document("body").alias("j"))
        .select("fetch_id", "fetched_at", F.struct(*[F.try_variant_get("j", f"$.daily.{name}", "array<variant>").alias(name)
                for name in ("time", "precipitation_sum", "temperature_2m_max")]).alias("d"))
    )
    times, rain, temp = F.col("d.time"), F.col("d.precipitation_sum"), F.col("d.temperature_2m_max")
    ok = (
        times.isNotNull() & rain.isNotNull() & temp.isNotNull()
        & (F.size(times) == F.size(rain)) & (F.size(times) == F.size(temp))
        & _valid_days(times) & F.forall(rain, is_number_or_null) & F.forall(temp, is_number_or_null)
    )
    return (
        parsed.where(ok)
        .select(
            "fetch_id", "fetched_at",
            F.inline(F.arrays_zip(times.alias("t"), rain.alias("p"), temp.alias("x"))),
        )
        .select(
            F.col("fetch_id").cast("bigint").alias("fetch_id"),
            F.col("fetched_at").cast("timestamp").alias("fetched_at"),
            F.to_date(json_text(F.col("t")), "yyyy-MM-dd").alias("time"),
            F.try_variant_get("p", "$", "double").alias("precipitation_sum"),
            F.try_variant_get("x", "$", "double").alias("temperature_2m_max"),
        )
    )


def latest_per_day(decoded: DataFrame) -> DataFrame:
    """Collapse decoded day rows to one per day, from the newest response listing it.

    Newest means the latest ``fetched_at``, then the larger ``fetch_id``. The
    winner's values are kept even when they are NULL. ``max`` over a struct
    whose leading fields are the ordering keys is a partial (map-side)
    aggregate, so a hot day never gathers its rows into one task.
    """
    best = F.max(F.struct("fetched_at", "fetch_id", "precipitation_sum", "temperature_2m_max"))
    return (
        decoded.groupBy("time").agg(best.alias("b"))
        .select("time", F.col("b.precipitation_sum").alias("precipitation_sum"),
                F.col("b.temperature_2m_max").alias("temperature_2m_max"))
    )


def weather_daily(responses: DataFrame) -> DataFrame:
    """One weather row per day, taken from the newest successful response covering it.

    A later partial refetch overrides earlier full fetches for its own days
    only, and each day appears once, so monthly rain is never double-counted.
    """
    return latest_per_day(decode_weather_json(responses))


# Reference SQL (DuckDB) over a view ``weather_responses``: the same rules,
# stated independently, used by the tests to check the Spark jobs above.
WEATHER_DAILY_CTES = r"""
weather_parsed AS (
    SELECT fetch_id, fetched_at,
           json_transform(body, '{"daily": {"time": ["VARCHAR"], "precipitation_sum": ["DOUBLE"],
                                            "temperature_2m_max": ["DOUBLE"]}}').daily AS d
    FROM weather_responses
    WHERE http_status = 200 AND json_valid(body)
),
weather_ok AS (
    SELECT fetch_id, fetched_at, d.time AS t, d.precipitation_sum AS p, d.temperature_2m_max AS x
    FROM weather_parsed
    WHERE d.time IS NOT NULL AND d.precipitation_sum IS NOT NULL AND d.temperature_2m_max IS NOT NULL
      AND len(d.time) = len(d.precipitation_sum) AND len(d.time) = len(d.temperature_2m_max)
      AND coalesce(list_bool_and(list_transform(d.time, lambda s: s IS NOT NULL
              AND regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(s, '%Y-%m-%d') IS NOT NULL)), true)
      AND len(list_distinct(d.time)) = len(d.time)
),
weather_unnested AS (
    SELECT fetch_id, fetched_at, unnest(t) AS ts, unnest(p) AS precipitation_sum, unnest(x) AS temperature_2m_max
    FROM weather_ok
),
decode_weather_json AS (
    SELECT fetch_id, fetched_at, CAST(ts AS DATE) AS time, precipitation_sum, temperature_2m_max
    FROM weather_unnested
),
weather_daily AS (
    SELECT time, precipitation_sum, temperature_2m_max
    FROM (SELECT *, row_number() OVER (PARTITION BY time ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM decode_weather_json)
    WHERE rn = 1
)"""

DECODE_WEATHER_JSON_SQL = f"""WITH {WEATHER_DAILY_CTES}
SELECT fetch_id, fetched_at, time, precipitation_sum, temperature_2m_max FROM decode_weather_json"""

WEATHER_DAILY_SQL = f"""WITH {WEATHER_DAILY_CTES}
SELECT time, precipitation_sum, temperature_2m_max FROM weather_daily"""
