"""Landed annual consumer-price-index service responses.

A body is the JSON ``[metadata, [{"date": "2023", "value": 412.5, ...}, ...]]``,
newest year first. Responses are landed as rows
``(fetch_id, fetched_at, date_range, http_status, body)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.functions.json import is_number_or_null, json_document, json_text

_YEAR = r"^[0-9]{4}\z"


def decode_cpi_json(responses: DataFrame) -> DataFrame:
    """One row per (successful response, year): fetch_id, fetched_at, year, FP_CPI_TOTL.

    A response counts only when its status is 200 and its body is a JSON array,
    and nothing else, whose second element is an array of records. Each record has
    a string ``date`` of four digits, no year twice, and a ``value`` that is a
    number or null. Other responses yield no rows. Element 0, the metadata, is
    ignored.
    """
    staged = (
        responses
        .where(F.col("http_status") == 200)
        .select("fetch_id", "fetched_at", F.try_variant_get(json_document("body"), "$[1]", "array<variant>").alias("r"))
        .where(F.col("r").isNotNull())
        .select("fetch_id", "fetched_at", F.transform("r", lambda rec: F.struct(
            json_text(F.try_variant_get(rec, "$.date", "variant")).alias("date"),
            F.try_variant_get(rec, "$.value", "variant").alias("value"))).alias("r"))
    )
    years = F.transform("r", lambda rec: rec["date"])
    ok = (
        F.forall("r", lambda rec: rec["date"].isNotNull() & rec["date"].rlike(_YEAR) & is_number_or_null(rec["value"]))
        & (F.size(F.array_distinct(years)) == F.size("r"))
    )
    return (
        staged.where(ok)
        .select("fetch_id", "fetched_at", F.inline("r"))
        .select(
            F.col("fetch_id").cast("bigint").alias("fetch_id"),
            F.col("fetched_at").cast("timestamp").alias("fetched_at"),
            F.col("date").cast("int").alias("year"),
            F.try_variant_get("value", "$", "double").alias("FP_CPI_TOTL"),
        )
    )


def cpi_by_year(responses: DataFrame) -> DataFrame:
    """One CPI value per year, from the newest successful response listing the year.

    Newest means the latest ``fetched_at``, then the larger ``fetch_id``; its
    value wins even when NULL. Each year appears once, so a join on year never
    multiplies monthly rows.
    """
    best = F.max(F.struct("fetched_at", "fetch_id", "FP_CPI_TOTL"))
    return (
        decode_cpi_json(responses).groupBy("year").agg(best.alias("b"))
        .select("year", F.col("b.FP_CPI_TOTL").alias("FP_CPI_TOTL"))
    )


# Reference SQL (DuckDB) over a view ``cpi_responses``, used by the tests.
CPI_BY_YEAR_CTES = r"""
cpi_ok AS (
    SELECT fetch_id, fetched_at,
           json_transform(json_extract(body, '$[1]'), '[{"date": "VARCHAR", "value": "DOUBLE"}]') AS r
    FROM cpi_responses
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
      AND json_array_length(body) >= 2 AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
),
cpi_valid AS (
    SELECT * FROM cpi_ok
    WHERE r IS NOT NULL
      AND coalesce(list_bool_and(list_transform(r, lambda e: e IS NOT NULL AND e.date IS NOT NULL
              AND regexp_full_match(e.date, '[0-9]{4}'))), true)
      AND len(list_distinct(list_transform(r, lambda e: e.date))) = len(r)
),
decode_cpi_json AS (
    SELECT fetch_id, fetched_at, CAST(e.date AS INTEGER) AS year, e.value AS FP_CPI_TOTL
    FROM (SELECT fetch_id, fetched_at, unnest(r) AS e FROM cpi_valid)
),
cpi_by_year AS (
    SELECT year, FP_CPI_TOTL
    FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM decode_cpi_json)
    WHERE rn = 1
)"""

DECODE_CPI_JSON_SQL = f"""WITH {CPI_BY_YEAR_CTES}
SELECT fetch_id, fetched_at, year, FP_CPI_TOTL FROM decode_cpi_json"""

CPI_BY_YEAR_SQL = f"""WITH {CPI_BY_YEAR_CTES}
SELECT year, FP_CPI_TOTL FROM cpi_by_year"""
