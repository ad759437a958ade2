"""Decoders and release scans against their independent DuckDB statements, on small and on odd data.

The odd tables hold NULL keys, repeated rows, repeated keys, unreadable
units and mis-cased regions, so they exercise the edge rules of each job.
"""

from __future__ import annotations

import pytest

from harvestline.plans import jobs
from harvestline.sources import cpi, price_csv, weather
from tests.frames import assert_same_rows, duckdb_result

CASES = {
    "decode_weather_json": (jobs.decode_weather_json, weather.DECODE_WEATHER_JSON_SQL, 1e-9),
    "weather_daily": (jobs.weather_daily, weather.WEATHER_DAILY_SQL, 1e-9),
    "decode_cpi_json": (jobs.decode_cpi_json, cpi.DECODE_CPI_JSON_SQL, 1e-9),
    "cpi_by_year": (jobs.cpi_by_year, cpi.CPI_BY_YEAR_SQL, 1e-9),
    "scan_prices_csv": (jobs.scan_prices_csv, price_csv.SCAN_PRICES_CSV_SQL, 1e-9),
    "release_file_audit": (jobs.release_file_audit, price_csv.RELEASE_FILE_AUDIT_SQL, 0.0),
}


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf_small, odd_dir, dataset, name):
    data_dir = sf_small if dataset == "small" else odd_dir
    job, sql, rtol = CASES[name]
    actual = job(spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, sql)
    assert_same_rows(actual, expected, rtol=rtol, atol=1e-9 if rtol else 0.0)
