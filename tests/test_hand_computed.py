"""Results worked out by hand, over small tables made up for each test."""

from __future__ import annotations

import datetime as dt

import pytest

from harvestline.operators import forecast
from harvestline.plans import build, ingest, refresh
from harvestline.schemas import PRICES_SCHEMA
from harvestline.sources import cpi, price_csv, weather
from tests.test_analysis_and_models import mart_of, month, series

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
GOOD_CPI = '[{"page": 1}, [{"date": "2023", "value": 412.5}, {"date": "2022", "value": null}]]'


def quotes(spark, rows):
    """rows: (region, market, commodity, unit, price, day); the other columns have fixed values."""
    full = [dict.fromkeys(PRICES_SCHEMA.names) | {
        "admin1": r, "market": m, "commodity": c, "unit": u, "price": float(p), "date": d, "pricetype": "Wholesale", "currency": "XLC"}
        for r, m, c, u, p, d in rows]
    return spark.createDataFrame([tuple(x[n] for n in PRICES_SCHEMA.names) for x in full], PRICES_SCHEMA)


def responses(spark, bodies):
    return spark.createDataFrame([(i, DAY, 200, b) for i, b in enumerate(bodies)], "fetch_id long, fetched_at timestamp, http_status int, body string")


def test_cpi_responses_need_the_right_json_types(spark):
    record = '[{{}}, [{{"date": {}, "value": {}}}]]'
    bad = [record.format('"2023"', v) for v in ('"abc"', '"12.5"', "true", '"NaN"', "NaN", "{}")]
    bad += [record.format("2020", "1.5"), record.format('"2023\\n"', "1"), '[{}, [{"date": "2023"}]]', GOOD_CPI + " x", GOOD_CPI + ", 1", GOOD_CPI[:-2], '[{"message": "no data"}]']
    out = cpi.decode_cpi_json(responses(spark, [GOOD_CPI, *bad])).collect()
    assert sorted((r["fetch_id"], r["year"], r["FP_CPI_TOTL"]) for r in out) == [(0, 2022, None), (0, 2023, 412.5)]


def test_weather_responses_need_the_right_json_types(spark):
    body = '{{"daily": {{"time": ["2024-01-01", "2024-01-02"], "precipitation_sum": [{}, null], "temperature_2m_max": [30, 31.5]}}}}'
    bad = [body.format('"NaN"'), body.format('"1"'), body.format("1.5") + "}", body.format("1.5") + " text", body.format("1.5, 2"), None, "{}"]
    out = weather.decode_weather_json(responses(spark, [body.format("1.5"), *bad])).collect()
    assert sorted((r["fetch_id"], r["time"].day, r["precipitation_sum"], r["temperature_2m_max"]) for r in out) == [
        (0, 1, 1.5, 30.0), (0, 2, None, 31.5)]


def test_features_baseline_and_errors(spark):
    m = mart_of(spark, series("A", range(11, 35)))
    rows = sorted(forecast.forecast_features(m).collect(), key=lambda r: r["month"])
    assert len(rows) == 23 and (rows[0]["prev_month_price"], rows[-1]["prev_month_price"]) == (11.0, 33.0)
    base = forecast.naive_baseline(forecast.series_time_split(m)).collect()
    assert len(base) == 5
    mae = forecast.SeriesModels(m).mae().collect()[0]
    assert mae["baseline_mae"] == pytest.approx(1.0) and mae["model_mae"] == pytest.approx(0.0, abs=1e-6)


def _landed(name, price, header=price_csv.HEADER):
    values = {"date": "2020-01-15", "admin1": "A", "commodity": "Maize", "unit": "KG", "pricetype": "Wholesale", "price": price}
    return [(name, 1, header), (name, 2, ",".join(values.get(n, "") for n in PRICES_SCHEMA.names))]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_rejected_file_that_lands_again_corrected_is_merged_once(spark, scratch_dir):
    prices = quotes(spark, [("A", "m", "Maize", "KG", 1, dt.date(2020, 1, 15))])
    wx, index = responses(spark, ["{}"]), responses(spark, [GOOD_CPI])

    def price(rows):
        return refresh.incremental_mart_refresh(spark, scratch_dir, prices, wx, index, _lines(spark, rows)).first()["avg_price"]

    assert price(_landed("f", "3", header="wrong")) == 1.0
    assert price(_landed("f", "3")) == 2.0
    assert price(_landed("f", "3")) == 2.0


def test_unreadable_published_mart_is_built_again(spark, scratch_dir):
    prices = quotes(spark, [("A", "m", "Maize", "KG", 1, dt.date(2020, 1, 15))])
    wx, index = responses(spark, ["{}"]), responses(spark, [GOOD_CPI])
    build.publish(spark, build.new_build(scratch_dir))  # a marker whose tables were never written
    assert build.build_region_month_mart(spark, scratch_dir, prices, wx, index).count() == 1


def test_quarantine_of_a_load_can_be_found(spark, scratch_dir):
    rows = _landed("f", "3") + [("f", 3, _landed("f", "n/a")[1][2]), ("f", 4, _landed("f", "2.5")[1][2] + "\r")]
    assert ingest.load_release_lines(spark, _lines(spark, rows), scratch_dir).count() == 1
    assert sorted(r["line_no"] for r in ingest.loaded_table(spark, scratch_dir, "quarantine").collect()) == [3, 4]
