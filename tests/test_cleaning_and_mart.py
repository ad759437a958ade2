"""Hand-computed cases for cleaning, the monthly aggregates and the mart.

All inputs here are small made-up rows built by the test; none is real data.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from harvestline.operators import cleaning
from harvestline.schemas import PRICES_SCHEMA, PRICE_COLUMNS
from harvestline.sources import cpi_by_year, decode_cpi_json, decode_weather_json, weather_daily

D = dt.date


def quote(region="NORTH X", commodity="Maize", date=D(2020, 1, 15), unit="KG", pricetype="Wholesale",
          price=10.0, market="M1", priceflag="actual"):
    return (date, region, "D1", market, 1, 0.0, 0.0, "cereals", commodity, 1, unit, priceflag, pricetype,
            "XLC", price, 1.0)


def quotes(spark, rows):
    return spark.createDataFrame(rows, PRICES_SCHEMA)


def weather_response(fetch_id, fetched_at, days, rain, temp, status=200, body=None):
    payload = {"daily": {"time": days, "precipitation_sum": rain, "temperature_2m_max": temp}}
    return (fetch_id, fetched_at, 0.0, 0.0, D(2020, 1, 1), D(2020, 12, 31), status,
            json.dumps(payload) if body is None else body)


WEATHER_SCHEMA = ("fetch_id bigint, fetched_at timestamp, latitude double, longitude double, "
                  "start_date date, end_date date, http_status int, body string")
CPI_SCHEMA = "fetch_id bigint, fetched_at timestamp, date_range string, http_status int, body string"


def cpi_response(fetch_id, fetched_at, records, status=200, body=None):
    payload = [{"page": 1}, [{"date": d, "value": v} for d, v in records]]
    return (fetch_id, fetched_at, "2015:2023", status, json.dumps(payload) if body is None else body)


def test_units_convert_to_per_kg(spark):
    units = ["KG", "50 KG", "2.5 KG", "1.5 KG", "50KG", "50 kg", "Bunch", "100 Tubers", "0 KG", "KG ",
             "2,5 KG", "20 L", "N/A", None, "00 KG", "1.5 KG KG"]
    df = quotes(spark, [quote(unit=u, price=100.0) for u in units])
    got = {r["unit"]: r["price_per_kg"] for r in cleaning.price_per_kg(df).collect()}
    assert got["KG"] == 100.0
    assert got["50 KG"] == 2.0
    assert got["2.5 KG"] == 40.0
    assert got["1.5 KG"] == pytest.approx(100 / 1.5)
    assert got["1.5 KG KG"] == pytest.approx(100 / 1.5)
    for bad in ["50KG", "50 kg", "Bunch", "100 Tubers", "0 KG", "KG ", "2,5 KG", "20 L", "N/A", None, "00 KG"]:
        assert got[bad] is None, bad


def test_pricetype_filter_is_exact(spark):
    df = quotes(spark, [quote(pricetype="Wholesale"), quote(pricetype="wholesale"), quote(pricetype=None),
                        quote(pricetype="Retail"), quote(pricetype="Wholesale ")])
    assert cleaning.filter_pricetype(df).count() == 1
    assert cleaning.filter_pricetype(df, "Retail").count() == 1


def test_weather_rejects_failed_and_ragged_responses_and_prefers_newest(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    rows = [
        weather_response(1, t[0], ["2020-01-01", "2020-01-02"], [1.0, 1.0], [20.0, 20.0]),
        weather_response(2, t[1], ["2020-01-02"], [None], [25.0]),             # newer, NULL rain wins
        weather_response(3, t[2], ["2020-01-01"], [9.0], [9.0], status=500),   # error status
        weather_response(4, t[3], ["2020-01-01", "2020-01-02"], [5.0], [5.0, 5.0]),  # ragged arrays
        weather_response(5, t[4], [], [], [], body='{"daily": {"time": ["2020-01-01"'),  # truncated
        weather_response(6, t[5], ["2020-01-03", "2020-01-03"], [1.0, 2.0], [1.0, 2.0]),  # repeated day
        weather_response(7, t[1], ["2020-01-02"], [3.0], [26.0]),              # same time, larger id wins
        weather_response(8, t[6], ["2020-02-30"], [1.0], [1.0]),               # impossible date
        weather_response(9, t[6], [], [], [], status=200, body=None),
    ]
    resp = spark.createDataFrame(rows[:-1] + [(9, t[6], 0.0, 0.0, D(2020, 1, 1), D(2020, 1, 2), 200, None)],
                                 WEATHER_SCHEMA)
    assert sorted({r["fetch_id"] for r in decode_weather_json(resp).collect()}) == [1, 2, 7]
    daily = {r["time"]: (r["precipitation_sum"], r["temperature_2m_max"]) for r in weather_daily(resp).collect()}
    assert daily == {D(2020, 1, 1): (1.0, 20.0), D(2020, 1, 2): (3.0, 26.0)}


def test_cpi_decoding_newest_wins_and_bad_responses_are_skipped(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    rows = [
        cpi_response(1, t[0], [("2021", None), ("2020", 200.0), ("2019", 180.0)]),
        cpi_response(2, t[1], [("2020", 210.0), ("2020", 211.0)]),              # a year twice
        cpi_response(3, t[2], [], body='[{"message": [{"id": "1", "value": "x"}]}]'),
        cpi_response(4, t[3], [], status=503, body=None),
        cpi_response(5, t[4], [], body='[{"page": 1}, [{"date": "2021", "value": 5'),  # truncated
        cpi_response(6, t[5], [("2019", 181.0)]),
    ]
    resp = spark.createDataFrame(rows, CPI_SCHEMA)
    assert sorted({r["fetch_id"] for r in decode_cpi_json(resp).collect()}) == [1, 6]
    got = {r["year"]: r["FP_CPI_TOTL"] for r in cpi_by_year(resp).collect()}
    assert got == {2021: None, 2020: 200.0, 2019: 181.0}


def test_drop_incomplete_keeps_complete_rows(spark):
    clean = cleaning.prices_clean(quotes(spark, [quote(), quote(unit="Bunch"), quote(price=None)]))
    assert cleaning.drop_incomplete(clean).count() == 1
    assert cleaning.drop_incomplete(clean, ["price"]).count() == 2


def test_project_prices_columns(spark):
    out = cleaning.project_prices(quotes(spark, [quote()]))
    assert out.columns == ["region", "commodity", "date", "pricetype", "priceflag", "unit", "price"]
    assert len(PRICE_COLUMNS) == 16
