"""The outlook jobs against values worked out by hand or by plain Python, over small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestline.operators import forecast, outlook
from tests.test_analysis_and_models import mart_of, month, series
from tests.test_hand_computed import quotes


def weather_of(spark, rain):
    return spark.createDataFrame([(month(i), float(r), 20.0) for i, r in enumerate(rain)], "month date, rainfall_mm double, avg_temp_c double")


def wavy(n, seed):
    pick = random.Random(seed)
    return [round(20 + i / 3 + 5 * math.sin(i) + pick.random() * 4, 2) for i in range(n)]


def test_currency_effect_splits_the_change(spark):
    local = quotes(spark, [("A", "m", "Maize", "2 KG", p, month(i)) for p, i in ((20, 0), (20, 0), (30, 12), (50, 14))] + [("A", "m", "Maize", "Bunch", 9, month(0))])
    rows = outlook.currency_effect(local.withColumn("usdprice", F.lit(10.0))).orderBy("month").collect()
    assert [(r["local_price"], r["usd_price"], r["exchange_rate"]) for r in rows] == [(10, 5, 2), (15, 5, 3), (25, 5, 5)]
    assert [(r["local_yoy_pct"], r["usd_yoy_pct"], r["currency_yoy_pct"]) for r in rows] == [(None,) * 3, (50, 0, 50), (None,) * 3]
    assert outlook.currency_effect(local).isEmpty()


def test_seasonal_index_takes_the_trend_out(spark):
    peak = [24 if i % 12 == 3 else 12 for i in range(37)]
    gap = [x for x in series("C", [5] * 20) if x[2] != month(9)]
    rows = outlook.seasonal_price_index(mart_of(spark, series("A", [2.2] * 25) + series("B", peak) + gap)).collect()
    found = {(r["region"], r["month_num"]): (r["seasonal_index"], r["n_years"]) for r in rows}
    assert {v[0] for k, v in found.items() if k[0] == "A"} == {100.0} and found["A", 7][1] == 2 and found["A", 8][1] == 1
    assert found["B", 4] == (pytest.approx(100 * 24 / 13), 2) and found["B", 5] == (pytest.approx(100 * 12 / 13), 2)
    assert not any(k[0] == "C" for k in found)


def test_forecast_band_matches_a_plain_replay(spark):
    months = [month(i) for i in range(31) if i != 27]
    prices = wavy(30, 1)
    m = mart_of(spark, series("A", prices, months=months))
    fit = forecast.SeriesModels(m).fits().where("fit = 'train'").first()
    errors = {1: [], 2: [], 3: []}
    for origin in range(math.floor(0.8 * 29), 29):
        known = prices[: origin + 1]
        for step in errors:
            at = month(months.index(months[origin]) + (origin >= 27) + step)
            known.append(fit["intercept"] + fit["coef_prev"] * known[-1] + fit["coef_rolling"] * sum(known[-3:]) / 3 + fit["coef_month"] * at.month)
            if at in months:
                errors[step].append(abs(prices[months.index(at)] - known[-1]))
    for r in outlook.forecast_band(m).collect():
        missed = sorted(errors[r["step"]])
        margin = next(e for i, e in enumerate(missed, 1) if i >= 0.8 * len(missed))
        assert r["n_errors"] == len(missed)
        assert (r["lower"], r["upper"]) == (pytest.approx(r["forecast"] - margin), pytest.approx(r["forecast"] + margin))


def test_price_drivers_match_plain_least_squares(spark):
    n, pick = 40, random.Random(3)
    rain, rate = [pick.random() * 90 for _ in range(n)], [2 + pick.random() for _ in range(n)]
    prices = {"A": wavy(n, 4), "B": wavy(n, 5)}
    landed = quotes(spark, [("A", "m", "Rice", "KG", 10 * rate[i], month(i)) for i in range(n)]).withColumn("usdprice", F.lit(10.0))
    m = mart_of(spark, series("A", prices["A"]) + series("B", prices["B"]) + series("A", [7] * n, commodity="Salt"))
    found = {r["commodity"]: r for r in outlook.price_drivers(m, weather_of(spark, rain), landed).collect()}
    moves = [(p[i], p[i - 1], i) for p in prices.values() for i in range(2, n)]
    y = np.array([math.log(a / b) for a, b, _ in moves])
    wet = np.array([[rain[i - 1], rain[i - 2]] for *_, i in moves])
    money = np.array([[math.log(rate[i] / rate[i - 1])] for *_, i in moves])
    season = np.array([[float(i % 12 == k) for k in range(11)] for *_, i in moves])

    def r2(*drivers):
        x = np.hstack([np.ones((len(y), 1)), *drivers])
        return 1 - ((y - x @ np.linalg.lstsq(x, y)[0]) ** 2).sum() / ((y - y.mean()) ** 2).sum()

    full = r2(wet, money, season)
    expected = (len(y), full, full - r2(money, season), full - r2(wet, season), full - r2(wet, money))
    assert tuple(found["Maize"])[1:] == pytest.approx(expected, abs=1e-9)
    assert tuple(found["Salt"])[1:] == (n - 2, None, None, None, None)


def test_shock_warnings_learn_from_older_months(spark):
    prices = [100 + i % 2 + (40 if i % 12 == 6 else 0) for i in range(60)]
    warned = outlook.price_shock_warning(mart_of(spark, series("A", prices) + series("B", prices[:2])))
    rows = warned.where("region = 'A'").orderBy("month").collect()
    assert [r["split"] for r in rows] == ["train"] * 42 + ["gap"] * 3 + ["test"] * 12 + ["open"] * 3
    assert [i for i, r in enumerate(rows) if r["shock_ahead"]] == [i for i in range(57) if i % 12 in (3, 4, 5)]
    assert all(0 < r["probability"] < 1 for r in warned.collect())
    for r in outlook.shock_warning_error(warned).collect():
        assert r["model_log_loss"] < r["base_log_loss"]


def test_recommendation_names_the_most_volatile_region(spark):
    m = mart_of(spark, series("A", range(10, 26)) + series("B", range(10, 42, 2)) + series("C", [1, 900]) + series("B", [3] * 5, commodity="Rice"))
    rows = outlook.recommendation_report(m, weather_of(spark, [5, 9, 9] + [1] * 13)).collect()
    assert [(r["commodity"], r["region"], r["wettest_month"]) for r in rows] == [("Maize", "B", 2)]
    assert (rows[0]["nominal_rise_pct"], rows[0]["cpi_rise_pct"], rows[0]["real_rise_pct"]) == (300, 0, 300)
    assert rows[0]["mae_gain_pct"] == pytest.approx(100, abs=1e-3) and rows[0]["outlook_pct"] == pytest.approx(15, abs=1e-3)
