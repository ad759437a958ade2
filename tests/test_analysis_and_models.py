"""Hand-computed cases for the series windows, rankings and the price models.

Every mart below is made up by the test: small series with chosen prices.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from harvestline.operators import forecast, pooled
from harvestline.operators.ols import fit_groups

MART_SCHEMA = ("region string, commodity string, month date, avg_price double, rainfall_mm double, "
               "avg_temp_c double, cpi double, real_price double")


def month(i: int, start: dt.date = dt.date(2020, 1, 1)) -> dt.date:
    y, m = divmod(start.month - 1 + i, 12)
    return dt.date(start.year + y, m + 1, 1)


def mart_of(spark, rows):
    """rows: (region, commodity, month, price[, rainfall])."""
    full = [(r[0], r[1], r[2], float(r[3]), (r[4] if len(r) > 4 else 1.0), 25.0, 100.0, float(r[3]))
            for r in rows]
    return spark.createDataFrame(full, MART_SCHEMA)


def series(region, prices, commodity="Maize", start=dt.date(2020, 1, 1), months=None):
    months = months or [month(i, start) for i in range(len(prices))]
    return [(region, commodity, m, p) for m, p in zip(months, prices)]


def _rank_mart(spark, with_d=False):
    rows = series("A", [1, 5, 9]) + series("B", [1, 2]) + series("C", [7])
    if with_d:
        rows += series("D", [1, 2])
    return mart_of(spark, rows)


def test_exact_fit_series(spark):
    m = mart_of(spark, series("A", range(11, 35)))
    models = forecast.SeriesModels(m)
    split = forecast.series_time_split(m).collect()
    assert sum(r["is_train"] for r in split) == 18 and sum(not r["is_train"] for r in split) == 5
    fits = {r["fit"]: r for r in models.fits().collect()}
    for fit in fits.values():
        assert fit["intercept"] == pytest.approx(1.0, abs=1e-6)
        assert fit["coef_prev"] == pytest.approx(1.0, abs=1e-6)
        assert fit["coef_rolling"] == pytest.approx(0.0, abs=1e-6)
        assert fit["coef_month"] == pytest.approx(0.0, abs=1e-6)
    card = models.scorecard().collect()[0]
    assert card["baseline_mae"] == pytest.approx(1.0) and card["model_mae"] == pytest.approx(0.0, abs=1e-6)
    assert card["beats_baseline"] is True
    fc = sorted((r["step"], r["forecast"]) for r in models.forecast().collect())
    assert [f for _, f in fc] == pytest.approx([35.0, 36.0, 37.0], abs=1e-6)
    assert models.stitched().count() == 27
    bridge = sorted((r["step"], r["month"], r["forecast"]) for r in models.bridged().collect())
    assert bridge[0] == (0, month(23), 34.0)


def test_flat_series_min_norm(spark):
    m = mart_of(spark, series("F", [5.0] * 14))
    models = forecast.SeriesModels(m)
    for fit in models.fits().collect():
        assert (fit["coef_prev"], fit["coef_rolling"], fit["coef_month"]) == (0.0, 0.0, 0.0)
        assert fit["intercept"] == pytest.approx(5.0)
    assert [r["forecast"] for r in models.forecast().collect()] == pytest.approx([5.0, 5.0, 5.0])
    card = models.scorecard().collect()[0]
    assert card["model_mae"] == pytest.approx(0.0) and card["baseline_mae"] == 0.0
    assert card["beats_baseline"] is False


def test_recursion_feeds_predictions_back(spark):
    table = spark.createDataFrame(
        [("A", "Maize", 1.0, 0.5, 0.25, 0.1, dt.date(2020, 11, 1), 9.0, [3.0, 6.0, 9.0])],
        "region string, commodity string, full_intercept double, full_coef_prev double, "
        "full_coef_rolling double, full_coef_month double, last_month date, last_price double, recent array<double>")
    out = sorted((r["month"], r["forecast"]) for r in forecast.recursive_forecast(table).collect())
    assert [m for m, _ in out] == [dt.date(2020, 12, 1), dt.date(2021, 1, 1), dt.date(2021, 2, 1)]
    assert [f for _, f in out] == pytest.approx([8.2, 7.133333, 6.794444], abs=1e-6)


def test_tail_state(spark):
    m = mart_of(spark, series("A", [1, 2, 3, 4]) + series("B", [7]))
    got = {r["region"]: r for r in forecast.series_tail_state(m).collect()}
    assert got["A"]["recent"] == [2.0, 3.0, 4.0] and got["A"]["last_price"] == 4.0 and got["A"]["n_months"] == 4
    assert got["B"]["recent"] == [7.0]


def test_pooled_split_cuts_inside_a_month(spark):
    rows = []
    for region in ("A", "B", "C"):
        for i in range(5):
            rows.append((region, "Maize", month(i), 10.0 + i, None if i < 2 else 5.0 + i))
    m = mart_of(spark, rows)
    split = pooled.pooled_time_split(m).collect()
    assert len(split) == 9
    test = sorted((r["region"], r["month"]) for r in split if not r["is_train"])
    assert test == [("B", month(4)), ("C", month(4))]


def test_fits_match_numpy_lstsq(spark):
    rng = np.random.default_rng(7)
    rows, data = [], {}
    for g in range(5):
        x = rng.normal(size=(30, 3)) * [10, 3, 1]
        y = x @ rng.normal(size=3) + rng.normal(size=30) + 4
        data[g] = (x, y)
        rows += [(g, *map(float, xi), float(yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, y double")
    fits = {r["g"]: r for r in fit_groups(df, ["g"], ["a", "b", "c"], "y", ["ca", "cb", "cc"]).collect()}
    for g, (x, y) in data.items():
        xc = x - x.mean(axis=0)
        beta, *_ = np.linalg.lstsq(xc, y - y.mean(), rcond=None)
        got = fits[g]
        assert [got["ca"], got["cb"], got["cc"]] == pytest.approx(list(beta), rel=1e-8)
        assert got["intercept"] == pytest.approx(y.mean() - x.mean(axis=0) @ beta, rel=1e-8)


def test_collinear_fit_is_min_norm(spark):
    xs = [float(i) for i in range(10)]
    rows = [(0, x, 2 * x, 1.0 + 3 * x) for x in xs]
    df = spark.createDataFrame(rows, "g int, a double, b double, y double")
    got = fit_groups(df, ["g"], ["a", "b"], "y", ["ca", "cb"]).collect()[0]
    x = np.array([[x, 2 * x] for x in xs])
    beta = np.linalg.pinv(x - x.mean(axis=0)) @ (np.array([r[3] for r in rows]) - np.mean([r[3] for r in rows]))
    assert [got["ca"], got["cb"]] == pytest.approx(list(beta), rel=1e-8)


def test_one_series_alone_equals_batch(spark):
    rows = series("A", [float(x % 7) + 3 for x in range(20)]) + series("B", [float(x % 5) + 1 for x in range(16)])
    m = mart_of(spark, rows)
    batch = forecast.SeriesModels(m).stitched().where("region = 'A'").collect()
    alone = forecast.SeriesModels(m.where("region = 'A'")).stitched().collect()
    key = lambda r: r["month"]
    for a, b in zip(sorted(batch, key=key), sorted(alone, key=key)):
        assert a["month"] == b["month"] and a["actual"] == b["actual"]
        assert (a["forecast"] is None) == (b["forecast"] is None)
        if a["forecast"] is not None:
            assert a["forecast"] == pytest.approx(b["forecast"], rel=1e-9)


def test_regional_dispersion(spark):
    from harvestline.operators.indicators import regional_price_dispersion

    rows = [("A", "Maize", month(0), 2.0), ("B", "Maize", month(0), 4.0), ("C", "Maize", month(0), 6.0),
            ("A", "Maize", month(1), 0.0), ("B", "Maize", month(1), 3.0), (None, "Maize", month(0), 100.0),
            ("A", "Rice", month(0), 5.0)]
    got = {(r["commodity"], r["month"]): r for r in regional_price_dispersion(mart_of(spark, rows)).collect()}
    first = got[("Maize", month(0))]
    assert (first["n_regions"], first["min_price"], first["max_price"], first["mean_price"]) == (3, 2.0, 6.0, 4.0)
    assert first["price_cv"] == pytest.approx(0.5) and first["max_min_ratio"] == pytest.approx(3.0)
    assert got[("Maize", month(1))]["max_min_ratio"] is None
    assert got[("Rice", month(0))]["price_cv"] is None


def test_year_over_year_matches_calendar_month(spark):
    from harvestline.operators.indicators import nominal_vs_real_yoy

    months = [dt.date(2019, 1, 1), dt.date(2019, 3, 1), dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)]
    m = mart_of(spark, series("A", [10, 0, 15, 99, 7], months=months))
    got = {r["month"]: r["nominal_yoy_pct"] for r in nominal_vs_real_yoy(m).collect()}
    assert got[dt.date(2020, 1, 1)] == pytest.approx(50.0)
    assert got[dt.date(2020, 2, 1)] is None
    assert got[dt.date(2020, 3, 1)] is None
    assert got[dt.date(2019, 1, 1)] is None


def test_price_shock_flags(spark):
    from harvestline.operators.indicators import price_shock_flags

    prices = [100.0, 110.0, 132.0, 171.6, 205.92, 411.84]
    got = {r["month"]: r for r in price_shock_flags(mart_of(spark, series("A", prices))).collect()}
    assert got[month(3)]["shock_z"] is None and got[month(3)]["is_shock"] is None
    assert got[month(4)]["shock_z"] == pytest.approx(0.0, abs=1e-9) and got[month(4)]["is_shock"] is False
    assert got[month(5)]["mom_pct_change"] == pytest.approx(100.0)
    assert got[month(5)]["is_shock"] is True


def test_lagged_rainfall_effect(spark):
    from harvestline.operators.indicators import lagged_rainfall_effect

    prices = [100.0, 110.0, 99.0, 118.8, 118.8, 95.04]
    m = mart_of(spark, series("A", prices))
    changes = [10.0, -10.0, 20.0, 0.0, -20.0]
    rain = [(month(i + 1), 2 * c + 1) for i, c in enumerate(changes)] + [(month(0), 5.0)]
    weather = spark.createDataFrame(rain, "month date, rainfall_mm double")
    got = {r["lag_months"]: r for r in lagged_rainfall_effect(m, weather).collect()}
    assert got[0]["n_pairs"] == 5 and got[0]["correlation"] == pytest.approx(1.0)
    assert got[1]["n_pairs"] == 5
    assert got[3]["n_pairs"] == 3
