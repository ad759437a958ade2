"""The pooled price model and the row counts, against values worked out in plain Python and NumPy."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from harvestline.operators import pooled

REGIONS = ("NORTH", "SOUTH")


@pytest.fixture(scope="module")
def series():
    """Made-up prices of two regions over a year, and the rain that both share."""
    draw = random.Random(3)
    return {r: [draw.uniform(5, 9) for _ in range(12)] for r in REGIONS}, [draw.uniform(0, 90) for _ in range(12)]


@pytest.fixture(scope="module")
def small_mart(spark, series):
    prices, rain = series
    rows = [(r, "Maize", dt.date(2020, m + 1, 1), prices[r][m], rain[m]) for r in REGIONS for m in range(12)]
    rows += [(None, "Maize", dt.date(2020, 1, 1), 1.0, 1.0), ("NORTH", "Maize", dt.date(2021, 1, 1), 7.0, None), ("NORTH", "Rice", dt.date(2020, 1, 1), 1.0, 1.0)]
    return spark.createDataFrame(rows, "region string, commodity string, month date, avg_price double, rainfall_mm double")


@pytest.fixture(scope="module")
def expected(series):
    """Feature rows in order of month and region, the fit on the first 17 of 22, and what it predicts for the rest."""
    prices, rain = series
    rows = [(prices[r][m], [1.0, prices[r][m - 1], statistics.fmean(prices[r][max(0, m - 2):m + 1]), rain[m], m + 1]) for m in range(1, 12) for r in REGIONS]
    y, x = np.array([p for p, _ in rows]), np.array([f for _, f in rows])
    weights = np.linalg.lstsq(x[:17], y[:17], rcond=None)[0]
    return y, x, weights, x[17:] @ weights


def test_pooled_split_and_fit(small_mart, expected):
    _, _, weights, _ = expected
    split = sorted((r["month"], r["region"], r["is_train"]) for r in pooled.pooled_time_split(small_mart).collect())
    assert [train for _, _, train in split] == [True] * 17 + [False] * 5
    fit = pooled.pooled_ols_fit(small_mart).first()
    assert fit["n_rows"] == 17
    assert [fit[c] for c in ("intercept", *pooled.POOLED_COEFS)] == pytest.approx(list(weights), rel=1e-6)


def test_pooled_backtest_and_scorecards(small_mart, expected):
    y, x, _, predicted = expected
    rows = sorted((r["month"], r["region"], r["avg_price"], r["predicted"], r["baseline"]) for r in pooled.pooled_backtest_predictions(small_mart).collect())
    assert [r[2:] for r in rows] == [pytest.approx(v, rel=1e-6) for v in zip(y[17:], predicted, x[17:, 1], strict=True)]
    model, baseline = np.abs(y[17:] - predicted).mean(), np.abs(y[17:] - x[17:, 1]).mean()
    mae = pooled.pooled_backtest_mae(small_mart).first()
    assert (mae["model_mae"], mae["baseline_mae"]) == pytest.approx((model, baseline), rel=1e-6)
    for card in (pooled.pooled_model_scorecard(small_mart), pooled.pooled_scorecard_by_commodity(small_mart)):
        (row,) = card.collect()
        assert row["mae_delta"] == pytest.approx(model - baseline, rel=1e-6) and row["beats_baseline"] == (model < baseline)
