"""Market prices, regimes and subtotals on small tables made up for each test."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestline.operators import indicators, markets, regimes
from harvestline.schemas import PRICES_SCHEMA
from tests.test_analysis_and_models import month


def quotes(spark, rows):
    """Rows as dicts; a per-kg wholesale quote of maize unless they say otherwise."""
    usual = dict.fromkeys(PRICES_SCHEMA.names) | {"commodity": "Maize", "unit": "KG", "pricetype": "Wholesale", "currency": "XLC", "market_id": 1}
    return spark.createDataFrame([tuple((usual | r)[n] for n in PRICES_SCHEMA.names) for r in rows], PRICES_SCHEMA).repartition(3)


def day(d, m=1):
    return dt.date(2020, m, d)


def test_retail_margin_takes_the_latest_wholesale_price(spark):
    sold = {"pricetype": "Retail"}
    rows = [
        {"date": day(10), "price": 4.0}, {"date": day(10), "price": 6.0}, {"date": day(20), "price": 0.0}, {"date": day(25), "price": 100.0, "unit": "50 KG"},
        {"date": day(15), "price": 1.0, "market_id": 2}, {"date": day(12), "price": 9.0, "unit": "Sack"}, {"date": day(12), "price": 9.0, "pricetype": "wholesale"},
        sold | {"date": day(9), "price": 5.0}, sold | {"date": day(10), "price": 7.5}, sold | {"date": day(15), "price": 5.0}, sold | {"date": day(15), "price": 5.0},
        sold | {"date": day(20), "price": 5.0}, sold | {"date": day(28, 12), "price": 3.0}, sold | {"date": day(15), "price": 5.0, "commodity": "maize"},
        sold | {"date": day(15), "price": 5.0, "market_id": None}, sold | {"date": None, "price": 5.0}]
    out = sorted((r["commodity"], r["date"], r["retail_price"], r["wholesale_date"], r["wholesale_price"], r["margin_pct"]) for r in markets.retail_margin(quotes(spark, rows)).collect())
    assert out == [
        ("Maize", day(9), 5.0, None, None, None), ("Maize", day(10), 7.5, day(10), 5.0, 50.0), ("Maize", day(15), 5.0, day(10), 5.0, 0.0),
        ("Maize", day(15), 5.0, day(10), 5.0, 0.0), ("Maize", day(20), 5.0, day(20), 0.0, None), ("Maize", day(28, 12), 3.0, day(25), 2.0, 50.0),
        ("maize", day(15), 5.0, None, None, None)]


def test_retail_margin_of_a_busy_market_needs_no_pairs(spark):
    """A market with 600 quotes on each of 20 days: each retail quote gives one row."""
    rows = [{"date": day(1 + i % 20), "price": float(1 + i % 20), "pricetype": ("Retail", "Wholesale")[i // 20 % 2]} for i in range(12000)]
    out = markets.retail_margin(quotes(spark, rows))
    assert out.agg(F.count(F.lit(1)), F.max("margin_pct"), F.min("margin_pct")).first()[:] == (6000, 0.0, 0.0)


def plain_km(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    return 6371 * math.acos(max(-1, min(1, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - lp))))


def test_neighbours_are_found_across_cells_poles_and_the_date_line(spark):
    draw = random.Random(4)
    places = [(draw.uniform(-3, 3), draw.uniform(-3, 3)) for _ in range(60)]
    places += [(89.8, draw.uniform(-180, 180)) for _ in range(6)] + [(10.0, 179.9), (10.0, -179.9), (10.0, 179.0)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "market_id long, latitude double, longitude double")
    found = {tuple(r) for r in markets.markets_nearby(table, 100.0).collect()}
    assert found == {(i, j) for i, j in itertools.permutations(range(len(places)), 2) if plain_km(places[i], places[j]) <= 100}
    assert (66, 67) in found


def test_nearby_market_gap(spark):
    at = lambda market, lat, price, **more: {"market_id": market, "latitude": lat, "longitude": 0.0 if lat is not None else None, "date": day(15), "price": price} | more
    rows = [at(1, 0.0, 10.0), at(1, 0.0, 14.0), at(1, 5.0, 12.0), at(2, 0.5, 8.0), at(3, -0.5, 16.0), at(4, 2.0, 1.0), at(5, None, 50.0),
            at(2, 0.5, 99.0, date=day(15, 2)), at(3, -0.5, 7.0, pricetype="Retail"), at(2, 0.5, 5.0, commodity="Gari")]
    out = {(r["market_id"], r["commodity"], r["month"].month): tuple(r)[3:] for r in markets.nearby_market_gap(quotes(spark, rows)).collect()}
    assert out == {
        (1, "Maize", 1): (12.0, 2, 12.0, 0.0), (2, "Maize", 1): (8.0, 1, 12.0, pytest.approx(-100 / 3)), (3, "Maize", 1): (16.0, 1, 12.0, pytest.approx(100 / 3)),
        (4, "Maize", 1): (1.0, 0, None, None), (2, "Maize", 2): (99.0, 0, None, None), (2, "Gari", 1): (5.0, 0, None, None)}


def test_markets_are_compared_without_writing_out_pairs(spark, monkeypatch):
    """700 made-up markets in a town, around it, at a pole and on the date line, with one huge, one infinite and one missing price."""
    monkeypatch.setattr(markets, "markets_nearby", None)
    draw = random.Random(3)
    places = [(draw.gauss(5, 0.1), draw.gauss(5, 0.1)) for _ in range(400)] + [(draw.uniform(0, 10), draw.uniform(0, 10)) for _ in range(270)]
    places += [(89.7, draw.uniform(-180, 180)) for _ in range(15)] + [(10.0, draw.choice([-1, 1]) * draw.uniform(179.4, 180)) for _ in range(15)]
    price = {(i, m): round(draw.uniform(1, 9), 2) for i in range(len(places)) for m in (1, 2) if draw.random() < 0.8}
    price |= {(500, 1): 1e15, (501, 2): math.inf, (502, 1): 0.0}
    rows = [{"market_id": i, "latitude": places[i][0], "longitude": places[i][1], "date": day(9, m), "price": p} for (i, m), p in price.items()]
    near = {i: [j for j in range(len(places)) if i != j and plain_km(places[i], places[j]) <= 100] for i in range(len(places))}
    out = {(r["market_id"], r["month"].month): r for r in markets.nearby_market_gap(quotes(spark, rows)).collect()}
    assert out.keys() == price.keys()
    for (i, m), r in out.items():
        others = [price[j, m] for j in near[i] if (j, m) in price]
        assert (r["price"], r["n_neighbours"]) == (price[i, m], len(others))
        assert r["neighbour_price"] == (pytest.approx(math.fsum(others) / len(others), rel=1e-12) if others else None)


def test_renamed_markets_keep_their_key(spark):
    """Invented renames: a chain of three, a namesake far away, a neighbour open at the same time, and one with another name."""
    def market(key, name, lat, first, last):
        return [{"market_id": key, "market": name, "latitude": lat, "longitude": 3.0, "date": month(m), "price": 1.0} for m in (first, last)]
    rows = [*market(7, "Bakuda Market", 1.0, 0, 5), *market(3, "New Bakuda Lorry Park", 1.001, 6, 9), *market(9, 'Bakudda "Central"', 1.002, 12, 15),
            *market(10, "Bakuda", 4.0, 20, 30), *market(11, "Bakuda Night Market", 1.0, 3, 30), *market(12, "Zirolo", 1.0, 20, 22), *market(13, None, 1.0, 23, 24)]
    out = {r["market_id"]: (r["market_key"], r["previous_id"]) for r in markets.market_identity(quotes(spark, rows)).collect()}
    assert out == {7: (7, None), 3: (7, 7), 9: (7, 3), 10: (10, None), 11: (11, None), 12: (12, None), 13: (13, None)}


def plain_cuts(time, values, least, penalty):
    """The smallest sum over all divisions, each tried in turn."""
    def cost(i, j):
        return float(((values[i:j] - np.polyval(np.polyfit(time[i:j], values[i:j], 1), time[i:j])) ** 2).sum()) + penalty
    n = len(time)
    inner = range(least, n - least + 1)
    divisions = [c for k in range(n // least) for c in itertools.combinations(inner, k) if all(b - a >= least for a, b in itertools.pairwise((0, *c, n)))]
    return min(sum(cost(a, b) for a, b in itertools.pairwise((0, *c, n))) for c in divisions), cost


@pytest.mark.parametrize("seed", range(6))
def test_cuts_match_a_search_over_all_divisions(seed):
    draw = np.random.default_rng(seed)
    time = np.cumsum(draw.integers(1, 4, 16)).astype(float)
    values = draw.normal(0, 0.3, 16) + np.repeat(draw.normal(0, 1, 4), 4)
    best, cost = plain_cuts(time, values, 3, 0.2)
    cuts = regimes.best_cuts(time, values, 3, 0.2)
    assert sum(cost(a, b) for a, b in itertools.pairwise((*cuts, 16))) == pytest.approx(best)


def test_regimes_of_a_jump_and_of_steady_growth(spark):
    steady = [("A", "Maize", month(i), 2.0 * 1.01**i) for i in range(0, 60, 2)]
    jump = [("B", "Maize", month(i), (3.0 if i < 15 else 6.0) * 1.02**i) for i in range(30)]
    short = [("C", "Maize", month(i), 1.0) for i in range(11)] + [("C", "Maize", month(11), 0.0), ("C", "Maize", None, 1.0), (None, "Maize", month(1), 1.0)]
    monthly = spark.createDataFrame([*steady, *jump, *short], "region string, commodity string, month date, avg_price double")
    a, b, c = sorted(regimes.price_regimes(monthly).collect())
    assert (a["region"], a["regime"], a["n_rows"], a["jump_pct"]) == ("A", 1, 30, None)
    assert a["yearly_change_pct"] == pytest.approx(100 * (1.01**12 - 1))
    assert (b["last_month"], c["first_month"], c["regime"]) == (month(14), month(15), 2)
    assert c["jump_pct"] == pytest.approx(100.0)
    assert regimes.price_regimes(monthly.limit(0)).count() == 0


def test_subtotals_stay_apart_from_missing_keys(spark):
    rows = [("A", "Maize", day(1), 2.0), ("A", "Maize", day(2), 4.0), (None, "Maize", day(1), 9.0), ("A", None, None, 5.0), ("A", "Maize", day(1), None)]
    clean = spark.createDataFrame(rows, "region string, commodity string, date date, price_per_kg double")
    out = {tuple(r)[:6]: tuple(r)[6:] for r in indicators.price_rollup(clean).collect()}
    assert out[(None, None, None, True, True, True)] == (4, 5.0, 2.0, 9.0)
    assert out[(None, "Maize", 2020, False, False, False)] == (1, 9.0, 9.0, 9.0)
    assert out[(None, "Maize", 2020, True, False, False)] == (3, 5.0, 2.0, 9.0)
    assert out[("A", None, None, False, False, False)] == out[("A", None, None, False, False, True)] == (1, 5.0, 5.0, 5.0)
    assert all(sum(v[0] for k, v in out.items() if k[3:] == way) == 4 for way in itertools.product([False, True], repeat=3))
