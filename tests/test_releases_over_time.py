"""Tables kept current by releases, market activity, dry spells and suspect quotes, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from harvestline.operators import  revisions, spells
from harvestline.operators.cleaning import prices_clean
from harvestline.plans.build import current_publication
from harvestline.plans.release_tables import ReleaseTable
from harvestline.schemas import PRICE_COLUMNS
from harvestline.sources import read_release_files, read_table, weather_daily
from harvestline.sources.price_csv import HEADER, scan_prices_csv
from harvestline.streaming import activity, releases
from tests.test_markets import day, quotes

LINES = "file_name string, line_no bigint, line string"


def release(name, *rows):
    """A made-up release file of maize quotes: (unit, price) per row, for one quote of 15 March 2020."""
    lines = [HEADER, *[f"2020-03-15,NORTH,,Old Town,7,,,cereals,Maize,1,{unit},actual,Wholesale,XLC,{price},"for unit, price in rows]]
    return [(name, k + 1, line) for k, line in enumerate(lines)]


def revision_table(root):
    return ReleaseTable(root, revisions.quote_states, revisions.number_versions, "date")


def quantile_table(root):
    return ReleaseTable(root, revisions.price_sketches, revisions.merge_sketches, "month")


def history(table):
    return sorted((r["version"], r["unit"], r["price"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in revisions.quote_revisions(table).collect())


def test_late_releases_take_their_place_in_a_quote_history(spark, scratch_dir):
    files = {
        1: release("release_20200401.csv", ("KG", 9), ("KG", 5)), 3: release("release_20200403.csv", ("KG", 5)),
        2: release("release_20200402.csv", ("KG", 6)), 4: release("release_20200404.csv", ("50 KG", "")),
        5: release("release_20200405_b.csv", ("50 KG", "")), 6: release("release_20200405_a.csv", ("KG", 1)),
        7: release("release_20201399.csv", ("KG", 8)), 8: release("notes.csv", ("KG", 8))}
    table = revision_table(f"{scratch_dir}/history")
    landed = []
    for batch, want in [((1, 3), [(1, "KG", 5.0, 1, None)]),
                        ((2, 7), [(1, "KG", 5.0, 1, 2), (2, "KG", 6.0, 2, 3), (3, "KG", 5.0, 3, None)]),
                        ((5, 8), [(1, "KG", 5.0, 1, 2), (2, "KG", 6.0, 2, 3), (3, "KG", 5.0, 3, 5), (4, "50 KG", None, 5, None)]),
                        ((4, 6), [(1, "KG", 5.0, 1, 2), (2, "KG", 6.0, 2, 3), (3, "KG", 5.0, 3, 4), (4, "50 KG", None, 4, None)])]:
        landed += [row for k in batch for row in files[k]]
        assert history(table.update(spark, spark.createDataFrame(landed, LINES))) == want
    before = current_publication(spark, table.root, "years")
    assert history(table.update(spark, spark.createDataFrame(landed, LINES))) == want
    assert current_publication(spark, table.root, "years") == before


def test_quote_history_of_stored_releases(spark, odd_dir, scratch_dir):
    """Releases applied in two halves, the newer first, give the history that a plain replay gives."""
    lines = read_table(spark, odd_dir, "price_feed_lines")
    table = revision_table(f"{scratch_dir}/history")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    table.update(spark, lines.where(F.col("file_name") >= names[len(names) // 2]))
    got = Counter(tuple(r) for r in revisions.quote_revisions(table.update(spark, lines)).collect())
    states = defaultdict(dict)
    for r in sorted(scan_prices_csv(lines).collect(), key=lambda r: (r["file_name"], r["line_no"])):
        released = dt.datetime.strptime(r["file_name"].split("release_")[1][:8], "%Y%m%d").date()
        states[r["admin1"], r["market"], r["commodity"], r["date"], r["pricetype"]][released] = (r["unit"], r["price"])
    want = Counter()
    for key, said in states.items():
        days = sorted(said)
        starts = [d for k, d in enumerate(days) if k == 0 or said[d] != said[days[k - 1]]]
        want.update((*key, k + 1, *said[d], d, (*starts, None)[k + 1]) for k, d in enumerate(starts))
    assert got == want and len(want) > 100


def check_quantiles(table, prices):
    """Exact counts, and quartiles that are quoted prices within 1 % of their rank."""
    values = defaultdict(list)
    for r in prices_clean(prices).where("price_per_kg is not null").collect():
        values[r["region"], r["commodity"], r["date"] and r["date"].replace(day=1)].append(r["price_per_kg"])
    rows = revisions.price_quantiles(table).collect()
    assert len(rows) == len(values)
    for r in rows:
        group = values[r["region"], r["commodity"], r["month"]]
        assert r["n_quotes"] == len(group) and r["q25"] <= r["median"] <= r["q75"]
        for name, share in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            assert r[name] in group
            assert sum(v < r[name] for v in group) <= (share + 0.01) * len(group)
            assert sum(v <= r[name] for v in group) >= (share - 0.01) * len(group)


def test_price_quantiles_stay_current_without_reading_old_quotes(spark, odd_dir, scratch_dir):
    prices, lines = (read_table(spark, odd_dir, t) for t in ("market_prices", "price_feed_lines"))
    table = quantile_table(f"{scratch_dir}/quantiles")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    table.update(spark, lines.where(F.col("file_name") >= names[len(names) // 2]), prices)
    unreadable = prices.withColumn("price", F.raise_error(F.lit("read again")).cast("double"))
    merged = table.update(spark, lines, unreadable)
    check_quantiles(merged, prices.select(*PRICE_COLUMNS).unionByName(scan_prices_csv(lines).select(*PRICE_COLUMNS)))


def test_price_quantiles_of_a_crowded_cell(spark):
    draw = random.Random(5)
    crowd = quotes(spark, [{"date": day(1 + k % 28), "price": round(draw.lognormvariate(2, 1), 4)} for k in range(30000)])
    halves = [revisions.price_sketches(crowd.where(F.col("price") < 7)), revisions.price_sketches(crowd.where(F.col("price") >= 7))]
    check_quantiles(revisions.merge_sketches(halves[0].unionByName(halves[1])), crowd)


def land(lines, landing):
    lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line").write.mode("append").partitionBy("file_name").text(landing)


def test_market_activity_counts_late_quotes_and_survives_a_restart(spark, odd_dir, scratch_dir):
    lines = read_table(spark, odd_dir, "price_feed_lines").distinct()
    folders = [f"{scratch_dir}/{name}" for name in ("landing", "out", "checkpoint")]
    newest = lines.agg(F.max("file_name")).first()[0]
    land(lines.where(F.col("file_name") == newest), folders[0])
    activity.market_activity(spark, *folders)
    land(lines.where(F.col("file_name") != newest), folders[0])
    activity.market_activity(spark, *folders, files_per_trigger=2)
    got = sorted(tuple(r) for r in activity.market_activity(spark, *folders).collect())
    counts, kinds = Counter(), defaultdict(set)
    for r in scan_prices_csv(lines).where("market_id is not null and date is not null").collect():
        for k in range(3):
            months = r["date"].year * 12 + r["date"].month - 1 + k
            window = (r["market_id"], dt.date(months // 12, months % 12 + 1, 1))
            counts[window] += 1
            kinds[window] |= {r["commodity"]} - {None}
    assert got == sorted((*w, n, len(kinds[w])) for w, n in counts.items()) and got


def test_release_files_with_carriage_returns(spark, scratch_dir):
    """Files from other systems end lines with CR LF; batch and stream read them like any other."""
    text = "\r\n".join(line for _, _, line in release("x", ("KG", 5), ("KG", 6))) + "\r\n"
    folder = f"{scratch_dir}/landed/file_name=release_20200401.csv"
    os.makedirs(folder)
    with open(f"{folder}/part.txt", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    batch = scan_prices_csv(read_release_files(spark, f"{scratch_dir}/landed"))
    stream = releases.stream_price_releases(spark, f"{scratch_dir}/landed", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    for rows in (batch, stream):
        assert sorted((r["line_no"], r["price"]) for r in rows.collect()) == [(2, 5.0), (3, 6.0)]


def wet_and_dry(spark, rain):
    """Daily weather from 1 January 2020; "-" marks a day without a row."""
    days = [(dt.date(2020, 1, 1) + dt.timedelta(k), None if mm is None else float(mm), 30.0) for k, mm in enumerate(rain) if mm != "-"]
    return spark.createDataFrame(days, "time date, precipitation_sum double, temperature_2m_max double")


@pytest.mark.parametrize(("rain", "months"), [
    ([5] * 25 + [0] * 10 + [5] * 30, {1, 2}),  # 26 January to 4 February
    ([5] * 25 + [0] * 9 + [1] + [0] * 9 + [5] * 30, set()),
    ([5] * 25 + [0] * 5 + ["-"] + [0] * 5 + [5] * 30, set()),
    ([5] * 25 + [0] * 5 + [None] + [0] * 5 + [5] * 30, set()),
    ([0.9] * 70, {1, 2, 3}),
])
def test_dry_spells_mark_every_month_they_touch(spark, rain, months):
    assert {r["month"].month for r in spells.dry_months(wet_and_dry(spark, rain)).collect()} == months


def test_dry_spell_effect_by_hand(spark):
    prices = [("N", "Maize", 1, 10.0), ("N", "Maize", 2, 15.0), ("N", "Maize", 3, 12.0), ("S", "Maize", 1, 10.0), ("S", "Maize", 2, 11.0), ("S", "Maize", 4, 99.0),
              ("Z", "Maize", 1, 0.0), ("Z", "Maize", 2, 9.0), (None, "Maize", 1, 1.0), (None, "Maize", 2, 9.0), ("N", "Rice", 6, 1.0), ("N", "Rice", 7, 2.0)]
    monthly = spark.createDataFrame([(r, c, dt.date(2020, m, 1), p) for r, c, m, p in prices], "region string, commodity string, month date, avg_price double")
    out = spells.dry_spell_effect(monthly, wet_and_dry(spark, [5] * 31 + [0] * 12 + [5] * 30)).collect()
    assert sorted(tuple(r) for r in out) == [("Maize", 2, 2, 30.0, 0, None), ("Maize", 3, 0, None, 1, pytest.approx(-20.0))]
