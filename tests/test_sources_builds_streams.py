"""Release-file scanning, publication, incremental refresh and the streaming jobs.

The release lines and responses built in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from harvestline.plans import refresh
from harvestline.schemas import PRICES_SCHEMA
from harvestline.sources import read_release_files, read_table, release_file_audit, scan_prices_csv
from harvestline.sources.price_csv import HEADER, parse_release_lines, quarantined_lines
from harvestline.sources.weather import weather_daily
from harvestline.streaming import releases, weather as weather_stream

LINES_SCHEMA = "file_name string, line_no bigint, line string"


# --- An independent reading of the CSV rules -----------------------------------------

def split_csv(line: str) -> list[str | None] | None:
    """Fields of one line (NULL for empty), or None when the quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            text, i = "".join(buf), j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            text, i = line[i:j], j
        fields.append(text if text != "" else None)
        if i >= n:
            return fields
        i += 1


def typed(text, kind):
    if text is None:
        return True, None
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False, None
        try:
            return True, dt.date.fromisoformat(text)
        except ValueError:
            return False, None
    if kind == "bigint":
        ok = re.fullmatch(r"-?[0-9]+", text) is not None and -(2**63) <= int(text) < 2**63
        return ok, int(text) if ok else None
    if kind == "double":
        ok = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) is not None
        return ok, float(text) if ok else None
    return True, text


def reference_scan(rows):
    files = defaultdict(list)
    for f, no, line in rows:
        files[f].append((no, line))
    out, bad = [], []
    kinds = [f.dataType.simpleString() for f in PRICES_SCHEMA.fields]
    for f, lines in files.items():
        lines.sort()
        if not lines or lines[0][0] != 1 or lines[0][1] != HEADER:
            continue
        for no, line in lines[1:]:
            if line == "" or line.startswith("#"):
                continue
            fields = split_csv(line)
            if fields is None or len(fields) != 16:
                bad.append((f, no))
                continue
            parsed = [typed(t, k) for t, k in zip(fields, kinds)]
            if all(ok for ok, _ in parsed):
                out.append((f, no, *[v for _, v in parsed]))
            else:
                bad.append((f, no))
    return sorted(out, key=lambda r: (r[0], r[1])), sorted(bad)


def made_up_lines():
    good = "2020-07-15,NORTH X,D1,\"Market \"\"New\"\"\",7,-1.5,2.25,\"meat, fish and eggs\",Eggs,3,30 pcs,\"actual,aggregate\",Retail,XLC,12.5,3"
    swapped = HEADER.replace("admin1,admin2", "admin2,admin1")
    return [
        ("a.csv", 1, HEADER), ("a.csv", 2, "#date,#adm1"), ("a.csv", 3, good), ("a.csv", 4, ""),
        ("a.csv", 5, good), ("a.csv", 6, "15/07/2020,NORTH X,D1,M,7,1,2,c,Eggs,3,KG,actual,Retail,XLC,1,1"),
        ("a.csv", 7, "2020-07-15,NORTH X,D1,M,M7,1,2,c,Eggs,3,KG,actual,Retail,XLC,1,1"),
        ("a.csv", 8, "2020-07-15,NORTH X,D1,M,7,1,2,c,Eggs,3,KG,actual,Retail,XLC,n/a,1"),
        ("a.csv", 9, '2020-07-15,NORTH X,D1,M,7,1,2,c,Eggs,3,KG,actual,Retail,XLC,"2,5",1'),
        ("a.csv", 10, "2020-07-15,NORTH X,D1,M,7,1,2,c,Eggs,3,KG,actual,Retail,XLC,1"),
        ("a.csv", 11, "2020-07-15,,D1,M,,,,c,Eggs,3,KG,actual,Retail,XLC,,"),
        ("a.csv", 12, 'x"y,NORTH X,D1,M,7,1,2,c,Eggs,3,KG,actual,Retail,XLC,1,1'),
        ("a.csv", 13, "2021-02-30,NORTH X,D1,M,7,1,2,c,Eggs,3,KG,actual,Retail,XLC,1,1"),
        ("a.csv", 14, ",NORTH X,D1,M,7,1,2,c,Eggs,3,KG,actual,Retail,XLC,1,1"),
        ("a.csv", 15, ',"",D1,M,7,1,2,c,Eggs,3,KG,actual,Retail,XLC,1,'),
        ("b.csv", 1, swapped), ("b.csv", 2, good),
        ("c.csv", 1, HEADER + " "), ("c.csv", 2, good),
    ]


@pytest.mark.parametrize("source", ["made_up", "small", "odd"])
def test_release_scan_matches_independent_parser(spark, sf_small, odd_dir, source):
    if source == "made_up":
        lines = spark.createDataFrame(made_up_lines(), LINES_SCHEMA)
    else:
        lines = read_table(spark, sf_small if source == "small" else odd_dir, "price_feed_lines")
    rows = [tuple(r) for r in lines.collect()]
    want_rows, want_bad = reference_scan(rows)
    got_rows = sorted((tuple(r) for r in scan_prices_csv(lines).collect()), key=lambda r: (r[0], r[1]))
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert g[:2] == w[:2]
        for a, b in zip(g[2:], w[2:]):
            assert a == pytest.approx(b) if isinstance(b, float) else a == b, (g, w)
    got_bad = sorted((r["file_name"], r["line_no"]) for r in quarantined_lines(lines).collect())
    assert got_bad == want_bad


def test_release_audit_counts_add_up(spark):
    lines = spark.createDataFrame(made_up_lines(), LINES_SCHEMA)
    audit = {r["file_name"]: r for r in release_file_audit(lines).collect()}
    a = audit["a.csv"]
    assert (a["status"], a["n_lines"], a["rows_accepted"], a["lines_skipped"]) == ("accepted", 15, 5, 2)
    assert a["rows_accepted"] + a["rows_quarantined"] + a["lines_skipped"] == a["n_lines"] - 1
    assert audit["b.csv"]["status"] == "rejected" and audit["b.csv"]["rows_accepted"] == 0
    assert audit["c.csv"]["status"] == "rejected"


# --- Publication ---------------------------------------------------------------------

def _inputs(spark, data_dir):
    return (read_table(spark, data_dir, "market_prices"), read_table(spark, data_dir, "weather_responses"),
            read_table(spark, data_dir, "cpi_responses"))


# --- Streaming -----------------------------------------------------------------------

def _land_lines(lines, landing):
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode("append").partitionBy("file_name").text(landing))


def test_release_stream_restarts_without_loss_or_repeats(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "price_feed_lines")
    made_up = spark.createDataFrame(made_up_lines(), LINES_SCHEMA)
    names = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land_lines(lines.where(F.col("file_name") == names[-1]), landing)
    first = releases.stream_price_releases(spark, landing, out, ckpt, files_per_trigger=1).count()
    _land_lines(lines.where(F.col("file_name") != names[-1]).unionByName(made_up), landing)
    releases.stream_price_releases(spark, landing, out, ckpt, files_per_trigger=1)
    got = releases.stream_price_releases(spark, landing, out, ckpt)
    everything = lines.unionByName(made_up)
    want = scan_prices_csv(everything)
    assert 0 < first < got.count()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert releases.quarantined(spark, out).count() == quarantined_lines(everything).count()


def test_release_stream_fills_micro_batches_by_size(spark, scratch_dir, monkeypatch):
    lines = spark.createDataFrame([*made_up_lines()], LINES_SCHEMA)
    _land_lines(lines, f"{scratch_dir}/sized")
    rows = {}
    for size in (1, 1 << 20):
        monkeypatch.setattr(releases, "BATCH_BYTES", size)
        out = f"{scratch_dir}/sized_{size}"
        rows[size] = sorted(r["file_name"] + str(r["line_no"]) for r in releases.stream_price_releases(spark, f"{scratch_dir}/sized", out, f"{out}_ckpt").collect())
        batches = spark.read.json(f"{out}/_commits").count()
        assert batches == (1 if size > 1 else lines.select("file_name").distinct().count())
    assert rows[1] == rows[1 << 20] != []


def test_release_stream_splits_a_large_file_over_tasks(spark, scratch_dir):
    lines = spark.createDataFrame([*made_up_lines()], LINES_SCHEMA)
    name = lines.orderBy("file_name").first()["file_name"]
    header = lines.where((F.col("file_name") == name) & (F.col("line_no") == 1)).first()["line"]
    filler = spark.createDataFrame([("big.csv", 1, header), *[("big.csv", k, f"# note {k}" if k % 3 else f"broken {k}") for k in range(2, 900)]], LINES_SCHEMA)
    landing, out = f"{scratch_dir}/big", f"{scratch_dir}/big_out"
    _land_lines(filler, landing)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        assert spark.read.text(landing).rdd.getNumPartitions() > 3
        releases.stream_price_releases(spark, landing, out, f"{scratch_dir}/big_ckpt")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r["line_no"], r["line"]) for r in releases.quarantined(spark, out).collect()}
    assert got == {(k, f"broken {k}") for k in range(3, 900, 3)}


def test_weather_stream_ignores_late_older_responses(spark, scratch_dir):
    schema = ("fetch_id bigint, fetched_at timestamp, latitude double, longitude double, start_date date, "
              "end_date date, http_status int, body string")

    def resp(fid, day, rain):
        body = json.dumps({"daily": {"time": ["2020-01-01", "2020-01-02"], "precipitation_sum": [rain, rain],
                                     "temperature_2m_max": [20.0, None]}})
        return (fid, dt.datetime(2024, 1, day), 0.0, 0.0, dt.date(2020, 1, 1), dt.date(2020, 1, 2), 200, body)

    newer = spark.createDataFrame([resp(2, 5, 7.0)], schema)
    older = spark.createDataFrame([resp(1, 1, 1.0), resp(3, 3, 2.0)], schema)
    landing, out, ckpt = f"{scratch_dir}/wl", f"{scratch_dir}/wo", f"{scratch_dir}/wc"
    newer.write.mode("append").parquet(landing)
    weather_stream.stream_weather_daily(spark, landing, out, ckpt)
    older.write.mode("append").parquet(landing)
    got = weather_stream.stream_weather_daily(spark, landing, out, ckpt)
    want = weather_daily(newer.unionByName(older))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r["precipitation_sum"] for r in got.collect()} == {7.0}


def test_release_files_read_from_storage_keep_line_numbers(spark, sf_small, scratch_dir):
    import os

    lines = read_table(spark, sf_small, "price_feed_lines").unionByName(
        spark.createDataFrame(made_up_lines(), LINES_SCHEMA))
    by_file = defaultdict(list)
    for r in lines.collect():
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    names = {}
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        path = os.path.join(scratch_dir, "landed", f"release_{i}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")
        names[os.path.basename(path)] = name
    # small splits force several tasks per file
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_release_files(spark, os.path.join(scratch_dir, "landed")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((names[r["file_name"].rsplit("/", 1)[-1]], r["line_no"], r["line"]) for r in read)
    assert got == sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())


def test_views_are_queryable_by_name(spark, sf_small):
    from harvestline.sources import register_views

    names = register_views(spark, sf_small)
    assert "market_prices" in names
    assert spark.sql("SELECT count(*) AS n FROM market_prices").collect()[0]["n"] == \
        read_table(spark, sf_small, "market_prices").count()


def test_lines_are_numbered_and_parsed_where_they_are_read(spark, scratch_dir, capsys):
    """Made-up lines: finding their numbers and the accepted files moves no lines between tasks."""
    lines = [HEADER, "# made up", "2020-01-15" + "," * 15, '2020-02-15,"A, ""B"""' + "," * 14, "15/01/2020" + "," * 15, "too,short"]
    Path(scratch_dir, "release.csv").write_text("\n".join(lines))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = read_release_files(spark, scratch_dir)
        numbered.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    got = sorted((r["line_no"], r["kind"], r["valid"], r["admin1"]) for r in parse_release_lines(numbered).collect())
    assert got == [(1, "header", False, None), (2, "skip", False, None), (3, "row", True, None), (4, "row", True, 'A, "B"'),
                   (5, "row", False, None), (6, "bad", False, None)]
