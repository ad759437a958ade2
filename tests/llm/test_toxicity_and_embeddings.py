"""Toxicity scores, hard negatives and whitening against held-out labels and plain versions, on data made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestline.llm.hard_negatives import mine_hard_negatives, spanning_tree
from harvestline.llm.toxicity import fit_toxicity, score_toxicity
from harvestline.llm.whitening import fit_whitening, squared_deviation, whiten

ODD = [None, "", " \n\t", "12 % !", "é" * 30000]


def remark(seed: int, insult: bool, group: bool) -> str:
    """Invented words, with a made-up insult and the made-up name of a group of people."""
    draw = random.Random(seed)
    words = [f"w{draw.randrange(300)}" for _ in range(draw.randrange(5, 60))]
    for word, wanted in (("Blorkhead,", insult), ("zemlians", group)):
        if wanted:
            words.insert(draw.randrange(len(words)), word)
    return " ".join(words)


def test_toxicity_of_pairs_that_are_harmless_alone(spark):
    """Only an insult beside the group's name is toxic; no sum of single weights can tell all four cases apart by margin."""
    rows = [(i, remark(i, bool(i & 1), bool(i & 2)), int(i & 3 == 3)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(2000 + i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, toxicity string").repartition(3)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 5], "doc_id long, toxic int")
    labels = labels.union(labels.limit(20)).union(spark.createDataFrame([(None, 1), (0, None)], labels.schema))
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    held_out = [(scores[i] >= 0.5, bool(t)) for i, _, t in rows if i % 5 == 0]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    assert len(scores) == len(rows) + len(ODD)
    assert all(0 <= x <= 1 for x in scores.values())
    assert len({scores[2000 + i] for i in range(4)}) == 1


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels) is None
    assert fit_toxicity(docs.limit(0), labels.limit(0)) is None
    assert [r["toxicity"] for r in score_toxicity(docs, None).collect()] == [0.0, 0.0]


def plain_negatives(rows, positives=5, negatives=5):
    rows = [r for r in rows if None not in r and None not in r[1] and np.isfinite(r[1]).all()]
    found = []
    for i, (key, vector, label) in enumerate(rows):
        if key % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), k, other) for j, (k, v, other) in enumerate(rows) if j != i)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            close = [x for x in scored if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:negatives]
            found += [(key, positive, rank + 1, k, -score, -s) for rank, (s, k, _) in enumerate(close)]
    return sorted(found)


@pytest.mark.parametrize("spread", [1, 40])
def test_hard_negatives_match_a_plain_search(spark, spread):
    draw = np.random.default_rng(spread)
    centres = draw.integers(-60, 60, (8, 6))
    rows = [(i, (centres[i % 8] + draw.integers(-spread, spread + 1, 6)).astype(float).tolist(), int(draw.integers(0, 3))) for i in range(300)]
    rows += [rows[20], rows[20], rows[33], (301, [1.0, 2.0], 1), (302, None, 1), (303, [1.0, None], 1), (304, [float("nan")] * 6, 1), (305, rows[0][1], None), (310, [0.0] * 6, 2)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, label int, lot int").repartition(4)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in found) == plain_negatives(rows)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_an_anchor_without_close_rows_has_no_hard_negatives(spark):
    """The only row of another label passes the bounds, which span both goals, but lies below 80 % of either positive's reach."""
    rows = [(0, [10.0, 0.0], 1), (1, [10.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [5.0, 0.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert mine_hard_negatives(table, F.col("vec_id") == 0).collect() == []


def test_spanning_tree_is_the_shortest():
    points = np.array([[0.0], [10.0], [1.0], [3.0], [11.0]])
    order, parents, edges = spanning_tree(points)
    assert sorted(edges) == [0, 1, 1, 2, 7]
    assert all(abs(points[order[k], 0] - points[order[p], 0]) == pytest.approx(edges[k]) for k, p in enumerate(parents) if p >= 0)


def test_whitened_vectors_match_a_direct_decomposition(spark):
    draw = np.random.default_rng(3)
    values = (draw.normal(size=(500, 6)) @ draw.normal(size=(6, 6)) * [1, 1, 50, 1, 1e-2, 1] * 100).astype(int) + 10**6
    values[:, 5] = 10**6  # no variance
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    table = spark.createDataFrame([*rows, (900, None), (901, [1, None, 3])], "vec_id long, embedding array<long>").repartition(3)
    fitted = fit_whitening(table, components=4)
    deviations, directions = np.linalg.eigh(np.cov(values.T, bias=True))
    assert fitted.variances == pytest.approx(deviations[::-1][:4], rel=1e-6)
    assert fitted.explained == pytest.approx(deviations[::-1][:4] / deviations.sum(), rel=1e-6)
    assert fitted.error < 1e-9
    out = {r["vec_id"]: r for r in whiten(table, fitted).withColumn("deviation", squared_deviation(F.col("embedding"), fitted)).collect()}
    expected = (values - values.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(deviations[::-1][:4])
    found = np.array([out[i]["whitened"] for i in range(500)])
    assert np.abs(found) == pytest.approx(np.abs(expected), abs=1e-6)
    assert len(out) == 500
    sums = [int(x) for x in values.sum(axis=0)]
    assert all(out[i]["deviation"] == sum((500 * x - s) ** 2 for x, s in zip(v, sums)) for i, v in rows)
    assert len(fit_whitening(table).variances) == 5


def test_whitening_of_too_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [])], "vec_id long, embedding array<double>")
    assert [len(fit_whitening(table.where(c)).variances) for c in ("vec_id < 0", "vec_id = 1", "vec_id < 3", "vec_id = 3", "true")] == [0, 0, 0, 0, 1]
    assert [r["whitened"] for r in whiten(table.where("vec_id < 3"), fit_whitening(table.where("vec_id < 3"))).collect()] == [[], []]
