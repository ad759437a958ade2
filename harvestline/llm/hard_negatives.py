"""Mine hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

All rows are scored against a set of anchors, in a grid of cells that each hold
some rows and some anchors. Within a cell, anchors hang in minimum spanning
trees. A row's inner product with an anchor differs from its product with the
parent anchor by at most the length of the edge times the row's norm. Going down
a tree, only rows whose bounds reach the scores in question are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.llm.tables import stored

#: Anchors of one tree, and rows scored against a tree at once.
TREE = 512
SLICE = 4096
#: A cell holds so many rows and anchors at most; rows are dealt to LANES cells at least, once there are enough of them.
MOST_ROWS, LEAST_ROWS, LANES = 1 << 18, 1 << 13, 128
MOST_ANCHORS = 1 << 16
#: Room for rounding in the bounds, relative to the norms.
ROUNDING = 1e-9
_FOUND = "anchor long, goal int, row_key {key}, score double"


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as the rows of a matrix of at least ``width`` columns, shorter ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    out = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: the order in which points join it, each one's parent as a place in that order (the first: -1), and edge lengths."""
    squares = (points**2).sum(axis=1)
    order, parents, edges = [0], [-1], [0.0]
    nearest, near = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    inside = np.zeros(len(points), bool)
    for k in range(1, len(points)):
        last = order[-1]
        inside[last] = True
        distance = squares + squares[last] - 2 * (points @ points[last])
        closer = distance < near
        near[closer], nearest[closer] = distance[closer], k - 1
        best = int(np.argmin(np.where(inside, np.inf, near)))
        order.append(best)
        parents.append(int(nearest[best]))
        edges.append(float(np.linalg.norm(points[best] - points[order[parents[-1]]])))
    return np.array(order), np.array(parents), np.array(edges)


def _plant_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = matrix(batch.column(batch.schema.get_field_index("vector")))
        for low in range(0, batch.num_rows, TREE):
            order, parents, edges = spanning_tree(points[low : low + TREE])
            part = batch.slice(low, TREE).take(pa.array(order))
            tree = pa.array(np.full(len(order), part.column(0)[0].as_py()), pa.int64())
            yield pa.record_batch([*part.columns, tree, pa.array(np.arange(len(order)), pa.int32()), pa.array(parents, pa.int32()), pa.array(edges)],
                                  [*part.schema.names, "tree", "place", "parent", "edge"])


def walk_tree(anchors: np.ndarray, parents: np.ndarray, edges: np.ndarray, rows: np.ndarray,
              wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor of a tree, the rows that ``wanted`` picks by their bounds, and their exact scores.

    ``wanted`` gets the anchor and a lower and an upper bound of every row's score.
    """
    norms = np.linalg.norm(rows, axis=1)
    slack = ROUNDING * norms * np.linalg.norm(anchors, axis=1).max()
    low, high = np.empty((len(anchors), len(rows))), np.empty((len(anchors), len(rows)))
    for k, parent in enumerate(parents):
        if parent < 0:
            low[k] = high[k] = rows @ anchors[k]
        else:
            reach = edges[k] * norms + slack
            low[k], high[k] = low[parent] - reach, high[parent] + reach
        picked = np.flatnonzero(wanted(k, low[k], high[k]))
        scores = rows @ anchors[k] if 2 * len(picked) > len(rows) else rows[picked] @ anchors[k]
        if len(scores) == len(rows):
            low[k] = high[k] = scores
            scores = scores[picked]
        else:
            low[k, picked] = high[k, picked] = scores
        yield k, picked, scores


def _first(scores: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """Indices of the ``count`` highest scores, ties by smaller key."""
    some = np.arange(len(scores)) if len(scores) <= count else np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return some[np.lexsort([keys[some], -scores[some]])[:count]]


def _search(rows: pa.Table, anchors: pa.Table, pick: Callable[..., Iterator[tuple[int, np.ndarray]]], count: int, bound: Callable[..., np.ndarray]) -> pa.Table:
    """Score a cell's rows against its anchors tree by tree; keep the first ``count`` rows for each goal of an anchor."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if rows.num_rows and anchors.num_rows:
        anchors = anchors.sort_by([("tree", "ascending"), ("place", "ascending")])
        width = max(int(pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py()) for t in (rows, anchors))
        points, targets = matrix(rows["vector"], width), matrix(anchors["vector"], width)
        lots, labels, keys, own, sides, trees, parents, edges = (t[c].to_numpy() for t, c in (
            (rows, "lot"), (rows, "label"), (rows, "row_key"), (anchors, "lot"), (anchors, "label"), (anchors, "tree"), (anchors, "parent"), (anchors, "edge")))
        goals = anchors["goals"].to_pylist()
        borders = np.append(np.flatnonzero(np.append(True, trees[1:] != trees[:-1])), len(trees))
        for at, to in zip(borders[:-1], borders[1:], strict=True):
            hits = []
            for start in range(0, len(points), SLICE):
                part = slice(start, start + SLICE)
                same = {side: labels[part] == side for side in set(sides[at:to])}
                wanted = lambda k, low, high, at=at, part=part, same=same: bound(same[sides[at + k]], lots[part] != own[at + k], low, high, goals[at + k])
                for k, picked, scores in walk_tree(targets[at:to], parents[at:to], edges[at:to], points[part], wanted):
                    for goal, chosen in pick(scores, keys[part][picked], goals[at + k]):
                        hits.append((np.full(len(chosen), own[at + k]), np.full(len(chosen), goal), keys[part][picked][chosen], scores[chosen]))
            if hits:
                anchor, goal, key, score = (np.concatenate(x) for x in zip(*hits, strict=True))
                order = np.lexsort([key, -score, goal, anchor])
                anchor, goal, key, score = anchor[order], goal[order], key[order], score[order]
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (goal[1:] != goal[:-1])
                first = np.arange(len(new)) - np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) < count
                found.append((anchor[first], goal[first], key[first], score[first]))
    anchor, goal, key, score = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"anchor": pa.array(anchor, pa.int64()), "goal": pa.array(goal, pa.int32()), "row_key": pa.array(key, rows["row_key"].type), "score": pa.array(score)})


def _best_of_label(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The other rows of the anchor's label with the highest scores."""
    def bound(same: np.ndarray, others: np.ndarray, low: np.ndarray, high: np.ndarray, goals: list[float]) -> np.ndarray:
        mine = same & others
        sure = low[mine]
        return mine & (high >= np.partition(sure, -count)[-count]) if len(sure) > count else mine

    def pick(scores: np.ndarray, keys: np.ndarray, goals: list[float]) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, _first(scores, keys, count)

    return lambda rows, anchors: _search(rows, anchors, pick, count, bound)


def _below_goals(count: int, percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each goal of an anchor, the rows of other labels with the highest scores from ``percent`` % of the goal up to the goal."""
    def bound(same: np.ndarray, others: np.ndarray, low: np.ndarray, high: np.ndarray, goals: list[float]) -> np.ndarray:
        reached = [x for x in goals if x >= 0]
        if not reached:
            return np.zeros(len(low), bool)
        return ~same & (100 * high >= percent * min(reached)) & (low <= max(reached))

    def pick(scores: np.ndarray, keys: np.ndarray, goals: list[float]) -> Iterator[tuple[int, np.ndarray]]:
        order = np.lexsort([keys, -scores])
        falling = -scores[order]
        for k, goal in enumerate(goals):
            some = order[np.searchsorted(falling, -goal) :][:count]
            yield k, some[100 * scores[some] >= percent * goal]

    return lambda rows, anchors: _search(rows, anchors, pick, count, bound)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the hard negatives.

    A score is the inner product with the anchor. The positives of an anchor are
    the ``positives`` other rows of its label with the highest scores. A positive's
    hard negatives are the ``negatives`` rows of other labels with the highest
    scores among those from ``percent`` % of the positive's score up to that score.
    Ties go to the smaller key. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a NULL key or label, or a vector that is NULL or holds a NULL or
    non-finite number, take no part. Shorter vectors count as filled up with
    zeros. Repeated rows count as rows of their own, as anchors too. Scores of
    vectors of whole numbers are exact up to 2^53 / 100. ``key`` must be a whole number.
    """
    row = [F.col(f"`{key}`").alias("row_key"), F.xxhash64(F.col(f"`{label}`")).alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector")]
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(f"`{label}`").isNotNull() & F.col(f"`{key}`").isNotNull()).select(*row, is_anchor.alias("is_anchor")).where(finite)
    rows = stored(usable.select(F.monotonically_increasing_id().alias("lot"), "*"))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    lanes = -(-size["rows"] // min(MOST_ROWS, max(LEAST_ROWS, size["rows"] // LANES))) or 1
    groups = -(-size["anchors"] // MOST_ANCHORS) or 1
    kind = dict(rows.dtypes)["row_key"]

    picked = rows.where("is_anchor").drop("is_anchor").repartitionByRange(-(-size["anchors"] // (8 * TREE)) or 1, "label", "lot").sortWithinPartitions("label", "lot")
    trees = stored(picked.mapInArrow(_plant_trees, f"lot long, row_key {kind}, label long, vector array<double>, tree long, place int, parent int, edge double"))

    def search(anchors: DataFrame, found_in: Callable[[pa.Table, pa.Table], pa.Table], count: int) -> DataFrame:
        """Run ``found_in`` on every cell and keep the first ``count`` rows for each anchor and goal, ranked."""
        each = lambda size: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long")))
        dealt_rows = rows.drop("is_anchor").withColumn("lane", F.col("lot") % lanes).withColumn("grp", each(groups))
        dealt_anchors = anchors.withColumn("grp", F.pmod(F.xxhash64("tree"), F.lit(groups))).withColumn("lane", each(lanes))
        cells = dealt_rows.groupBy("lane", "grp").cogroup(dealt_anchors.groupBy("lane", "grp")).applyInArrow(found_in, _FOUND.format(key=kind))
        order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "row_key")
        return cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    best = search(trees.withColumn("goals", F.array().cast("array<double>")), _best_of_label(positives), positives)
    best = stored(best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "row_key", "score"))).alias("best")))
    anchors = stored(trees.join(best, trees["lot"] == best["anchor"], "left").drop("anchor").withColumn("best", F.coalesce("best", F.array())))
    found = search(anchors.withColumn("goals", F.col("best.score")).drop("best"), _below_goals(negatives, percent), negatives)
    positive = F.col("best")[F.col("goal")]
    return found.join(anchors.select(F.col("lot").alias("anchor"), F.col("row_key").alias("anchor_id"), "best"), "anchor").select(
        "anchor_id", positive["row_key"].alias("positive_id"), "rank", F.col("row_key").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
