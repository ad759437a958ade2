"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Texts with equal shingle sets form one class. Classes are joined by prefixes:
two sets as similar as required share at least k shingles among the first
``size - required overlap + k`` of each, in any common order of all shingles. Frequent
shingles come last in that order. A set whose prefix would meet many others
uses a longer prefix and asks for more shared shingles (k from 1 to 4) before
it is compared.

Groups of thousands of near copies would give millions of pairs. So each class
is first compared with one central partner only. Where many groups still share a
prefix shingle, their classes form a family around one centre, the class with
the most common shingles, and are compared with it; this links most of a group.
What is left between groups is decided exactly: two members of a family that
share no shingle outside the centre have no larger overlap than either has with
the centre. Only if that is enough for a link are they joined by prefix shingles;
else by shingles outside the centre, which are rare. Classes of different
families are joined by prefixes. Every link is verified on the whole texts.

Frequent shingles bring together many sets that have little else in common. So each
set also has a sketch of a few bytes, which bounds from below how much two sets
differ. Texts are only sent to be compared where the sketches leave a link possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.llm.tables import join_stored, stored
from harvestline.llm.text import SPACED_LOWER, Texts, join_hashes, split_words, string_bytes, text_slices, window_hashes, window_starts, with_text_column

SLOTS = 1 << 20
FREQUENT = 1 << 16
LEVELS = 4
COMPARE_COST = 50.0
#: More classes of about one size that share a prefix shingle form a family.
CROWD = 16
#: Bits of a set's sketch; each tells whether an odd number of the shingles that fall on it are in the set.
SKETCH_BITS = 512
#: Order keys from here on belong to frequent shingles.
_FREQUENT_FROM = 1 << 56
_SET = "struct<n: bigint, low: bigint, high: bigint, matches: int, common: double, tokens: array<bigint>, sketch: array<bigint>>"


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every shingle of ``width`` words (repeats included); a shorter text is one shingle."""
    words = split_words(texts, SPACED_LOWER)
    at = window_starts(words, width)
    owners = [words.texts[at]] if len(at) else []
    hashes = [window_hashes(words.hashes, width)[at]] if len(at) else []
    for size in range(1, width):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            owners.append(short)
            hashes.append(join_hashes(window_hashes(words.hashes, size)[words.ranges[short]], np.full(len(short), size, np.uint64)))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(hashes)


def frequent_slots(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How common shingles are, as powers of two by hash slot (1 MB for any corpus; 0 for all but the most frequent).

    The table only orders shingles, so its resolution affects speed and never
    results. Each task reports slots well above its mean.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS, np.int64)
        for texts in text_slices(batches):
            np.add.at(found, (shingles(texts, width)[1] >> np.uint64(44)).astype(np.int64), 1)
        slots = np.flatnonzero(found > max(4, 8 * found.mean()))
        yield pa.record_batch([pa.array(slots), pa.array(found[slots])], ["slot", "n"])

    top = (docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "slot long, n long")
           .groupBy("slot").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "slot").limit(FREQUENT).toPandas())
    levels = np.zeros(SLOTS, np.uint8)
    levels[top["slot"].to_numpy()] = np.log2(top["n"].to_numpy(dtype=float)).astype(np.uint8) if len(top) else 0
    return levels


def _order_keys(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Shingles as integers whose order puts frequent ones last."""
    level = levels[(hashes >> np.uint64(44)).astype(np.int64)].astype(np.uint64)
    return level << np.uint64(56) | hashes & np.uint64((1 << 56) - 1)


def _sketches(owner: np.ndarray, hashes: np.ndarray, rows: int) -> pa.Array:
    """The sketch of each text's set of distinct shingles, as 64-bit integers."""
    bits = np.bincount(owner * SKETCH_BITS + (hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=rows * SKETCH_BITS) & 1
    words = np.packbits(bits.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * (SKETCH_BITS // 64), pa.int32()), pa.array(words))


def _shingle_sets(texts: Texts, width: int, percent: int, levels: np.ndarray) -> pa.Array:
    """Each text's set size, a 128-bit identity of the set, the matches it asks for, how common its shingles are on average, its longest prefix and its sketch."""
    rows = len(texts.offsets) - 1
    owner, hashes = shingles(texts, width)
    level = levels[(hashes >> np.uint64(44)).astype(np.int64)].astype(np.uint64)
    order_key = _order_keys(hashes, levels)
    order = np.lexsort([order_key, owner])
    owner, tokens, hashes, level = owner[order], order_key[order], hashes[order], level[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (tokens[1:] != tokens[:-1])
    owner, tokens, hashes, level = owner[first], tokens[first], hashes[first], level[first].astype(np.int64)
    edges = np.searchsorted(owner, np.arange(rows + 1))
    n = np.diff(edges)
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (hashes, join_hashes(hashes, hashes))]
    low, high = (np.diff(s[edges]).view(np.int64) for s in sums)
    overlap = (percent * n + 99) // 100
    lists = np.concatenate([[0.0], np.cumsum(np.where(level > 0, 2.0 ** level, 1.0))])
    costs = []
    for matches in range(1, LEVELS + 1):  # lists to read, then sets to compare; each further match leaves an eighth
        read = lists[edges[:-1] + np.minimum(n, n - overlap + matches)] - lists[edges[:-1]]
        costs.append(np.where(matches <= np.maximum(overlap, 1), read * (1 + COMPARE_COST / 8 ** (matches - 1)), np.inf))
    matches = np.argmin(costs, axis=0) + 1
    place = np.arange(len(owner)) - edges[owner]
    prefix = place < (n - overlap + LEVELS)[owner]
    ends = np.concatenate([[0], np.cumsum(prefix)])[edges]
    lists_ = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[prefix].view(np.int64)))
    common = np.diff(np.concatenate([[0], np.cumsum(level)])[edges]) / np.maximum(n, 1)
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(low), pa.array(high), pa.array(matches, pa.int32()), pa.array(common), lists_, _sketches(owner, hashes, rows)],
                                      ["n", "low", "high", "matches", "common", "tokens", "sketch"])


def _distinct(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of the distinct shingles of each text, the text of each, and its hash."""
    keys = join_hashes(owner.astype(np.uint64), hashes)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys[first], owner[order][first], hashes[order][first]


def compare_pairs(pairs: DataFrame, docs: DataFrame, width: int, order_keys: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """For pairs (``a``, ``b``) of document keys, how many shingles their whole texts share and have together.

    With ``order_keys``, also the shingles of ``a`` that ``b`` lacks (``outside``), in
    that order, if at least half of all are shared.
    """
    ids = stored(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct())
    texts = join_stored(docs, ids, "doc", "left_semi")
    both = pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left in text_slices(batches, "text_a"):
            rows = left.rows.num_rows
            right = Texts(left.rows, *string_bytes(left.rows.column(3)))
            (keys, owner, hashes), (others, other_owner, _) = (_distinct(*shingles(t, width)) for t in (left, right))
            size = [np.bincount(o, minlength=rows) for o in (owner, other_owner)]
            place = np.minimum(np.searchsorted(others, keys), max(0, len(others) - 1))
            common = others[place] == keys if len(others) else np.zeros(len(keys), bool)
            shared = np.bincount(owner[common], minlength=rows)
            total = size[0] + size[1] - shared
            out = [*left.rows.select(["a", "b"]).columns, pa.array(shared, pa.int64()), pa.array(total, pa.int64())]
            if order_keys:
                own = ~common & (2 * shared >= total)[owner]
                tokens, holder = order_keys(hashes[own]), owner[own]
                ends = np.concatenate([[0], np.cumsum(np.bincount(holder, minlength=rows))])
                out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[np.lexsort([tokens, holder])].view(np.int64))))
            yield pa.record_batch(out, ["a", "b", "shared", "total", *["outside"] * bool(order_keys)])

    kind = dict(pairs.dtypes)
    return both.mapInArrow(compare, f"a {kind['a']}, b {kind['b']}, shared long, total long" + ", outside array<long>" * bool(order_keys))


def connected(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``) but the smallest of its component: ``node`` and that smallest ``root``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one it knows, then its smaller ones. Each step
    works on minima per node, so a node with many links is no burden.
    """
    def hand_over(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = edges.join(least, "a").select("b", "least").where(F.col("b") > F.col("least")) if larger else \
            edges.join(least, "a").where(F.col("b") > F.col("least")).select("b", "least").union(least)
        return moved.toDF("a", "b").where("a > b").distinct()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    mark = None
    while True:
        edges = stored(hand_over(hand_over(edges, True), False))
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == mark:
            return edges.toDF("node", "root")
        mark = found


def _least_difference() -> Column:
    """Bits in which the sketches of ``a`` and ``b`` differ: each stands for a shingle at least that only one of the sets has."""
    return F.expr(" + ".join(f"bit_count(sketch_a[{k}] ^ sketch_b[{k}])" for k in range(SKETCH_BITS // 64)))


def linkable(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of classes whose sketches do not rule out a similarity of ``percent`` / 100."""
    return _with_sketches(pairs, classes).where((100 + percent) * _least_difference() <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _half_alike(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of classes that, by their sketches, may well have half of their shingles in common.

    With so many differences some fall on the same bit, so this goes by the number of
    bits expected to differ and three standard deviations more.
    """
    expected = SKETCH_BITS / 2 * (1 - F.exp(-2 * (F.col("n_a") + F.col("n_b")) / 3 / SKETCH_BITS))
    return _with_sketches(pairs, classes).where(_least_difference() <= expected + 1.5 * SKETCH_BITS ** 0.5).select("a", "b")


def _with_sketches(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("doc").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs


def _between_groups(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Prefix shingles that classes of different groups share, with each one's group and place in the prefix.

    Most shingles occur once. They are dropped where the holders of each shingle meet,
    after one shuffle; only frequent ones, with too many holders for a task, are counted first.
    """
    parts = join_stored(classes, groups.withColumnRenamed("node", "doc"), "doc")
    tokens = parts.select("doc", "root", F.posexplode("tokens").alias("place", "token"))
    part, holders = F.coalesce("root", "doc"), Window.partitionBy("token")
    rare = tokens.where(F.col("token") < _FREQUENT_FROM).select("doc", "place", "token", F.min(part).over(holders).alias("x"), F.max(part).over(holders).alias("y"))
    frequent = _crossing(tokens.where(F.col("token") >= _FREQUENT_FROM).withColumn("part", part), ["doc", "place", "token"])
    shared = stored(rare.where("x < y").drop("x", "y").unionByName(frequent))
    return stored(shared.join(parts.select("doc", part.alias("part"), "n", "matches", "common"), "doc").select("doc", "part", "n", "matches", "common", "place", "token"))


def _crossing(tokens: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The rows of ``tokens`` whose shingle occurs in more than one group, with the columns in ``keep``."""
    crossing = tokens.groupBy("token").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x < y").select("token")
    return stored(tokens.select(keep or tokens.columns).join(stored(crossing), "token", "left_semi"))


def _regrouped(tokens: DataFrame, groups: DataFrame) -> DataFrame:
    """``tokens`` with the groups as they are now, as far as shingles still occur in more than one."""
    moved = join_stored(tokens, groups.withColumnRenamed("node", "doc"), "doc")
    return _crossing(moved.withColumn("part", F.coalesce("root", "doc")).drop("root"))


def _family_centres(tokens: DataFrame, percent: int) -> DataFrame:
    """Pairs of a class ``a`` and the centre ``b`` of its family, where more than CROWD classes of about one size share a shingle.

    Of the classes that share a shingle, the one whose shingles are most common on
    average leads, which among near copies is the one with the fewest changes.
    Each class follows the first of its leaders, so that most copies follow the same.
    A leader counts if it leads on more than one of the class's shingles: texts that are
    no copies of each other often have a single one in common.
    """
    sized = tokens.withColumn("span", F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / min(percent, 99)))))
    leader = F.max(F.struct("common", "doc")).alias("leader")
    crowds = stored(sized.groupBy("token", "span").agg(F.count(F.lit(1)).alias("size"), leader).where(F.col("size") > CROWD).drop("size"))
    led = sized.join(crowds, ["token", "span"]).groupBy("doc", "leader").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return led.groupBy("doc").agg(F.max("leader").alias("leader")).select(F.col("doc").alias("a"), F.col("leader.doc").alias("b"))


def _compare_with_centres(pairs: DataFrame, docs: DataFrame, width: int, levels: Broadcast) -> DataFrame:
    """As ``compare_pairs``, with the shingles of ``a`` that ``b`` lacks (``outside``), if they have half of their shingles in common."""
    return compare_pairs(pairs, docs, width, lambda hashes: _order_keys(hashes, levels.value))


def _pairs_between_groups(tokens: DataFrame, families: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes of different groups that can still be linked."""
    family = stored(families.where("2 * shared >= total").select(F.col("a").alias("doc"), F.col("b").alias("centre"), F.col("shared").alias("inside"), "outside"))
    known = join_stored(tokens, family.drop("outside"), "doc")
    x, y = known.alias("x"), known.alias("y")
    larger = (F.col("x.n") > F.col("y.n")) | (F.col("x.n") == F.col("y.n")) & (F.col("x.doc") > F.col("y.doc"))
    alike = (F.col("x.part") != F.col("y.part")) & (100 * F.col("y.n") >= percent * F.col("x.n"))
    enough = (100 + percent) * F.least("x.inside", "y.inside") >= percent * (F.col("x.n") + F.col("y.n"))
    # the overlap that a link of these two sizes needs leaves each of them a prefix shorter than its longest
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    matches = F.least("x.matches", "y.matches")
    leading = (100 + percent) * (left + matches - 1) >= percent * (F.col("x.n") + F.col("y.n"))
    by_prefix = (x.join(y, (F.col("x.token") == F.col("y.token")) & larger & alike & leading
                        & F.coalesce((F.col("x.centre") != F.col("y.centre")) | enough, F.lit(True)))
                 .groupBy(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).agg(
                     F.count(F.lit(1)).alias("shared"), F.max(matches).alias("matches"), F.max("x.n").alias("n_x"), F.max("y.n").alias("n_y"),
                     F.least(F.max("x.n") - F.max("x.place"), F.max("y.n") - F.max("y.place")).alias("left"))
                 .where("shared >= matches").where((100 + percent) * (F.col("shared") + F.col("left") - 1) >= percent * (F.col("n_x") + F.col("n_y")))
                 .select("a", "b"))
    sizes = tokens.groupBy("doc").agg(F.max("n").alias("n"))
    members = join_stored(family.join(sizes, "doc"), groups.withColumnRenamed("node", "doc"), "doc").withColumn("part", F.coalesce("root", "doc"))
    # a link needs this many shingles, of which at most those inside the centre are shared there
    needed = F.greatest(F.lit(1), F.ceil(percent * F.col("n") / 100) - F.col("inside"))
    rare = _crossing(members.select("doc", "part", "n", "centre", F.explode(F.slice("outside", 1, F.greatest(F.lit(0), F.size("outside") - needed + 1).cast("int"))).alias("token")))
    x, y = rare.alias("x"), rare.alias("y")
    by_change = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.centre") == F.col("y.centre")) & larger & alike) \
        .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
    return by_prefix.union(by_change).distinct()


def central_partners(classes: DataFrame) -> DataFrame:
    """One partner ``b`` for each class ``a`` that shares a leading shingle: the one whose leading shingles are most common.

    In a group of near copies, that is a copy with few changes of its own. It has no
    partner if it leads itself, so its text is not sent to be compared with itself.
    """
    leading = classes.select("doc", F.explode(F.slice("tokens", 1, 4)).alias("token"))
    common = stored(leading.groupBy("token").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    shared = stored(join_stored(leading, common, "token", "inner"))
    weights = shared.groupBy("doc").agg(F.sum("size").alias("weight"))
    leaders = shared.join(weights, "doc").groupBy("token").agg(F.max(F.struct("weight", "doc")).alias("leader"))
    best = shared.join(stored(leaders), "token").groupBy("doc").agg(F.max("leader").alias("leader"))
    return best.select(F.col("doc").alias("a"), F.col("leader.doc").alias("b")).where("a <> b")


def group_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` for every document.

    Two documents are linked if their sets of ``width``-word shingles (A-Z as a-z)
    have a Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the
    smallest key reachable by links, the own one included. A text of fewer words is
    one shingle; a NULL or empty one has none and stays alone. Keys must be unique
    and not NULL.
    """
    plain = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").cast("string").alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(frequent_slots(plain, "text", width))
    sets = stored(with_text_column(plain, "set", _SET, lambda t: _shingle_sets(t, width, percent, levels.value), keep=["doc"])
                  .select("doc", "set.*"))
    first = F.min(F.struct("doc", "matches", "common", "tokens", "sketch")).alias("first")
    classes = stored(sets.where("n > 0").groupBy("low", "high", "n").agg(first).select("low", "high", "n", "first.*"))
    similar = F.expr(f"shared > 0 and 100 * shared >= {percent} * total")
    partners = stored(compare_pairs(stored(linkable(central_partners(classes), classes, percent)), plain, width))
    groups = connected(partners.where(similar).select("a", "b"))
    open_ = _between_groups(classes, groups)
    families = stored(_compare_with_centres(stored(_half_alike(_family_centres(open_, percent), classes)), plain, width, levels))
    groups = connected(groups.toDF("a", "b").union(families.where(similar).select("a", "b")))
    more = _pairs_between_groups(_regrouped(open_, groups), families, groups, percent)
    rest = compare_pairs(stored(linkable(more, classes, percent)), plain, width).where(similar).select("a", "b")
    groups = connected(groups.toDF("a", "b").union(rest))
    roots = classes.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select("low", "high", "n", F.coalesce("root", "doc").alias("root"))
    return sets.join(roots, ["low", "high", "n"], "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "doc").alias("component_id"))
