"""Find benchmark items inside training documents with an FM-index per shard.

Every task cuts its documents into shards and builds a full-text index over
each shard's words: the Burrows-Wheeler transform of the word sequence, a
wavelet matrix for rank queries, and the positions of some suffixes. Benchmark
windows are searched backwards, all of them at once, their occurrences are
located through the sampled positions, and the hit words are merged into spans.

Words that no benchmark item holds only separate the indexed runs, so a shard's
index is much smaller than its text while every possible match stays in it.
Documents never move between tasks. Benchmark items reach the tasks in blocks
of at most ``BLOCK_BYTES`` of text, each broadcast on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.llm.text import (
    ALPHANUMERIC_LOWER,
    Texts,
    Words,
    column,
    covered,
    ragged,
    split_words,
    string_bytes,
    with_text_column,
)

BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20
SAMPLE_EVERY = 8
LEAK = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, end: bigint>>>"


class WaveletMatrix:
    """Rank queries over a sequence of small integers, one bit plane per level."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``end``."""
        start = np.zeros_like(end)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros, strict=True):
            up = (symbol >> level) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling."""
    size = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    span = 1
    while True:
        ahead = np.zeros(size, np.int64)
        ahead[: max(0, size - span)] = rank[span:] + 1
        key = rank.astype(np.int64) * (size + 1) + ahead
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(size, np.int64)
        rank[order] = steps
        if steps[-1] == size - 1:
            return order
        span *= 2


class FMIndex:
    """Backward search over runs of symbols (from 1 up); 0 separates runs."""

    def __init__(self, symbols: np.ndarray, sample_every: int = SAMPLE_EVERY):
        symbols = np.concatenate([[0], symbols, [0]])
        breaks = symbols == 0
        distinct = symbols + int(breaks.sum())
        distinct[breaks] = np.arange(int(breaks.sum()))  # no suffix comparison passes a separator
        order = suffix_order(distinct)
        self.last = symbols[order - 1]
        self.tree = WaveletMatrix(self.last)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=int(symbols.max()) + 2))])
        self.size = len(symbols)
        sampled = (order % sample_every == 0) | breaks[order - 1] | breaks[order]
        self.sampled = sampled
        self.position = np.where(sampled, order, -1)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index rows from and to which each pattern (a row of symbols) occurs."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        alive = (patterns < len(self.first) - 1).all(axis=1)
        high[~alive] = 0
        live = np.flatnonzero(alive)
        for at in reversed(range(patterns.shape[1])):
            symbol = patterns[live, at]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: step backwards until a sampled suffix."""
        found, rows, steps = np.full(len(rows), -1, np.int64), rows.copy(), 0
        left = np.arange(len(rows))
        while len(left):
            hit = self.sampled[rows[left]]
            found[left[hit]] = self.position[rows[left[hit]]] + steps - 1
            left = left[~hit]
            symbol = self.last[rows[left]]
            rows[left] = self.first[symbol] + self.tree.rank(symbol, rows[left])
            steps += 1
        return found


def benchmark_block(ids: list[str], texts: list[str], width: int, shortest: int = 1) -> dict:
    """A block of items, ready to search: its vocabulary and its windows grouped by length; items under ``shortest`` words have none."""
    items = pa.record_batch({"text": pa.array(texts, pa.string())})
    offsets, data = string_bytes(items.column(0))
    words = split_words(Texts(items, offsets, data), ALPHANUMERIC_LOWER)
    vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
    windows: dict[int, list] = {}
    for item, (low, high) in enumerate(zip(words.ranges[:-1], words.ranges[1:], strict=True)):
        size = min(width, int(high - low))
        for at in range(low, high - size + 1) if high - low >= max(shortest, 1) else ():
            windows.setdefault(size, []).append((item, symbols[at : at + size] + 1))
    return {"ids": ids, "vocabulary": vocabulary,
            "windows": {size: (np.array([i for i, _ in w]), np.array([p for _, p in w])) for size, w in windows.items()}}


def _runs(symbols: np.ndarray, texts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``shortest`` known words within one text, parted by zeros, and the word index of every symbol."""
    known = symbols > 0
    begins = known.copy()
    begins[1:] &= ~known[:-1] | (texts[1:] != texts[:-1])
    starts = np.flatnonzero(begins)
    run = np.cumsum(begins) - 1
    sizes = np.bincount(run[known], minlength=len(starts))
    kept = np.flatnonzero(known & (sizes[np.maximum(run, 0)] >= shortest)) if len(starts) else starts
    if not len(kept):
        return kept, kept
    gaps = np.cumsum(np.concatenate([[0], run[kept][1:] != run[kept][:-1]]))
    packed, where = np.zeros(len(kept) + gaps[-1], np.int64), np.full(len(kept) + gaps[-1], -1)
    packed[np.arange(len(kept)) + gaps] = symbols[kept]
    where[np.arange(len(kept)) + gaps] = kept
    return packed, where


def search_shard(texts: Texts, blocks: Iterator[dict]) -> tuple[Words, np.ndarray, list[set[str]]]:
    """The words of a shard's texts, which of them are hit, and the items found in each text."""
    words = split_words(texts, ALPHANUMERIC_LOWER)
    size, owner = len(words.hashes), words.texts
    hit, items = np.zeros(size, bool), [set() for _ in range(len(texts.offsets) - 1)]
    for block in blocks:
        if not size or not block["windows"]:
            continue
        vocabulary = block["vocabulary"]
        place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        symbols = np.where(vocabulary[place] == words.hashes, place + 1, 0)
        packed, where = _runs(symbols, owner, min(block["windows"]))
        if not len(packed):
            continue
        index = FMIndex(packed)
        for width, (item, patterns) in block["windows"].items():
            low, high = index.search(patterns)
            counts = high - low
            if not counts.any():
                continue
            found = where[index.locate(ragged(low, counts))]
            hit |= covered(found, width, size)
            pairs = np.unique(owner[found] * len(block["ids"]) + np.repeat(item, counts))
            for text, i in zip(*np.divmod(pairs, len(block["ids"])), strict=True):
                items[text].add(block["ids"][i])
    return words, hit, items


def _run_edges(hit: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of every run of hit words within one text."""
    begins, stops = hit.copy(), hit.copy()
    begins[1:] &= ~hit[:-1] | (owner[1:] != owner[:-1])
    stops[:-1] &= ~hit[1:] | (owner[1:] != owner[:-1])
    return np.flatnonzero(begins), np.flatnonzero(stops)


def _spans(ranges: np.ndarray, hit: np.ndarray, owner: np.ndarray) -> pa.Array:
    """Per text, the merged runs of hit words, as word numbers from 0."""
    starts, last = _run_edges(hit, owner)
    ends = last + 1
    base = ranges[owner[starts]] if len(starts) else starts
    spans = pa.StructArray.from_arrays([pa.array(starts - base, pa.int64()), pa.array(ends - base, pa.int64())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ranges), pa.int32()), spans)


def _shared_blocks(benchmark: DataFrame, width: int, shortest: int = 1) -> list[Broadcast]:
    """The items (``id``, ``text``) as broadcast blocks."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "text") \
        .where("text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + total * 2 // BLOCK_BYTES
    blocks = []
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == k).toArrow()
        blocks.append(spark.sparkContext.broadcast(benchmark_block(rows["id"].to_pylist(), rows["text"].to_pylist(), width, shortest)))
    return blocks


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, width: int = 10, text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Mark the words of ``docs`` that lie in any ``width``-word window of a benchmark item.

    Returns every row of ``docs`` (its columns, or those in ``keep``) plus a struct ``leak`` with
    ``n_words``, ``n_hit``, ``items`` (ids of the items found, sorted as text)
    and ``spans`` (merged runs of hit words, end exclusive). An item with fewer
    words is one window as a whole; one without words is found nowhere. NULL
    and empty texts have no words. A NULL item id reads as an empty string, and
    repeated items or ids count once.
    """
    blocks = _shared_blocks(benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")), width)

    def search(texts: Texts) -> pa.Array:
        words, hit, items = search_shard(texts, (b.value for b in blocks))
        owner = words.texts
        return pa.StructArray.from_arrays([
            pa.array(words.counts, pa.int64()),
            pa.array(np.bincount(owner[hit], minlength=len(items)), pa.int64()),
            pa.array([sorted(i) for i in items], pa.list_(pa.string())),
            _spans(words.ranges, hit, owner),
        ], ["n_words", "n_hit", "items", "spans"])

    return with_text_column(docs, "leak", LEAK, search, text=text, keep=keep, limit=SHARD_BYTES)


def remove_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, width: int = 10, text: str = "text",
                           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Cut every ``width``-word window of a benchmark item out of the texts; all else stays as it is.

    Items with fewer words are left alone: short answers occur everywhere and
    don't show that a text holds the item.
    """
    blocks = _shared_blocks(benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")), width, shortest=width)

    def cut(texts: Texts) -> pa.Array:
        words, hit, _ = search_shard(texts, (b.value for b in blocks))
        first, last = _run_edges(hit, words.texts)
        kept = ~covered(words.starts[first], words.ends[last] - words.starts[first], len(texts.data))
        offsets = np.concatenate([[0], np.cumsum(kept)])[texts.offsets]
        clean = pa.Array.from_buffers(pa.string(), len(texts.offsets) - 1, [
            None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(texts.data[kept].tobytes())])
        return pc.if_else(column(texts.rows, "_text").is_null(), None, clean)

    return with_text_column(docs, text, "string", cut, text=text, limit=SHARD_BYTES).select(docs.columns)
