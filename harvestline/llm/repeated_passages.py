"""Remove passages that occur more than once in a corpus.

Anchors are fixed blocks: every 18th word of each document starts a reference
block of 18 words, and these blocks are probed with every rolling window of 18
words. Any repeated passage of 35 words or more holds a whole reference block,
so it gives a hit. Around the hits, all windows of the full length are compared
across the corpus, and the runs of repeated windows are the maximal exact
repeats. A passage shared by a thousand documents costs a thousand windows,
never the pairs among them.

Documents are dealt into chunks by their key. A chunk sends each distinct hash
once, packed by hash range, and gets back those that matter to it. Blocks are
sent as 32 bits within their range, since a false hit only adds windows to
compare; windows are compared by 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.llm.text import (
    SPACED,
    Texts,
    Words,
    covered,
    ragged,
    split_words,
    string_bytes,
    window_hashes,
    window_starts,
)

CHUNK_BYTES = 4 << 20
_NONE = np.zeros(0, np.uint64)


def _texts(table: pa.Table) -> Texts:
    batch = table.combine_chunks().to_batches()[0]
    return Texts(batch, *string_bytes(batch.column(batch.schema.get_field_index("_text"))))


def _member(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Which of equal ranges of the upper 32 bits a hash lies in."""
    return (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _address(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and lower 32 bits: what is left of a hash that was sent short."""
    return _bucket(hashes, buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _send(chunk: int, buckets: int, hashes: np.ndarray, anchor: np.ndarray | None = None) -> pa.Table:
    """Distinct hashes by bucket: those the chunk holds once, those it holds more often, and (short) its anchors."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    values, often = hashes[starts], np.diff(np.append(starts, len(hashes))) > 1
    anchored = np.logical_or.reduceat(anchor[order], starts) if anchor is not None and len(starts) else np.zeros(len(starts), bool)
    bucket = _bucket(values, buckets).astype(np.int64)
    if anchor is not None:
        values = values.astype(np.uint32)
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])[: len(bucket)])
    parts = [slice(a, b) for a, b in zip(edges, [*edges[1:], len(bucket)], strict=False)]
    return pa.table({
        "_bucket": pa.array(bucket[edges], pa.int32()), "_chunk": pa.array(np.full(len(edges), chunk), pa.int32()),
        "once": pa.array([values[p][~often[p]].tobytes() for p in parts], pa.binary()),
        "often": pa.array([values[p][often[p]].tobytes() for p in parts], pa.binary()),
        "anchors": pa.array([values[p][anchored[p]].tobytes() for p in parts], pa.binary())})


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _answer(table: pa.Table, short: bool) -> pa.Table:
    """Tell each chunk which of its hashes in one bucket occur elsewhere; of short ones, those that occur twice and start a block."""
    kind = np.uint32 if short else np.uint64
    once, often = _arrays(table["once"], kind), _arrays(table["often"], kind)
    values = np.sort(np.concatenate([*once, *often, *often]))
    shared = np.unique(values[1:][values[1:] == values[:-1]])
    if short:
        shared = shared[_member(shared, np.unique(np.concatenate(_arrays(table["anchors"], kind))))]
    base = np.uint64(table["_bucket"][0].as_py() << 32 if short else 0)
    chunks, hits = [], []
    for chunk, one, many in zip(table["_chunk"].to_pylist(), once, often, strict=True):
        own = np.concatenate([one, many]) if short else one
        own = own[_member(own, shared)]
        if len(own):
            chunks.append(chunk)
            hits.append((own.astype(np.uint64) | base).tobytes())
    return pa.table({"_chunk": pa.array(chunks, pa.int32()), "hits": pa.array(hits, pa.binary())})


def _hits(replies: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([_NONE, *_arrays(replies["hits"], np.uint64)]))


def _candidates(words: Words, hits: np.ndarray, buckets: int, window: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the full windows that hold a hit block."""
    at = window_starts(words, block)
    anchors = at[_member(_address(window_hashes(words.hashes, block)[at], buckets), hits)] if len(at) else at
    reach = window - block
    near = covered(anchors, reach + 1, len(words.hashes) + reach)[reach:]  # place p: a hit from p to p + reach
    full = window_starts(words, window)
    full = full[near[full]]
    return full, window_hashes(words.hashes, window)[full] if len(full) else _NONE


def _without(texts: Texts, words: Words, removed: np.ndarray) -> pa.Array:
    """Each text's words that stay, joined by one space."""
    left = np.flatnonzero(~removed)
    sizes = words.ends[left] - words.starts[left] + 1
    data = np.append(texts.data, np.uint8(32))[ragged(words.starts[left], sizes)]
    ends = np.cumsum(sizes)
    data[ends - 1] = 32
    edges = np.concatenate([[0], ends])[np.searchsorted(left, words.ranges)]
    whole = data.tobytes()
    return pa.array([whole[a : max(a, b - 1)].decode() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.string())


def remove_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = 35,
                             keep: list[str] | None = None) -> DataFrame:
    """Cut out every word covered by a ``window``-word sequence that also starts anywhere else in the corpus.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by one
    space) to the rows of ``docs``, which keep their columns but the text, or those
    in ``keep``. All copies of a passage go, the first included; windows are judged
    on the input. NULL and empty texts have no words. ``key`` spreads the documents
    and need not be unique.
    """
    block = (window + 1) // 2
    added = ("n_words", "n_removed", "kept_text")
    names = [c for c in (docs.columns if keep is None else keep) if c != text and c not in added]
    size = docs.agg(F.coalesce(F.sum(F.octet_length(F.col(f"`{text}`"))), F.lit(0))).first()[0]
    chunks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + size // CHUNK_BYTES)
    row = F.struct(*[F.col(f"`{c}`") for c in names] or [F.lit(0).alias("_")]).alias("_row")
    dealt = docs.select(F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(chunks)).cast("int").alias("_chunk"), row,
                        F.col(f"`{text}`").cast("string").alias("_text")).groupBy("_chunk")

    def send_blocks(table: pa.Table) -> pa.Table:
        words = split_words(_texts(table), SPACED)
        at = window_starts(words, block)
        hashes = window_hashes(words.hashes, block)[at] if len(at) else _NONE
        place = at - np.repeat(words.ranges[:-1], words.counts)[at]
        return _send(table["_chunk"][0].as_py(), chunks, hashes, place % block == 0)

    def send_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        words = split_words(_texts(table), SPACED)
        return _send(table["_chunk"][0].as_py(), chunks, _candidates(words, _hits(replies), chunks, window, block)[1])

    def cut(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        texts = _texts(table)
        words = split_words(texts, SPACED)
        at = window_starts(words, window)
        hashes = window_hashes(words.hashes, window)[at] if len(at) else _NONE
        ordered = np.sort(hashes)
        repeated = _member(hashes, _hits(elsewhere)) | _member(hashes, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))
        removed = covered(at[repeated], window, len(words.hashes))
        total = np.concatenate([[0], np.cumsum(removed)])[words.ranges]
        return pa.table([texts.rows.column(texts.rows.schema.get_field_index("_row")), pa.array(words.counts, pa.int64()),
                         pa.array(np.diff(total), pa.int64()), _without(texts, words, removed)], ["_row", *added])

    sent = "_bucket int, _chunk int, once binary, often binary, anchors binary"
    back = "_chunk int, hits binary"
    blocks = dealt.applyInArrow(send_blocks, sent).groupBy("_bucket").applyInArrow(lambda t: _answer(t, True), back)
    windows = dealt.cogroup(blocks.groupBy("_chunk")).applyInArrow(send_windows, sent) \
        .groupBy("_bucket").applyInArrow(lambda t: _answer(t, False), back)
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.select(row).schema["_row"].dataType)
    result = dealt.cogroup(windows.groupBy("_chunk")).applyInArrow(
        cut, f"_row struct<{fields}>, n_words long, n_removed long, kept_text string")
    return result.select(*[F.col(f"_row.`{c}`").alias(c) for c in names], *added)
