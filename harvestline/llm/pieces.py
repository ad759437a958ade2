"""Encode texts as subword pieces and decode them again.

Encoding builds a lattice and picks its best path. Texts fall into units, a
space and the characters up to the next one. Every distinct unit of a slice of
documents is exploded into its substrings, up to the longest piece; they are
matched with the piece table one byte at a time (an equi-join on the prefix
found so far and the next byte), and the edges of each unit are folded from
left to right into its best path (Viterbi). All of this runs on arrays over
all units at once, inside the task that reads the documents: no word leaves
its task, and no shuffle grows with the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.llm.text import Texts, column, ragged, range_hashes, with_text_column

SPACE = 0x20
#: Longer units, in bytes, are parted where no piece crosses, which leaves their best path as it is.
LONG_UNIT = 256


@dataclass
class PieceTable:
    """Pieces as UTF-8 bytes, with spaces for the piece file's word marks, and their scores."""

    pieces: list[bytes]
    scores: np.ndarray
    searchable: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> PieceTable:
        """Read a SentencePiece model file that has a piece for each byte."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, searchable, bytes_ = [], [], np.full(256, -1)
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                bytes_[int(piece[3:5], 16)] = i
                pieces.append(bytes([int(piece[3:5], 16)]))
            else:
                pieces.append(piece.replace("▁", " ").encode())
            searchable.append(not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
            if model.is_control(i) or model.is_unknown(i):
                pieces[-1] = b""
        if (bytes_ < 0).any():
            raise ValueError(f"{path} lacks a piece for some byte")
        scores = np.array([model.get_score(i) for i in range(len(pieces))])
        if scores.min() < -1000:  # merge order instead of log probabilities: take a piece's share to fall with its rank
            usual = scores > -1e8
            scores[usual] = -np.log(2 - scores[usual]) - np.log(np.log(len(scores)))
        return cls(pieces, scores, np.array(searchable), bytes_)

    @cached_property
    def prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """The next prefix for each prefix and byte (0: none; 1: the empty one), and each prefix's piece or -1."""
        known, edges, ids = {b"": 1}, [], {}
        for i in np.flatnonzero(self.searchable):
            piece = self.pieces[i]
            for end in range(1, len(piece) + 1):
                if piece[:end] not in known:
                    known[piece[:end]] = len(known) + 1
                    edges.append((known[piece[: end - 1]], piece[end - 1], known[piece[:end]]))
            ids[known[piece]] = i
        following, found = np.zeros((len(known) + 1, 256), np.int32), np.full(len(known) + 1, -1)
        before, byte, after = np.array(edges).T
        following[before, byte] = after
        found[list(ids)] = list(ids.values())
        return following, found

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "prefixes"}


def best_paths(table: PieceTable, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of some units, one unit after the other, and how many each has.

    A byte that no piece covers costs more than any piece, so bytes stand in
    only where the pieces leave a gap.
    """
    following, found = table.prefixes
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    slots = np.cumsum(sizes + 1) - sizes - 1
    total = int((sizes + 1).sum())
    score, piece, step = np.full(total, -np.inf), np.zeros(total, np.int64), np.zeros(total, np.int64)
    score[slots] = 0
    fallback = table.scores[table.searchable & (table.scores > -1e8)].min(initial=0) * 2 - 1
    longest = int(sizes.max(initial=0))
    for place in range(longest):
        live = np.arange(np.searchsorted(-sizes, -place, "left"))  # the units longer than place
        node, base = np.ones(len(live), np.int64), score[slots[live] + place]
        first = True
        length = 0
        while len(live):
            byte = data[starts[live] + place + length]
            length += 1
            target = slots[live] + place + length
            node = following[node, byte]
            ids = found[node]
            new = np.where(ids >= 0, base + table.scores[ids], -np.inf)
            if first:
                alone = base + fallback
                ids, new = np.where(new > alone, ids, table.byte_ids[byte]), np.maximum(new, alone)
                first = False
            better = new > score[target]
            at = target[better]
            score[at], piece[at], step[at] = new[better], ids[better], length
            on = (node > 0) & (place + length < sizes[live])
            live, node, base = live[on], node[on], base[on]
    units, ids, depth = [], [], []
    live, at, k = np.arange(len(sizes)), slots + sizes, 0
    live = live[sizes > 0]
    while len(live):
        units.append(live)
        ids.append(piece[at[live]])
        depth.append(np.full(len(live), -k))
        at[live] -= step[at[live]]
        live, k = live[at[live] > slots[live]], k + 1
    if not units:
        return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
    units, ids, depth = order[np.concatenate(units)], np.concatenate(ids), np.concatenate(depth)
    return ids[np.lexsort([depth, units])], np.bincount(units, minlength=len(sizes))


def uncrossed(table: PieceTable, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places inside some ascending units that no piece reaches across, so that every path passes them."""
    following, found = table.prefixes
    places = ragged(starts, sizes)
    ends, reach = np.repeat(starts + sizes, sizes), places + 1
    live, node, length = np.arange(len(places)), np.ones(len(places), np.int64), 0
    while len(live):
        node = following[node, data[places[live] + length]]
        length += 1
        whole = live[found[node] >= 0]
        reach[whole] = places[whole] + length
        on = (node > 0) & (places[live] + length < ends[live])
        live, node = live[on], node[on]
    return places[1:][np.maximum.accumulate(reach)[:-1] <= places[1:]]


def encode(table: PieceTable, texts: Texts) -> pa.Array:
    """The piece ids of each text."""
    full = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][full], SPACE)  # the first word is marked like all others
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(full)])
    begins = data == SPACE
    begins[offsets[:-1][full]] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(data)))
    long = sizes > LONG_UNIT
    if long.any():
        starts = np.union1d(starts, uncrossed(table, data, starts[long], sizes[long]))
        sizes = np.diff(np.append(starts, len(data)))
    _, first, unit = np.unique(range_hashes(data + 1, starts, starts + sizes),  # UTF-8 has no byte 255
                               return_index=True, return_inverse=True)
    ids, counts = best_paths(table, data, starts[first], sizes[first])
    each = counts[unit]
    values = ids[ragged((np.cumsum(counts) - counts)[unit], each)]
    ends = np.concatenate([[0], np.cumsum(each)])[np.searchsorted(starts, offsets)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def decode(table: PieceTable, ids: pa.Array) -> pa.Array:
    """The texts of lists of piece ids; NULL lists and ids read as nothing."""
    sizes = np.array([len(p) for p in table.pieces], np.int64)
    joined = np.frombuffer(b"".join(table.pieces), np.uint8)
    lists = ids.fill_null([]) if ids.null_count else ids
    offsets = lists.offsets.to_numpy().astype(np.int64)
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).drop_null() if not lists.values.null_count else lists.flatten().fill_null(0)
    values = values.to_numpy(zero_copy_only=False).astype(np.int64)
    each = sizes[values]
    data = joined[ragged((np.cumsum(sizes) - sizes)[values], each)]
    ends = np.concatenate([[0], np.cumsum(each)])[offsets - offsets[0]]
    marked = np.diff(ends) > 0
    data = np.delete(data, ends[:-1][marked])
    ends = ends - np.concatenate([[0], np.cumsum(marked)])
    return pa.Array.from_buffers(pa.string(), len(ids), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def encode_pieces(docs: DataFrame, table: PieceTable, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``piece_ids``: the pieces of each whole text with the highest total score.

    NULL and empty texts give an empty list. Decoding gives back every text
    exactly.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    return with_text_column(docs, "piece_ids", "array<int>", lambda texts: encode(shared.value, texts), text=text, keep=keep)


def decode_pieces(encoded: DataFrame, table: PieceTable, *, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text of the piece ids; an empty or NULL list gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(table)
    kept = [c for c in encoded.columns if c != "decoded"]

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                yield pa.record_batch([*part.columns, decode(shared.value, column(part, ids))], [*part.schema.names, "decoded"])

    rows = encoded.select(*[F.col(f"`{c}`") for c in kept])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, decoded string")
