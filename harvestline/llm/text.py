"""Whole-batch text arithmetic for tasks that read documents as Arrow batches.

Words and word windows are hashed for thousands of documents at once, on the
UTF-8 bytes of the batch, so that no Python code runs per document or word.
Two different words or windows share a 64-bit hash with a chance of about
5e-20 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Arrays over so much text stay in the processor's cache and in memory that is used again.
SLICE_BYTES = 256 << 10
_A, _B, _RADIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a one-to-one mixing function)."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * _RADIX)


def _byte_table(separators: Iterable[int], lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = 255  # which UTF-8 never holds, so that 0 is free to part words
    table[list(separators)] = 0
    return table


#: Words are runs of anything but space, tab, line breaks, vertical tab and form feed.
SPACED = _byte_table([0x20, *range(0x09, 0x0E)], lower=False)
SPACED_LOWER = _byte_table([0x20, *range(0x09, 0x0E)], lower=True)
#: Words are runs of ASCII letters (A-Z read as a-z), digits and all non-ASCII characters.
ALPHANUMERIC_LOWER = _byte_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True)


@dataclass
class Texts:
    """Some consecutive rows of a batch: their texts as one byte array, NULL as empty."""

    rows: pa.RecordBatch
    offsets: np.ndarray
    data: np.ndarray


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string or binary column; NULL is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    places = np.frombuffer(places, np.int64 if wide else np.int32) if places else np.zeros(1, np.int32)
    places = places[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return places - places[0], data[places[0] : places[-1]]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut batches into runs of rows with about ``limit`` bytes of text; one longer text stands alone, whole."""
    for batch in batches:
        offsets, data = string_bytes(batch.column(batch.schema.get_field_index(column)))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
            yield Texts(batch.slice(low, high - low), offsets[low : high + 1] - offsets[low], data[offsets[low] : offsets[high]])
            low = high


@dataclass
class Words:
    """The words of some texts: where they start and end (bytes), their hashes, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    ranges: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ranges)

    @property
    def texts(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.ranges) - 1), self.counts)


def split_words(texts: Texts, table: np.ndarray) -> Words:
    """Words of every text under a byte ``table`` (0 separates words)."""
    symbols = table[texts.data]
    inside = symbols != 0
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    ranges = np.searchsorted(starts, texts.offsets)
    return Words(starts, ends, range_hashes(symbols, starts, ends), ranges)


def range_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each of some ascending ranges, with only zeros between them."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    longest = int((ends - starts).max())
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(longest - 1, _RADIX)]))
    first = starts[0]
    place = np.arange(first, len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
    np.minimum(place, longest - 1, out=place)
    values = _BYTE_VALUES[symbols[first:]]
    values *= powers[place]
    values[symbols[first:] == 0] = 0
    return scramble(np.add.reduceat(values, starts - first))


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every range, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return scramble(left * _RADIX + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` consecutive words starting at each word, as far as they reach (text borders not regarded)."""
    span, out = 1, hashes
    while span * 2 <= width:
        out = join_hashes(out[: len(out) - span], out[span:]) if len(out) > span else out[:0]
        span *= 2
    rest = width - span
    if rest:
        out = join_hashes(out[: len(out) - rest], out[rest:]) if len(out) > rest else out[:0]
    return out


def window_starts(words: Words, width: int) -> np.ndarray:
    """Word indices at which a window of ``width`` words fits into its text."""
    last = np.repeat(words.ranges[1:], words.counts)
    at = np.arange(len(words.hashes))
    return at[at + width <= last]


def covered(starts: np.ndarray, width: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any range of ``width`` places from one of ``starts``."""
    change = np.bincount(starts, minlength=size + 1).astype(np.int64)
    change -= np.bincount(starts + width, minlength=size + 1)[: size + 1]
    return np.cumsum(change[:size]) > 0


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def with_text_column(docs: DataFrame, name: str, kind: str, compute: Callable[[Texts], pa.Array], *, text: str = "text",
                     keep: list[str] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """Add a column that Python code computes from whole texts, in Arrow batches and without a shuffle.

    ``compute`` gets some rows' texts and returns a value of SQL type ``kind``
    for each. Rows keep their other columns, or those in ``keep``; an input
    column called ``name`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != name.lower()]
    others = [F.col(f"`{c}`") for c in kept if c != text] or [F.lit(0).alias("_")]
    packed = docs.select(F.struct(*others).alias("_row"), F.col(f"`{text}`").cast("string").alias("_text"))
    fields = ["_row", *["_text"] * (text in kept)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "_text", limit):
            yield pa.record_batch([*[column(texts.rows, f) for f in fields], compute(texts)], [*fields, "_value"])

    row = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in packed.schema["_row"].dataType)
    out = packed.mapInArrow(run, ", ".join([f"_row struct<{row}>", *["_text string"] * (text in kept), f"_value {kind}"]))
    return out.select(*[F.col("_text").alias(c) if c == text else F.col(f"_row.`{c}`").alias(c) for c in kept], F.col("_value").alias(name))
