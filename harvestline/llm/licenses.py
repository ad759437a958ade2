"""Find licence notices in documents, also slightly altered ones.

An inverted index maps each word to the notices that hold it. A passage is a
candidate if enough words of one notice lie close together in it. Every passage
with the required coverage meets this, however its other words are altered. An
alignment then finds how much of the notice is there, and where.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from harvestline.llm.text import (
    ALPHANUMERIC_LOWER,
    Texts,
    split_words,
    string_bytes,
    with_text_column,
)

#: Usual short notices of common licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "all rights reserved": "All rights reserved",
}
FOUND = "array<struct<license: string, start: bigint, end: bigint, matched: int, coverage: double>>"


@dataclass
class NoticeIndex:
    """The notices' words, all distinct words in order, and which notices (columns) hold each of them."""

    names: list[str]
    words: list[np.ndarray]
    vocabulary: np.ndarray
    holders: np.ndarray


def index_notices(notices: dict[str, str]) -> NoticeIndex:
    """Index notices of at least one word each."""
    batch = pa.record_batch({"text": pa.array(list(notices.values()), pa.string())})
    words = split_words(Texts(batch, *string_bytes(batch.column(0))), ALPHANUMERIC_LOWER)
    parts = [words.hashes[a:b] for a, b in zip(words.ranges[:-1], words.ranges[1:], strict=True)]
    for name, part in zip(notices, parts, strict=True):
        if not len(part):
            raise ValueError(f"notice {name!r} has no words")
    vocabulary = np.unique(words.hashes)
    return NoticeIndex(list(notices), parts, vocabulary, np.stack([np.isin(vocabulary, part) for part in parts], axis=1))


def align(notice: list[int], text: list[int]) -> tuple[int, int]:
    """Most notice words found in order in ``text``, the first of them at its start, and where the last one ends."""
    best = [0] * (len(text) + 1)  # words matched up to each text position
    matched = end = 0
    for word in notice:
        row = [0]
        for j, other in enumerate(text):
            here = max(best[j + 1], row[j])
            if other == word and (j == 0 or best[j]):
                here = max(here, best[j] + 1)
                if (here, -j - 1) > (matched, -end):
                    matched, end = here, j + 1
            row.append(here)
        best = row
    return matched, end


def search_notices(index: NoticeIndex, texts: Texts, coverage: float) -> list[list[dict]]:
    """The notices in each text with at least ``coverage`` of their words, without overlaps."""
    words = split_words(texts, ALPHANUMERIC_LOWER)
    place = np.minimum(np.searchsorted(index.vocabulary, words.hashes), len(index.vocabulary) - 1)
    known = np.flatnonzero(index.vocabulary[place] == words.hashes)
    holders, ends = index.holders[place[known]], words.ranges[1:]
    found: list[list[dict]] = [[] for _ in range(len(texts.offsets) - 1)]
    for which, notice in enumerate(index.words):
        size = len(notice)
        need = max(1, ceil(coverage * size - 1e-9))
        reach = size + 2 * (2 + size // 10)  # so many words may a passage span, with what was put in
        at = known[holders[:, which]]
        first, last = at[: max(0, len(at) - need + 1)], at[need - 1 :]
        first = first[last - first < reach]
        owner = np.searchsorted(ends, first, "right")
        seen: dict[bytes, tuple[int, int]] = {}
        for start, text in zip(first.tolist(), owner.tolist(), strict=True):
            part = words.hashes[start : min(int(ends[text]), start + reach)]
            key = part.tobytes()
            if key not in seen:
                seen[key] = align(notice.tolist(), part.tolist())
            matched, end = seen[key]
            if matched >= need:
                base = start - int(words.ranges[text])
                found[text].append({"license": index.names[which], "start": base, "end": base + end, "matched": matched, "coverage": matched / size})
    return [_without_overlaps(x) for x in found]


def _without_overlaps(found: list[dict]) -> list[dict]:
    """Of notices on the same words, the one with the best coverage, most words and the narrowest range."""
    kept, end = [], {}
    for x in sorted(found, key=lambda x: (-x["coverage"], -x["matched"], x["end"] - x["start"], x["start"], x["license"])):
        places = range(x["start"], x["end"])
        if not any(p in end for p in places):
            kept.append(x)
            end.update(dict.fromkeys(places))
    return sorted(kept, key=lambda x: x["start"])


def find_license_notices(docs: DataFrame, notices: dict[str, str] | None = None, *, text: str = "text", coverage: float = 0.8,
                         keep: list[str] | None = None) -> DataFrame:
    """Add ``licenses``: each notice found, its range of words (end exclusive), matched words and coverage.

    Case and punctuation don't matter. Texts that are NULL, empty or without a
    notice get an empty array. ``notices`` maps names to texts; the default is
    ``NOTICES``.
    """
    index = index_notices(notices or NOTICES)
    return with_text_column(docs, "licenses", FOUND, lambda texts: pa.array(
        search_notices(index, texts, coverage), pa.list_(pa.struct(
            [("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("matched", pa.int32()), ("coverage", pa.float64())]))),
        text=text, keep=keep)
