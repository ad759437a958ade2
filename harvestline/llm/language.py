"""Predict the language of a text: first its family, then the language within the family.

Texts become frequencies of hashed letter trigrams. Linear support vector
machines, one for every pair of families and one for every pair of languages
of a family, vote in turn. They are fitted on the driver from a bounded sample
of labelled texts; predictions run in the tasks that read the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.llm.text import Texts, text_slices, with_text_column

#: Families of ISO 639-1 languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "nb", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}
UNDETERMINED = "und"
FEATURES = 1 << 13
SCALE = 10.0

_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram at every byte of the folded texts, and whether it counts (not all blank, within one text)."""
    data = _FOLD[texts.data]
    size = len(data)
    if size > 1:
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)  # accented Latin capitals
        data[1:][capital] += 32
    padded = np.concatenate([data, np.full(2, 32, np.uint8)]).astype(np.int32)
    first, second, third = padded[:size], padded[1 : size + 1], padded[2:]
    hashed = (first * 1009 + second * 9176 + third * 31337) % FEATURES
    counts = (first != 32) | (second != 32) | (third != 32)
    ends = texts.offsets[1:][np.diff(texts.offsets) > 0]
    counts[ends - 1] = False
    counts[np.maximum(ends - 2, 0)] = False
    return hashed, counts


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[offsets])


def linear_svm(features: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 40) -> np.ndarray:
    """Weights and bias (last) of a squared-hinge support vector machine, by dual coordinate descent."""
    x = np.ones((len(features), features.shape[1] + 1))
    x[:, :-1] = features
    y = np.where(positive, 1.0, -1.0)
    size = np.where(positive, max(1, positive.sum()), max(1, (~positive).sum()))
    slack = size / (2 * cost * len(y) / 2)  # both classes weigh the same
    norm, alpha, weights = np.einsum("ij,ij->i", x, x) + slack, np.zeros(len(y)), np.zeros(x.shape[1])
    draw = np.random.default_rng(7)
    for _ in range(rounds):
        for i in draw.permutation(len(y)):
            gradient = y[i] * (x[i] @ weights) - 1 + slack[i] * alpha[i]
            new = max(0.0, alpha[i] - gradient / norm[i])
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return weights


@dataclass
class LanguageModel:
    """Fitted duels between families and between the languages of each family."""

    languages: list[str]
    duels: list[tuple[str, str]]
    weights: np.ndarray

    def predict(self, texts: Texts, readable: np.ndarray) -> pa.Array:
        hashed, counts = _trigrams(texts)
        hashed = np.where(counts, hashed, FEATURES)
        total = np.maximum(_sums(counts, texts.offsets), 1)
        margins = {}
        for duel, weights in zip(self.duels, self.weights, strict=True):
            table = np.append(weights[:-1], 0.0)
            margins[duel] = SCALE * _sums(table[hashed], texts.offsets) / total + weights[-1]
        families = sorted({family_of(x) for x in self.languages})
        family, sure = _vote(families, margins, "family ", len(total))
        best, score = np.zeros(len(total), np.int64), np.zeros(len(total))
        for k, name in enumerate(families):
            members = [x for x in self.languages if family_of(x) == name]
            choice, inner = _vote(members, margins, "", len(total))
            own = family == k
            best[own] = np.array([self.languages.index(x) for x in members])[choice[own]]
            score[own] = np.minimum(sure, inner)[own]
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        best[~readable] = len(self.languages)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(np.where(readable, np.tanh(np.minimum(score, 20)), 0.0))], ["lang", "score"])


def _vote(names: list[str], margins: dict, prefix: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The winner of most duels (of equals, the one with the larger margins) and its closest duel."""
    votes, closest = np.zeros((len(names), size)), np.full((len(names), size), 20.0)
    for a, b in combinations(range(len(names)), 2):
        margin = margins[(prefix + names[a], prefix + names[b])]
        for one, own in ((a, margin), (b, -margin)):
            votes[one] += (own > 0) + 0.01 * np.tanh(own)
            closest[one] = np.minimum(closest[one], np.maximum(own, 0))
    winner = votes.argmax(axis=0)
    return winner, closest[winner, np.arange(size)]


def fit_languages(labelled: DataFrame, *, text: str = "text", language: str = "lang", per_language: int = 300,
                  most_languages: int = 100, most_texts: int = 3000) -> LanguageModel | None:
    """Fit the duels from at most ``per_language`` distinct labelled texts of each language.

    Rows without text or label are left out; without any row, the result is
    None. Only the ``most_languages`` languages with the most texts are learned, from
    ``most_texts`` texts altogether. The sample is spread evenly over the texts by
    their hash, and only its trigram frequencies reach the driver (32 KB for each text).
    """
    rows = labelled.select(F.col(language).cast("string").alias("lang"), F.col(text).cast("string").alias("text")) \
        .where("lang is not null and text rlike '\\\\p{L}'").withColumn("draw", F.xxhash64("text"))
    most = rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).orderBy(F.desc("n"), "lang").limit(most_languages)
    counts = {r["lang"]: r["n"] for r in most.collect()}
    if not counts:
        return None
    per_language = max(1, min(per_language, most_texts // len(counts)))
    keep = F.lit(False)
    for name, n in counts.items():
        share = min(1.0, 2.0 * per_language / n)
        keep = keep | ((F.col("lang") == name) & (F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000) + 1))
    order = Window.partitionBy("lang").orderBy("draw")
    chosen = rows.where(keep).dropDuplicates(["lang", "draw"]).withColumn("place", F.row_number().over(order)) \
        .where(F.col("place") <= per_language).select("lang", "text")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            hashed, counted = _trigrams(texts)
            for k, name in enumerate(texts.rows.column(0).to_pylist()):
                part = slice(texts.offsets[k], texts.offsets[k + 1])
                found = np.bincount(hashed[part][counted[part]], minlength=FEATURES)
                vector = (SCALE * found / max(1, found.sum())).astype(np.float32)
                yield pa.record_batch([pa.array([name]), pa.array([zlib.compress(vector.tobytes(), 1)])], ["lang", "vector"])

    found_texts = sorted((r["lang"], bytes(r["vector"])) for r in chosen.mapInArrow(frequencies, "lang string, vector binary").collect())
    labels = np.array([name for name, _ in found_texts])
    x = np.frombuffer(b"".join(zlib.decompress(v) for _, v in found_texts), np.float32).reshape(len(found_texts), FEATURES)
    family = np.array([family_of(x) for x in labels])
    languages = sorted(counts)
    duels, weights = [], []
    for names, known, prefix in ((sorted(set(family)), family, "family "), *(
            ([x for x in languages if family_of(x) == f], labels, "") for f in sorted(set(family)))):
        for a, b in combinations(names, 2):
            part = (known == a) | (known == b)
            duels.append((prefix + a, prefix + b))
            weights.append(linear_svm(x[part], known[part] == a))
    return LanguageModel(languages, duels, np.array(weights))


def predict_language(docs: DataFrame, model: LanguageModel | None, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add a struct ``language`` with the predicted ``lang`` and a ``score`` from 0 to 1.

    The score grows with the margin of the closest duel. A text that is NULL or
    has no letter, and every text if there is no model, gets ``und`` and 0.
    """
    if model is None:
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")).alias("language")
        return docs.select(*[F.col(f"`{c}`") for c in (keep or docs.columns) if c != "language"], nothing)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    marked = docs.withColumn("_readable", _readable(F.col(f"`{text}`")))
    kept = [*(keep or docs.columns), "_readable"]

    def predict(texts: Texts) -> pa.Array:
        row = texts.rows.column(0)
        readable = row.field(row.type.get_field_index("_readable")).to_numpy(zero_copy_only=False)
        return shared.value.predict(texts, readable)

    return with_text_column(marked, "language", "struct<lang: string, score: double>", predict, text=text, keep=kept).drop("_readable")


def _readable(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
