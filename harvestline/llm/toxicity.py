"""Score texts for toxicity with a factorization machine over hashed terms.

A text is the set of its words and of their first letters (which catch
compounds and inflected forms). The machine gives each telling term a weight and
a short vector; the products of the vectors weigh pairs of terms, so that an
insult beside the name of a group can count for more than both alone.

Terms are counted and the machine is fitted on a bounded sample of labelled
texts. Scores are computed in the tasks that read the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.llm.tables import stored
from harvestline.llm.text import ALPHANUMERIC_LOWER, Texts, join_hashes, range_hashes, split_words, text_slices, with_text_column

#: Bytes of a word's beginning that count as a term of their own.
STEMS = (4, 5)
#: Log-likelihood ratio from which a term tells toxic texts from others; chance reaches it for one term in some millions.
EVIDENCE = 12.0
_SIEVE = np.uint64(0xFFFF)


def hashed_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index and 64-bit hash of every term (repeats included): each word, and the first bytes of longer words."""
    words = split_words(texts, ALPHANUMERIC_LOWER)
    owner, found = [words.texts], [words.hashes]
    if len(words.starts):
        symbols = ALPHANUMERIC_LOWER[texts.data]
        place = np.arange(len(symbols)) - np.repeat(np.append(0, words.starts), np.diff(np.concatenate([[0], words.starts, [len(symbols)]])))
        for size in STEMS:
            stems = range_hashes(np.where(place < size, symbols, 0).astype(np.uint8), words.starts, np.minimum(words.ends, words.starts + size))
            longer = words.ends - words.starts > size
            owner.append(words.texts[longer])
            found.append(join_hashes(stems, np.full(len(stems), size, np.uint64))[longer])
    return np.concatenate(owner), np.concatenate(found)


@dataclass
class ToxicityModel:
    """A fitted factorization machine: sorted term hashes with a weight and a vector for each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        """A probability for every text."""
        owner, place = known_terms(texts, self.terms)
        rows = len(texts.offsets) - 1
        margin = self.bias + np.bincount(owner, self.weights[place], rows)
        for v in self.vectors.T:
            margin += (np.bincount(owner, v[place], rows) ** 2 - np.bincount(owner, v[place] ** 2, rows)) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def known_terms(texts: Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and place in the sorted ``terms`` of each distinct term of each text that is among them."""
    owner, found = hashed_terms(texts)
    sieve = np.zeros(int(_SIEVE) + 1, bool)
    sieve[(terms & _SIEVE).astype(np.int64)] = True
    likely = sieve[(found & _SIEVE).astype(np.int64)]
    owner, found = owner[likely], found[likely]
    place = np.minimum(np.searchsorted(terms, found), max(0, len(terms) - 1))
    same = terms[place] == found if len(terms) else np.zeros(len(found), bool)
    pairs = np.unique(owner[same] * max(1, len(terms)) + place[same])
    return pairs // max(1, len(terms)), pairs % max(1, len(terms))


def fit_machine(bits: np.ndarray, size: int, toxic: np.ndarray, rank: int = 4, rounds: int = 60, decay: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors that minimise the logistic loss, by gradient steps (Adam) over small batches.

    ``bits`` holds a row of packed 0/1 features for each text.
    """
    draw = np.random.default_rng(11)
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    state = [np.array([np.log(share / (1 - share))]), np.zeros(size), draw.normal(0, 0.05, (size, rank))]
    first, second = ([np.zeros_like(x) for x in state] for _ in range(2))
    step = 0
    for _ in range(rounds):
        order = draw.permutation(len(toxic))
        for at in range(0, len(order), 256):
            part = order[at : at + 256]
            x = np.unpackbits(bits[part], axis=1, count=size).astype(np.float64)
            bias, weights, vectors = state
            sums = x @ vectors
            margin = bias + x @ weights + ((sums**2).sum(axis=1) - x @ (vectors**2).sum(axis=1)) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[part]) / len(part)
            slopes = [np.array([error.sum()]), x.T @ error + decay * weights,
                      x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * vectors + decay * vectors]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope**2 - second[k])
                state[k] = state[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return float(state[0][0]), state[1], state[2]


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int) -> DataFrame:
    """``text`` and ``toxic`` (0 or 1) of about ``per_class`` documents of either label at most, drawn by a hash of their keys."""
    known = labels.where(F.col(f"`{label}`").isNotNull() & F.col(f"`{key}`").isNotNull()).groupBy(F.col(f"`{key}`").alias("_key")) \
        .agg(F.max((F.col(f"`{label}`") > 0).cast("int")).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    shares = [per_class / max(1, sizes.get(k, 0)) for k in (0, 1)]
    lot = F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) / (1 << 30)
    drawn = known.where(lot < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))
    texts = docs.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").cast("string").alias("text"))
    return texts.join(F.broadcast(drawn), "_key").select("text", "toxic")


def telling_terms(sample: DataFrame, most: int) -> np.ndarray:
    """The ``most`` terms whose share of texts differs most between toxic and other texts (by likelihood ratio), sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            owner, found = hashed_terms(texts)
            order = np.lexsort([owner, found])
            owner, found = owner[order], found[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            owner, found = owner[new], found[new]
            toxic = texts.rows.column(1).to_numpy(zero_copy_only=False)[owner]
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
            sums = [np.add.reduceat(x, starts) if len(starts) else starts for x in (toxic.astype(np.int64), np.ones(len(found), np.int64))]
            yield pa.record_batch([pa.array(found[starts].view(np.int64)), pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64())], ["term", "toxic", "texts"])

    size = sample.agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic")).first()
    counts = sample.mapInArrow(count, "term long, toxic long, texts long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    part = lambda found, expected: F.when(found > 0, found * F.log(found / expected)).otherwise(0.0)
    share = (size["toxic"] or 0) / max(1, size["texts"])
    ratio = part(F.col("toxic"), F.col("texts") * share) + part(F.col("texts") - F.col("toxic"), F.col("texts") * (1 - share))
    top = counts.where(ratio >= EVIDENCE).orderBy(ratio.desc(), "term").limit(most).select("term").toPandas()
    return np.sort(top["term"].to_numpy(dtype=np.int64).view(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 per_class: int = 5000, terms: int = 2048) -> ToxicityModel | None:
    """Learn from the documents that ``labels`` marks (above 0 is toxic); None without examples of both kinds.

    About ``per_class`` texts of either kind are used at most. Rows of ``labels`` with
    a NULL are ignored; a key labelled both ways counts as toxic.
    """
    sample = stored(labelled_sample(docs, labels, key, text, label, per_class))
    chosen = telling_terms(sample, terms)

    def features(texts: Texts) -> pa.Array:
        found = np.zeros((len(texts.offsets) - 1, terms), bool)
        found[known_terms(texts, chosen)] = True
        return pa.array([row.tobytes() for row in np.packbits(found, axis=1)], pa.binary())

    rows = with_text_column(sample, "bits", "binary", features, keep=["toxic"]).toPandas()
    toxic = rows["toxic"].to_numpy(dtype=float)
    if not len(chosen) or toxic.min() == toxic.max():
        return None
    order = np.lexsort([rows["bits"], toxic])  # the fit does not depend on the order of partitions
    bits = np.frombuffer(b"".join(rows["bits"].iloc[order]), np.uint8).reshape(len(rows), -1)
    bias, weights, vectors = fit_machine(bits, terms, toxic[order])
    return ToxicityModel(chosen, bias, weights[: len(chosen)], vectors[: len(chosen)])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, *, text: str = "text", name: str = "toxicity", keep: list[str] | None = None) -> DataFrame:
    """Add the probability, from 0 to 1, that each whole text is toxic.

    A text without known terms (also a NULL or empty one) gets the score of the
    bias alone; without a model every score is 0.
    """
    def compute(texts: Texts) -> pa.Array:
        return pa.array(model.score(texts) if model else np.zeros(len(texts.offsets) - 1))

    return with_text_column(docs, name, "double", compute, text=text, keep=keep)
