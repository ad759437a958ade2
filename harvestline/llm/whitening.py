"""Whiten embeddings: rotate them onto their principal components and scale each component to variance 1.

The centred vectors, one per row, are factored into orthonormal columns and a
triangular matrix R by shifted Cholesky QR: each pass over the rows sums up their
Gram matrix, whose Cholesky factor makes the columns more orthogonal. The shift
keeps the first factor defined however alike the columns are, and two more passes
remove its effect. R, the product of the factors, has the singular values and
right singular vectors of all rows. Tasks send one d x d matrix each for vectors
of d numbers; no row leaves them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.llm.hard_negatives import matrix
from harvestline.llm.tables import stored

PASSES = 3
_UNIT = np.finfo(float).eps / 2


def usable(vector: str) -> Column:
    """Whether a vector is there and holds neither NULL nor a non-finite number."""
    return F.forall(F.col(f"`{vector}`").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


@dataclass
class Whitening:
    """Fitted whitening: sums of ``count`` vectors, and for each component a direction, its variance and its share of all variance.

    ``error`` is the largest absolute difference between the covariance of the
    whitened vectors and the identity matrix.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    error: float = 0.0

    def centred(self, vectors: pa.Array) -> np.ndarray:
        """Vectors minus the mean, rounded once if they hold whole numbers."""
        return (self.count * matrix(vectors, len(self.sums))[:, : len(self.sums)] - self.sums) / max(1, self.count)

    def apply(self, vectors: pa.Array) -> np.ndarray:
        return self.centred(vectors) @ self.directions.T / np.sqrt(self.variances)


def _total(vectors: DataFrame, of: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of the arrays that ``of`` returns for the batches of all tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += of(batch.column(0))
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    cells = vectors.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(int(np.prod(shape)))
    out[cells["place"].to_numpy(dtype=np.int64)] = cells["value"].to_numpy()
    return out.reshape(shape)


def _upper_factor(products: np.ndarray, shift: float, always: bool) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, shifted ``always`` or only where some direction has no variance."""
    if not always:
        try:
            return np.linalg.cholesky(products).T
        except np.linalg.LinAlgError:  # not positive definite
            pass
    return np.linalg.cholesky(products + shift * np.eye(len(products))).T


def fit_whitening(vectors: DataFrame, *, vector: str = "embedding", components: int = 32) -> Whitening:
    """Fit up to ``components`` principal components to all usable vectors, by falling variance.

    Vectors that are NULL or hold a NULL or non-finite number are ignored; shorter
    ones count as filled up with zeros. Directions without variance give no
    component, so equal vectors, a single one or none have no components. The
    usable vectors are stored once, and each pass reads them from there.
    """
    rows = stored(vectors.where(usable(vector)).select(F.col(f"`{vector}`").cast("array<double>").alias("vector")))
    size = rows.agg(F.count(F.lit(1)).alias("count"), F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 0
    fitted = Whitening(size["count"], np.zeros(width))
    if not width:
        return fitted
    fitted.sums = _total(rows, lambda v: matrix(v, width).sum(axis=0), (width,))
    factors: list[np.ndarray] = []

    def gram(batch: pa.Array) -> np.ndarray:
        columns = fitted.centred(batch).T
        for factor in factors:
            columns = np.linalg.solve(factor.T, columns)
        return columns @ columns.T

    for k in range(PASSES):
        products = _total(rows, gram, (width, width))
        scale = np.trace(products)
        if not scale:
            return fitted
        shift = 11 * _UNIT * scale * (width * (width + 1) + (fitted.count * width if k == 0 else 0))
        factors.append(_upper_factor(products, shift, always=k == 0))
    upper = np.eye(width)
    for factor in factors:
        upper = factor @ upper
    _, singular, directions = np.linalg.svd(upper)
    there = np.flatnonzero(singular > 100 * width * _UNIT * singular[0])[:components]
    variances = singular**2 / fitted.count
    fitted.directions, fitted.variances, fitted.explained = directions[there], variances[there], variances[there] / variances.sum()

    def products_and_sums(batch: pa.Array) -> np.ndarray:
        values = np.column_stack([fitted.apply(batch), np.ones(len(batch))])
        return values.T @ values

    moments = _total(rows, products_and_sums, (len(there) + 1, len(there) + 1)) / fitted.count
    fitted.error = float(np.abs(moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(len(there))).max())
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening, *, vector: str = "embedding", name: str = "whitened") -> DataFrame:
    """Keep the rows with a usable vector and add its whitened components as an array ``name``.

    An input column called ``name`` is replaced; all others are kept.
    """
    kept = [c for c in vectors.columns if c.lower() != name.lower()]
    packed = vectors.where(usable(vector)).select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.col(f"`{vector}`").cast("array<double>").alias("_vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = fitted.apply(batch.column(1)) if len(fitted.variances) else np.zeros((batch.num_rows, 0))
            ends = pa.array(np.arange(batch.num_rows + 1) * values.shape[1], pa.int32())
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["_row", "_value"])

    out = packed.mapInArrow(run, f"_row {packed.schema['_row'].dataType.simpleString()}, _value array<double>")
    return out.select(*[F.col(f"_row.`{c}`").alias(c) for c in kept], F.col("_value").alias(name))


def squared_deviation(vector: Column, fitted: Whitening) -> Column:
    """For vectors of whole numbers: the exact squared distance from the mean, times the squared number of vectors; NULL beyond a long."""
    width = len(fitted.sums)
    filled = F.slice(F.concat(vector.cast("array<bigint>"), F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    sums = F.lit([int(x) for x in fitted.sums]).cast("array<bigint>") if width else F.array().cast("array<bigint>")
    apart = F.zip_with(filled, sums, lambda x, total: x * fitted.count - total)
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
