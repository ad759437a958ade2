"""Many small least-squares fits at once, from grouped moments.

A fit of ``y`` on features ``x_1..x_k`` with an intercept needs only the
count, the means and the population (co)variances of its rows. Those are
partial aggregates, so Spark computes them for millions of groups with one
map-side-combined shuffle and no group is ever collected into one task.

The k x k solve then runs on the moment table (one row per fit) inside
``mapInPandas``, batched with NumPy: a regular system is solved exactly; a
singular one (constant or collinear features) gets the minimum-norm solution
on mean-centred data, with ``intercept = mean(y) - coefficients . means``.
That is what an unregularised least-squares solver returns for such data, so a
flat series gets zero coefficients and its price as intercept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Eigenvalue ratio, on the correlation scale, below which features count as collinear.
_COLLINEAR = 1e-10
# Eigenvalue ratio below which a direction of the covariance counts as empty.
_PINV_RCOND = 1e-10


def _cov_name(i: int, j: int, prefix: str = "") -> str:
    return f"_{prefix}c{i}_{j}"


def moment_aggregates(features: Sequence[str], target: str, where: Column | None = None,
                      prefix: str = "") -> list[Column]:
    """Aggregates for one fit: n, means, feature covariances and feature-target covariances.

    With ``where``, only rows meeting it enter (other rows feed NULLs, which
    every aggregate skips), so several fits share one pass over the rows.
    Output names start with ``_`` and ``prefix``.
    """
    def only(c: Column) -> Column:
        return c if where is None else F.when(where, c)

    k = len(features)
    y = only(F.col(target))
    xs = [only(F.col(f).cast("double")) for f in features]
    aggs = [F.count(only(F.lit(1))).alias(f"_{prefix}n"), F.avg(y).alias(f"_{prefix}my")]
    aggs += [F.avg(x).alias(f"_{prefix}m{i}") for i, x in enumerate(xs)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(xs[i], xs[j]).alias(_cov_name(i, j, prefix)))
        aggs.append(F.covar_pop(xs[i], y).alias(f"_{prefix}cy{i}"))
    return aggs


def _make_solver(keys: list[str], k: int, coef_names: list[str], prefixes: list[str], passthrough: list[str]):
    """Build the per-batch solver shipped to executors.

    Everything it uses is defined inside, so it is serialised by value and
    executors need nothing but NumPy and pandas.
    """
    collinear, rcond = _COLLINEAR, _PINV_RCOND

    def solve_systems(cov, rhs):
        import numpy as np

        m = rhs.shape[0]
        beta = np.full((m, k), np.nan)
        finite = np.isfinite(cov).all(axis=(1, 2)) & np.isfinite(rhs).all(axis=1)
        var = np.einsum("mii->mi", cov)
        # Common case, solved for the whole batch at once: every feature varies
        # and the correlation matrix is well conditioned.
        full = finite & (var > 0.0).all(axis=1)
        if full.any():
            scale = np.sqrt(var[full])
            corr = cov[full] / (scale[:, :, None] * scale[:, None, :])
            eigs = np.linalg.eigvalsh(corr)
            regular = eigs[:, 0] > collinear * eigs[:, -1]
            rows = np.flatnonzero(full)[regular]
            if rows.size:
                beta[rows] = np.linalg.solve(cov[rows], rhs[rows][:, :, None])[:, :, 0]
        # The rest one by one: constant features get 0, collinear ones the minimum-norm split.
        for r in np.flatnonzero(finite & np.isnan(beta).any(axis=1)):
            beta[r] = 0.0
            active = np.flatnonzero(var[r] > 0.0)
            if active.size == 0:
                continue
            c = cov[r][np.ix_(active, active)]
            b = rhs[r][active]
            sc = np.sqrt(var[r][active])
            corr_eigs = np.linalg.eigvalsh(c / np.outer(sc, sc))
            if corr_eigs[0] > collinear * corr_eigs[-1]:
                beta[r, active] = np.linalg.solve(c, b)
            else:
                beta[r, active] = np.linalg.pinv(c, rcond=rcond, hermitian=True) @ b
        return beta

    def solve(batches):
        import numpy as np
        import pandas as pd

        def nullable(values):
            # NaN marks "no fit"; the nullable dtype turns it into NULL, never NaN.
            return pd.array(values, dtype="Float64")

        for pdf in batches:
            if pdf.empty:
                continue
            m = len(pdf)
            out = pdf[keys + passthrough].copy()
            for p in prefixes:
                cov = np.empty((m, k, k))
                for i in range(k):
                    for j in range(i, k):
                        cov[:, i, j] = cov[:, j, i] = pdf[f"_{p}c{i}_{j}"].to_numpy(dtype=float, na_value=np.nan)
                rhs = np.column_stack([pdf[f"_{p}cy{i}"].to_numpy(dtype=float, na_value=np.nan) for i in range(k)])
                means = np.column_stack([pdf[f"_{p}m{i}"].to_numpy(dtype=float, na_value=np.nan) for i in range(k)])
                n = pdf[f"_{p}n"].to_numpy(dtype="int64")
                beta = solve_systems(cov, rhs)
                beta[n == 0] = np.nan
                my = pdf[f"_{p}my"].to_numpy(dtype=float, na_value=np.nan)
                out[f"{p}intercept"] = nullable(my - np.einsum("mi,mi->m", beta, means))
                for i, name in enumerate(coef_names):
                    out[f"{p}{name}"] = nullable(beta[:, i])
                out[f"{p}n_rows"] = n
            yield out

    return solve


def solve_moments(moments: DataFrame, keys: Sequence[str], coef_names: Sequence[str],
                  prefixes: Sequence[str] = ("",), passthrough: Sequence[str] = ()) -> DataFrame:
    """Turn a moment table from ``moment_aggregates`` into fitted coefficients.

    For every fit prefix ``p``: ``<p>intercept``, ``<p><coef>`` per name in
    ``coef_names`` and ``<p>n_rows``; a fit without rows gets NULL
    coefficients. ``keys`` and ``passthrough`` columns are carried along.
    """
    keys, coef_names, prefixes, passthrough = list(keys), list(coef_names), list(prefixes), list(passthrough)
    fields = [moments.schema[c] for c in keys + passthrough]
    for p in prefixes:
        fields += [T.StructField(f"{p}intercept", T.DoubleType())]
        fields += [T.StructField(f"{p}{c}", T.DoubleType()) for c in coef_names]
        fields += [T.StructField(f"{p}n_rows", T.LongType())]
    solver = _make_solver(keys, len(coef_names), coef_names, prefixes, passthrough)
    return moments.mapInPandas(solver, T.StructType(fields))


def fit_groups(rows: DataFrame, keys: Sequence[str], features: Sequence[str], target: str,
               coef_names: Sequence[str]) -> DataFrame:
    """Fit ``target ~ features`` with an intercept separately for every group of ``keys``."""
    moments = rows.groupBy(*keys).agg(*moment_aggregates(features, target))
    return solve_moments(moments, keys, coef_names).where(F.col("n_rows") > 0)


def fitted_value(features: Sequence[str], coef_names: Sequence[str]) -> Column:
    """``intercept + sum(coef * feature)``, for rows already joined to their fit."""
    value = F.col("intercept")
    for f, c in zip(features, coef_names):
        value = value + F.col(c) * F.col(f)
    return value
