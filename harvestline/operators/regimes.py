"""Find the months at which a price series jumped to a new level or began to rise at another pace."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REGIME = "regime int, first_month date, last_month date, n_rows long, yearly_change_pct double, jump_pct double"


def segment_costs(time: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Squared error of the least-squares line through ``values[i:j]``, at place (i, j) for all i < j."""
    t, y = time - time.mean(), values - values.mean()
    n, st, sy, stt, sty, syy = (np.subtract.outer(s, s).T for s in (np.append(0.0, np.cumsum(x)) for x in (np.ones(len(t)), t, y, t * t, t * y, y * y)))
    with np.errstate(divide="ignore", invalid="ignore"):
        spread, common = stt - st * st / n, sty - st * sy / n
        error = syy - sy * sy / n - np.where(spread > 0, common * common / spread, 0.0)
    return np.maximum(error, 0.0)


def best_cuts(time: np.ndarray, values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where regimes of at least ``least`` points begin, so that their squared errors plus ``penalty`` each are smallest.

    The best division of the first j points ends with some regime i to j after the
    best division of the first i points.
    """
    costs = segment_costs(time, values)
    total, begin = np.full(len(time) + 1, np.inf), np.zeros(len(time) + 1, int)
    total[0] = 0.0
    for j in range(least, len(time) + 1):
        sums = total[: j - least + 1] + costs[: j - least + 1, j] + penalty
        begin[j] = int(np.argmin(sums))
        total[j] = sums[begin[j]]
    cuts, j = [], len(time)
    while j > 0:
        j = int(begin[j])
        cuts.append(j)
    return cuts[::-1]


def _line(time: np.ndarray, values: np.ndarray) -> tuple[float, float]:
    """Slope of the least-squares line, and its value at time 0."""
    t = time - time.mean()
    slope = float(t @ (values - values.mean()) / (t @ t))
    return slope, float(values.mean() - slope * time.mean())


def price_regimes(monthly: DataFrame, least_rows: int = 12, penalty: float = 0.2) -> DataFrame:
    """Cut every series of monthly prices into regimes of steady growth.

    A regime's line is fitted to the logarithm of ``avg_price`` over calendar months.
    The cuts make the sum of squared errors plus ``penalty`` per regime smallest.
    Rows without a region, commodity, month or positive price are left out, and
    so are series with fewer than ``least_rows`` rows. A series has one row per month
    at most, so each fits into one array.
    """
    rows = monthly.dropna(subset=["region", "commodity", "month"]).where("avg_price > 0")
    series = rows.groupBy("region", "commodity").agg(F.sort_array(F.collect_list(F.struct("month", "avg_price"))).alias("points")).where(F.size("points") >= least_rows)
    flat = series.select("region", "commodity", F.col("points.month").alias("months"),
                         F.transform("points", lambda p: (F.year(p["month"]) * 12 + F.month(p["month"])).cast("double")).alias("time"),
                         F.transform("points", lambda p: F.log(p["avg_price"])).alias("level"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for region, commodity, months, time, level in batch.itertuples(index=False):
                starts = best_cuts(time, level, least_rows, penalty)
                before = None
                for k, (i, j) in enumerate(zip(starts, [*starts[1:], len(time)], strict=True)):
                    slope, base = _line(time[i:j] - time[i], level[i:j])
                    jump = None if before is None else 100 * np.expm1(base - before[1] - before[0] * (time[i] - before[2]))
                    out.append((region, commodity, k + 1, months[i], months[j - 1], j - i, 100 * np.expm1(12 * slope), jump))
                    before = slope, base, time[i]
            yield pd.DataFrame(out, columns=["region", "commodity", "regime", "first_month", "last_month", "n_rows", "yearly_change_pct", "jump_pct"])

    return flat.mapInPandas(cut, f"region string, commodity string, {_REGIME}")
