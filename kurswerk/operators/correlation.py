"""Correlation of every series with every other over the dates that both have.

Series are dealt into blocks, and each pair of blocks is one task that gets its sums
for all pairs of series by matrix products, a stretch of dates at a time. Only the
best partners of each series leave a task, so what is merged grows with the number
of series times that of blocks, not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurswerk.session import materialize, ship_package

BLOCK_SERIES = 512
STRETCH_DAYS = 2048
# pairs with less relative variance than this are computed once more, value by value
_THIN = 1e-9


def _stretches(days: list[np.ndarray], values: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Dense values (0 where there is none) and presence of all series, ``STRETCH_DAYS`` dates at a time."""
    row = np.repeat(np.arange(len(days)), [len(d) for d in days])
    dates, column = np.unique(np.concatenate(days), return_inverse=True)
    flat = np.concatenate(values)
    for first in range(0, len(dates), STRETCH_DAYS):
        here = (column >= first) & (column < first + STRETCH_DAYS)
        shape = (len(days), min(STRETCH_DAYS, len(dates) - first))
        dense, present = np.zeros(shape), np.zeros(shape)
        dense[row[here], column[here] - first] = flat[here]
        present[row[here], column[here] - first] = 1
        yield dense, present


def _one_pair(days: list[np.ndarray], values: list[np.ndarray], i: int, j: int) -> float:
    """Correlation of two series, NaN if one doesn't change on their common dates."""
    _, a, b = np.intersect1d(days[i], days[j], assume_unique=True, return_indices=True)
    x, y = values[i][a], values[j][b]
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    scale = np.sqrt((x @ x) * (y @ y))
    return (x @ y) / scale if scale else np.nan


def correlations(
    days: list[np.ndarray], values: list[np.ndarray], left: np.ndarray, right: np.ndarray, least_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common dates of each series in ``left`` with each in ``right``.

    NaN where a pair has fewer than ``least_days`` common dates or one of it doesn't change on them.
    """
    # neither changes a correlation, and both keep the sums exact
    scaled = [(v - v.mean()) / (v.std() or 1) for v in values]
    n, x, y, xx, yy, xy = (np.zeros((len(left), len(right))) for _ in range(6))
    for dense, present in _stretches(days, scaled):
        a, b, in_a, in_b = dense[left], dense[right], present[left], present[right]
        n += in_a @ in_b.T
        x += a @ in_b.T
        y += in_a @ b.T
        xx += (a * a) @ in_b.T
        yy += in_a @ (b * b).T
        xy += a @ b.T
    spread_x, spread_y = n * xx - x * x, n * yy - y * y
    thin = (spread_x <= _THIN * n * xx) | (spread_y <= _THIN * n * yy)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n * xy - x * y) / np.sqrt(spread_x * spread_y)
    found[n < least_days] = np.nan
    for i, j in np.argwhere(thin & (n >= least_days)):
        found[i, j] = _one_pair(days, values, left[i], right[j])
    return np.clip(found, -1, 1), n


def _best(names: np.ndarray, others: np.ndarray, found: np.ndarray, common: np.ndarray, top: int) -> pd.DataFrame:
    """The ``top`` best of ``others`` (in ascending order) for each of ``names``."""
    compared = np.round(found, 9)
    order = np.argsort(np.where(np.isnan(compared), np.inf, -compared), axis=1, kind="stable")[:, :top]
    row = np.repeat(np.arange(len(names)), order.shape[1])
    column = order.ravel()
    best = pd.DataFrame(
        {
            "name": names[row], "other": others[column], "correlation": found[row, column],
            "compared": compared[row, column], "days": common[row, column].astype(np.int64),
        }
    )
    return best[best["correlation"].notna()]


def best_correlated(series: DataFrame, key: str, date: str, value: str, top: int = 10, least_days: int = 250,
                    block_series: int = BLOCK_SERIES) -> DataFrame:
    """For each ``name`` the ``top`` ``other`` series by ``correlation``, with ``rank`` and common ``days``.

    ``series`` has at most one row per ``key`` and ``date``; rows with a null in any of the
    three columns don't count. Correlations are compared at 9 decimals, ties go to the smaller
    name. ``block_series`` only sets how the work is dealt out.
    """
    ship_package(series.sparkSession)
    rows = series.select(F.col(key).alias("name"), F.unix_date(date).alias("day"), F.col(value).alias("value")).dropna()
    lists = rows.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("day", "value"))).alias("points"))
    lists = lists.where(F.size("points") >= least_days).select("name", "points.day", "points.value")
    lists = materialize(lists, "series")
    blocks = -(-lists.count() // block_series) or 1
    own = F.pmod(F.xxhash64("name"), F.lit(blocks))
    paired = lists.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    paired = paired.select(F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "own", "name", "day", "value")

    def compare(pair: tuple, members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("name", ignore_index=True)
        names, block = members["name"].to_numpy(), members["own"].to_numpy()
        days, values = list(members["day"]), list(members["value"])
        left, right = np.flatnonzero(block == pair[0]), np.flatnonzero(block == pair[1])
        if not len(left) or not len(right):
            return pd.DataFrame(columns=["name", "other", "correlation", "compared", "days"])
        found, common = correlations(days, values, left, right, least_days)
        if pair[0] == pair[1]:
            found = np.triu(found, 1)
            found += found.T
            np.fill_diagonal(found, np.nan)
            return _best(names, names, found, common, top)
        both = [_best(names[left], names[right], found, common, top), _best(names[right], names[left], found.T, common.T, top)]
        return pd.concat(both)

    schema = "name string, other string, correlation double, compared double, days bigint"
    best = paired.groupBy("low", "high").applyInPandas(compare, schema)
    order = Window.partitionBy("name").orderBy(F.desc("compared"), "other")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("name", "rank", "other", "correlation", "days")
