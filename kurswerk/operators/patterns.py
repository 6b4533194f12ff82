"""Trend breaks and repeating patterns of single series. A series is bounded by its span of time."""

from __future__ import annotations

import math

import numpy as np

LEAST_SEGMENT = 20
LONGEST_PERIOD = 400


def trend_segments(day: np.ndarray, value: np.ndarray, penalty: float = 1.0, least: int = LEAST_SEGMENT) -> list[tuple[int, int, float]]:
    """Cut a series into straight lines: first and last place and slope of each.

    Of all cuts into segments of at least ``least`` points, that with the smallest sum of squared
    deviations plus ``penalty`` per segment wins, found exactly by working out the best cut of every
    beginning of the series in turn; of equally good cuts, the one with fewer segments.
    """
    n = len(value)
    if n < least:
        return []
    x, y = day - day.mean(), value - value.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y)]

    def moments(start: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sx, sy, sxx, sxy, syy = (s[end] - s[start] for s in sums)
        size = end - start
        return sxx - sx * sx / size, sxy - sx * sy / size, syy - sy * sy / size

    total, pieces, before = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    total[0] = 0.0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        xx, xy, yy = moments(start, end)
        cost = total[start] + np.maximum(yy - xy * xy / xx, 0.0) + penalty
        near = np.flatnonzero(cost <= cost.min() + 1e-9)
        best = near[np.argmin(pieces[near])]
        total[end], pieces[end], before[end] = cost[best], pieces[best] + 1, best
    found, end = [], n
    while end:
        start = int(before[end])
        xx, xy, _ = moments(np.array([start]), end)
        found.append((start, end - 1, float(xy[0] / xx[0])))
        end = start
    return found[::-1]


def _log_chance(x: float, freedom: int) -> float:
    """Logarithm of the chance that a chi-squared value exceeds ``x``, for values well above the mean; else 0."""
    a, x = freedom / 2, x / 2
    if x <= a + 1:
        return 0.0
    return (a - 1) * math.log(x) - x - math.lgamma(a) - math.log1p(-(a - 1) / x)


def repeating_period(value: np.ndarray, longest: int = LONGEST_PERIOD, doubt: float = 0.02) -> tuple[int, float] | None:
    """After how many steps the pattern in a series repeats, and the share of its variance that this explains.

    For each period that fits in four times, the means of all places in it are compared with a
    constant. The period whose fit is least likely by chance wins, if random series
    find any as good only with a chance of ``doubt``.
    """
    n = len(value)
    periods = range(2, min(longest, n // 4) + 1)
    value = value - value.mean() if n else value
    spread = float(value @ value)
    if not periods or spread <= 0:
        return None
    best, found = math.log(doubt / len(periods)), None
    place = np.arange(n)
    for period in periods:
        phase = place % period
        sums = np.bincount(phase, value, period)
        explained = min(float((sums**2 / np.bincount(phase, minlength=period)).sum()) / spread, 1 - 1e-12)
        chance = _log_chance(-(n - 1 - period / 2) * math.log1p(-explained), period - 1)
        if chance < best:
            best, found = chance, (period, explained)
    return found
