"""Trend breaks, repeating patterns and risks of falling prices on made-up series."""

import datetime as dt
import itertools

import numpy as np
import pytest

from kurswerk.operators.patterns import repeating_period, trend_segments
from kurswerk.plans.patterns import periods_of, trends_of
from kurswerk.plans.risk import chances_of, price_risk

START = dt.date(2020, 1, 1)


def test_segments_match_all_possible_cuts():
    draw = np.random.default_rng(1)
    for size in (4, 9, 13):
        day = np.cumsum(draw.integers(1, 4, size)).astype(float)
        value = np.cumsum(draw.normal(size=size))

        def cost(cuts, day=day, value=value):
            edges = [0, *cuts, len(day)]
            return sum(1 + np.polyfit(day[a:b], value[a:b], 1, full=True)[1].sum() for a, b in itertools.pairwise(edges))

        options = [c for k in range(size // 4) for c in itertools.combinations(range(size), k) if min(np.diff([0, *c, size])) >= 4]
        best = min(options, key=cost)
        found = trend_segments(day, value, 1.0, 4)
        assert [a for a, _, _ in found][1:] == list(best)
        assert [s for _, _, s in found] == pytest.approx([np.polyfit(day[a : b + 1], value[a : b + 1], 1)[0] for a, b, _ in found])


def test_planted_breaks_are_found(spark):
    # a jump at each break, as the last point of a line would otherwise lie on the next one too
    growth = [0.01] * 200 + [0.3] + [-0.02] * 149 + [0.3] + [0.005] * 249
    broken = 50 * np.exp(np.cumsum(growth))
    steady = 10 * np.exp(0.001 * np.arange(600))
    rows = [(isin, START + dt.timedelta(days=i), float(p)) for isin, prices in (("A", broken), ("B", steady), ("C", steady[:19])) for i, p in enumerate(prices)]
    found = trends_of(spark.createDataFrame(rows, "isin string, date date, price double")).orderBy("isin", "start_date").collect()
    assert [(r.isin, r.n) for r in found] == [("A", 200), ("A", 150), ("A", 250), ("B", 600)]
    assert [r.daily_growth for r in found] == pytest.approx([np.expm1(g) for g in (0.01, -0.02, 0.005, 0.001)], rel=1e-3)


@pytest.mark.parametrize("period", [2, 5, 7, 12, 30, 91, 180, 250])
def test_planted_periods_are_found(period):
    draw = np.random.default_rng(period)
    for scale in (1.0, 5.0, 100.0):
        noise, pattern = draw.normal(size=1100), draw.normal(size=period)
        pattern -= pattern.mean()
        repeated = np.resize(pattern, 1100)
        found = repeating_period(noise + scale * repeated / repeated.std() * noise.std())
        assert found and found[0] == period and 0 < found[1] <= 1


def test_noise_has_no_period(spark):
    draw = np.random.default_rng(9)
    assert sum(repeating_period(draw.normal(size=1000)) is not None for _ in range(200)) <= 10
    assert repeating_period(np.zeros(100)) is None and repeating_period(np.zeros(0)) is None
    rows = [("A", START, 1.0)] + [("B", START + dt.timedelta(days=i), 100.0 + i % 3) for i in range(60)]
    found = {r.isin: (r.n, r.period) for r in periods_of(spark.createDataFrame(rows, "isin string, date date, price double")).collect()}
    assert found == {"A": (1, None), "B": (60, 3)}


def test_chances_count_past_falls(spark):
    prices = np.resize([100.0, 99.0, 80.0, 100.0, 100.0, 100.0, 100.0, 100.0], 400)
    rows = [("A", START + dt.timedelta(days=i), float(p)) for i, p in enumerate(prices)] + [("B", START, 5.0)]
    table = spark.createDataFrame(rows, "isin string, date date, price double")
    chance = {}
    for days in (1, 3, 30):
        got = {r.fall_pct: r.chance for r in chances_of(table, (5, 15, 30), days).collect()}
        for fall in (5, 15, 30):
            fell = [prices[i + 1 : i + 1 + days].min(initial=1e9) < prices[i] * (1 - fall / 100) for i in range(399)]
            chance[days, fall] = got[fall]
            assert got[fall] == pytest.approx(np.mean(fell))
    assert chance[1, 5] < chance[3, 5] < chance[30, 5] and chance[30, 30] == 0


def test_chances_held_in_the_past(spark, sf001, tmp_dir):
    price_risk(spark, sf001, report_dir=f"{tmp_dir}/report")
    report = spark.read.parquet(f"{tmp_dir}/report").collect()
    assert {r.fall_pct for r in report} == {5, 10, 20}
    assert all(abs(r.mean_chance - r.observed_share) <= 0.1 for r in report if r.n >= 200)
