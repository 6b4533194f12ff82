"""Correlated series and telling words, compared with plain loops. All rows are made up."""

import math
import re
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from kurswerk.operators.correlation import best_correlated
from kurswerk.plans.keywords import keywords_of


@pytest.mark.parametrize("block_series", [3, 100])
def test_best_correlated_equals_pairwise_loop(spark, block_series):
    rng = np.random.default_rng(3)
    common = rng.normal(size=80)
    series = {}
    for k in range(11):
        days = np.sort(rng.choice(80, 60, replace=False))
        series[f"s{k:02}"] = {int(d): float(common[d] * (k % 3 - 1) + rng.normal()) * 10.0 ** (k - 5) for d in days}
    series["s11"] = dict(series["s02"])  # equals s02, so both tie as partners of others
    series["flat"] = {d: 0.25 for d in range(80)}
    series["flat at the end"] = {d: 0.1 if d >= 20 else float(d) for d in range(80)}
    series["late"] = {d: float(rng.normal()) for d in range(20, 100)}
    series["short"] = {d: float(d) for d in range(10)}
    rows = [(k, date(2024, 1, 1) + timedelta(d), v) for k, days in series.items() for d, v in days.items()]
    rows += [(None, date(2024, 1, 1), 1.0), ("s00", None, 1.0), ("s00", date(2030, 1, 1), None)]
    got = best_correlated(spark.createDataFrame(rows, "key string, date date, value double"), "key", "date", "value", 4, 30, block_series)
    expected = {}
    for a in series:
        found = []
        for b in series:
            both = sorted(series[a].keys() & series[b].keys())
            x, y = [series[a][d] for d in both], [series[b][d] for d in both]
            if a != b and len(both) >= 30 and min(x) < max(x) and min(y) < max(y):
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 9), b, len(both)))
        expected |= {(a, i + 1): (b, -c, n) for i, (c, b, n) in enumerate(sorted(found)[:4])}
    got = {(r.name, r.rank): (r.other, round(r.correlation, 9), r.days) for r in got.collect()}
    assert got.keys() == expected.keys()
    for key, (other, correlation, days) in expected.items():
        assert got[key][0] == other and got[key][2] == days and got[key][1] == pytest.approx(correlation, abs=2e-9)
    assert not any(name in ("flat", "short") for name, _ in got)


def test_no_series_gives_no_rows(spark):
    assert best_correlated(spark.createDataFrame([], "key string, date date, value double"), "key", "date", "value").count() == 0


def test_keywords_equal_plain_counts(spark):
    texts = [
        ("A", "Bank senkt Zins, Bank! die ÄRZTE x-ray"), ("A", "die Bank und der Zins"), ("B", "die Autos und ärzte"),
        ("B", None), ("B", ""), (None, "die Bank"), ("C", "die"), ("A", "die Bank und der Zins"), ("B", "die ab12cde 中文字"),
    ]
    got = keywords_of(spark.createDataFrame(texts, "isin string, content_clean string"), top=3).collect()
    words = [(isin, {w.lower() for w in re.findall(r"[^\W\d_]{3,}", text or "")}) for isin, text in texts]
    holders = Counter(w for _, found in words for w in found)
    expected = []
    for isin in "ABC":
        own = Counter(w for i, found in words if i == isin for w in found)
        scored = sorted((-round(n * math.log(len(texts) / holders[w]), 9), w, n) for w, n in own.items())
        expected += [(isin, k + 1, w, n, -s) for k, (s, w, n) in enumerate(scored[:3]) if s < 0]
    assert sorted((r.isin, r.rank, r.word, r.articles, round(r.score, 9)) for r in got) == expected
