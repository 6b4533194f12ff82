import random
from datetime import date, timedelta

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kurswerk.operators import timeseries as ts
from kurswerk.operators.asof import asof_join
from kurswerk.operators.decompose import seasonal_decompose
from kurswerk.plans.prices import inflation_of, month_ends_of, filled_of, real_returns_of


def _series(spark, rows, ddl="isin string, date date, v double"):
    rows = list(rows)
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, ddl)


def _by_key(df, key="isin", order="date"):
    return {k: g.sort_values(order) for k, g in df.toPandas().groupby(key)}


def _days(n, start=date(2020, 1, 1)):
    return [start + timedelta(days=i) for i in range(n)]


def test_forward_fill_and_returns(spark):
    d = _days(4)
    rows = [("A", d[i], v) for i, v in enumerate([None, 1.0, None, 3.0])]
    rows += [("B", d[i], v) for i, v in enumerate([100.0, None, 110.0, 0.0])]
    df = _series(spark, rows).repartition(3)
    out = _by_key(ts.add_returns(ts.forward_fill(df, "v", "f"), "v"))
    a, b = out["A"], out["B"]
    assert a.f.tolist()[1:] == [1.0, 1.0, 3.0] and pd.isna(a.f.iloc[0])
    assert b.simple_return.round(6).tolist()[1:3] == [0.0, 0.1]
    assert b.log_return.isna().tolist() == [True, True, True, True]
    assert b.simple_return.iloc[3] == -1  # a fall to zero


def test_returns_after_a_zero_price_are_null(spark):
    d = _days(2)
    df = _series(spark, [("A", d[0], 0.0), ("A", d[1], 5.0)])
    r = _by_key(ts.add_returns(df, "v"))["A"]
    assert r.simple_return.isna().all() and r.log_return.isna().all()


def test_rolling_stats(spark):
    d = _days(13)
    rows = [("A", d[i], float(i + 1)) for i in range(13)] + [("B", d[i], float(i)) for i in range(5)]
    out = _by_key(ts.rolling_stats(_series(spark, rows), "v", 12))
    a = out["A"]
    assert a.rolling_mean.isna().sum() == 11
    assert a.rolling_mean.dropna().tolist() == [6.5, 7.5]
    assert [round(x, 6) for x in a.rolling_std.dropna()] == [3.605551, 3.605551]
    assert out["B"].rolling_mean.isna().all()


def test_fill_calendar(spark):
    rows = [("A", date(2020, 1, 1), 1.0), ("A", date(2020, 1, 4), None), ("A", date(2020, 1, 6), 3.0)]
    out = _by_key(ts.fill_calendar(_series(spark, rows), "v"))["A"]
    assert out.date.tolist() == _days(6)
    assert out.price.tolist() == [1.0, 1.0, 1.0, 1.0, 1.0, 3.0]
    assert out.raw_price.notna().tolist() == [True, False, False, False, False, True]


def test_last_per_month_keeps_partial_month(spark):
    rows = [("X", date(2020, 1, 5), 1.0), ("X", date(2020, 1, 20), None), ("X", date(2020, 3, 2), 2.0)]
    out = _by_key(ts.last_per_month(_series(spark, rows, "code string, date date, v double"), "v", "code"), "code")["X"]
    assert out.date.tolist() == [date(2020, 1, 31), date(2020, 2, 29), date(2020, 3, 31)]
    assert out.v.tolist()[0] == 1.0 and pd.isna(out.v.iloc[1]) and out.v.iloc[2] == 2.0


def test_real_returns_small_case(spark):
    prices = _series(
        spark,
        [("A", date(2020, 1, 30), 100.0), ("A", date(2020, 2, 28), 110.0),
         ("A", date(2020, 3, 31), 99.0), ("A", date(2020, 4, 15), 120.0)],
        "isin string, date date, adj_close double",
    )
    cpi = spark.createDataFrame(
        [("2020", f"MONAT0{m}", v) for m, v in zip(range(1, 6), ["1,0", "2,0", "10,0", "...", "3,0"])],
        "zeit string, month_code string, yoy_change_pct string",
    )
    months = month_ends_of(filled_of(prices))
    out = real_returns_of(months, inflation_of(cpi)).orderBy("date").toPandas()
    assert out.date.tolist() == [date(2020, 1, 31), date(2020, 2, 29), date(2020, 3, 31)]
    assert out.inflation_rate.round(6).tolist()[:2] == [0.02, 0.1] and pd.isna(out.inflation_rate.iloc[2])
    assert round(out.simple_return.iloc[1], 6) == 0.1 and round(out.log_return.iloc[1], 6) == 0.09531
    assert round(out.real_return.iloc[1], 9) == 0.0 and pd.isna(out.real_return.iloc[2])


def test_asof_tie_goes_to_earlier(spark):
    left = spark.createDataFrame([(date(2020, 4, 16),)], "date date")
    right = spark.createDataFrame([(date(2020, 4, 1), 1.0), (date(2020, 5, 1), 2.0)], "date date, r double")
    got = asof_join(left, right).first()
    assert got.match_date == date(2020, 4, 1) and got.r == 1.0


def _brute_asof(left, right, direction, by):
    out = []
    for _, lrow in left.iterrows():
        cand = right[right.k == lrow.k] if by else right
        best = None
        for _, r in cand.iterrows():
            dist = (r.date - lrow.date).days
            if direction == "backward" and dist > 0 or direction == "forward" and dist < 0:
                continue
            key = (abs(dist), r.date)
            if best is None or key < best[0]:
                best = (key, r)
        val = None if best is None or pd.isna(best[1].val) else best[1].val
        out.append((lrow.lid, None if best is None else best[1].date, val))
    return sorted(out, key=lambda x: x[0])


dates = st.dates(min_value=date(2020, 1, 1), max_value=date(2020, 3, 31))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lefts=st.lists(st.tuples(st.sampled_from("ab"), dates), min_size=1, max_size=12),
    rights=st.lists(st.tuples(st.sampled_from("ab"), dates, st.one_of(st.none(), st.floats(-5, 5))), max_size=10,
                    unique_by=lambda t: (t[0], t[1])),
    direction=st.sampled_from(["nearest", "backward", "forward"]),
    by=st.booleans(),
)
def test_asof_matches_brute_force(spark, lefts, rights, direction, by):
    if not by:
        seen, uniq = set(), []
        for r in rights:
            if r[1] not in seen:
                seen.add(r[1])
                uniq.append(r)
        rights = uniq
    lpd = pd.DataFrame([(i, k, d) for i, (k, d) in enumerate(lefts)], columns=["lid", "k", "date"])
    rpd = pd.DataFrame(rights, columns=["k", "date", "val"])
    left = spark.createDataFrame(lpd.to_dict("records"), "lid long, k string, date date")
    right = spark.createDataFrame(list(rights), "k string, date date, val double")
    if not by:
        right = right.drop("k")
    got = asof_join(left, right, by=["k"] if by else [], direction=direction).select("lid", "match_date", "val")
    got = sorted(((r.lid, r.match_date, r.val) for r in got.collect()), key=lambda x: x[0])
    assert got == _brute_asof(lpd, rpd, direction, by)


def test_decomposition_period_four(spark):
    values = [10, 20, 30, 20, 12, 24, 36, 24]
    rows = [("A", d, float(v)) for d, v in zip(_days(8), values)] + [("B", d, 5.0) for d in _days(3)]
    out = _by_key(seasonal_decompose(_series(spark, rows, "isin string, date date, price double"), period=4))
    a = out["A"]
    assert [None if pd.isna(x) else round(x, 2) for x in a.trend] == [None, None, 20.25, 21.0, 22.25, 23.5, None, None]
    assert [round(x, 6) for x in a.seasonal[:4]] == [0.540073, 1.022692, 1.483534, 0.953701]
    assert a.eligible.all() and not out["B"].eligible.any() and out["B"].trend.isna().all()


@pytest.mark.parametrize("n", [1, 3])
def test_first_rows(spark, n):
    rows = [("A", d, 1.0) for d in _days(5)] + [("B", d, 2.0) for d in _days(2)]
    out = _by_key(ts.first_rows(_series(spark, rows), n))
    assert out["A"].date.tolist() == _days(n) and len(out["B"]) == min(n, 2)
