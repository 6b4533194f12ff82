"""Price alerts: late reports correct them, restarts repeat none. All trades are made up."""

from datetime import datetime, timedelta

import duckdb
import numpy as np
import pandas as pd
import pytest

from kurswerk.sources.tables import SCHEMAS
from kurswerk.streaming import alerts

NOON = datetime(2024, 1, 2, 12)


def trade(tick_id, day, minute, price, isin="A"):
    ts = NOON + timedelta(days=day, minutes=minute)
    return (tick_id, isin, ts, price, 1, ts)


def deliver(spark, work, trades):
    """Land one file of trades and let the stream go on; returns the alerts that hold then."""
    frame = spark.createDataFrame(trades, SCHEMAS["trade_ticks"])
    frame.repartition(1).write.mode("append").parquet(f"{work}/trade_ticks.parquet")
    rows = alerts.price_alerts_stream(spark, work, f"{work}/run").collect()
    return {(r.isin, r.date.day): (r.tick_id, r.price, r.reference_price) for r in rows}


def test_late_reports_correct_alerts(spark, tmp_dir):
    work = tmp_dir
    first = [trade(1, 0, 0, 100.0), trade(2, 3, 5, 100.5), trade(3, 3, 9, 103.0), trade(4, 3, 10, float("nan")), trade(5, 3, 1, 0.0)]
    assert deliver(spark, work, first) == {("A", 5): (3, 103.0, 100.0)}
    # resent reports change nothing; an earlier trade replaces the alert
    assert deliver(spark, work, [first[2], trade(6, 3, 7, 98.0)]) == {("A", 5): (6, 98.0, 100.0)}
    # a late day in between becomes the reference, and withdraws no alert of its own
    assert deliver(spark, work, [trade(7, 1, 0, 100.2)]) == {("A", 5): (6, 98.0, 100.2)}
    # a late last trade of that day moves the reference so far that another trade is the first
    assert deliver(spark, work, [trade(8, 1, 9, 98.5)]) == {("A", 3): (8, 98.5, 100.0), ("A", 5): (2, 100.5, 98.5)}
    # going on without new trades delivers nothing again
    before = spark.read.parquet(f"{work}/run/alerts").count()
    alerts.price_alerts_stream(spark, work, f"{work}/run")
    assert spark.read.parquet(f"{work}/run/alerts").count() == before == 5


def test_alert_is_withdrawn(spark, tmp_dir):
    assert deliver(spark, tmp_dir, [trade(1, 0, 0, 100.0), trade(2, 1, 0, 102.0)]) == {("A", 3): (2, 102.0, 100.0)}
    assert deliver(spark, tmp_dir, [trade(3, 0, 1, 101.9)]) == {}


def test_days_of_random_trades_match_sql(spark, tmp_dir):
    rng = np.random.default_rng(5)
    moves = rng.integers(-30, 31, 1500)
    trades = [trade(i, int(rng.integers(12)), int(rng.integers(90)), 100 + int(m) / 10, "AB"[i % 2]) for i, m in enumerate(moves)]
    for part in range(3):
        deliver(spark, tmp_dir, trades[part::3])
    got = alerts.read_alerts(spark, f"{tmp_dir}/run/alerts").toPandas().sort_values(["isin", "date"], ignore_index=True)
    trade_ticks = pd.DataFrame(trades, columns=SCHEMAS["trade_ticks"].fieldNames())
    expected = duckdb.from_df(trade_ticks).query("trade_ticks", alerts.PRICE_ALERTS_STREAM_SQL).df()
    expected = expected.sort_values(["isin", "date"], ignore_index=True)
    assert len(got) > 15 and got["tick_id"].tolist() == expected["tick_id"].tolist()
    assert got["move"].tolist() == pytest.approx(expected["move"].tolist())
    assert got["alert_ts"].tolist() == expected["alert_ts"].tolist()
