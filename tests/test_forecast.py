import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from kurswerk.operators import forecast as fc
from kurswerk.plans.prices import future_dates_of


def _planted(spark, n=900, second=True):
    start = date(2020, 1, 1)
    rows = []
    for t in range(n):
        y = 100 + 0.05 * t + 3 * math.sin(2 * math.pi * t / 30.5)
        rows.append(("A", start + timedelta(days=t), y))
        if second:
            rows.append(("B", start + timedelta(days=t), 50.0 + (t % 7)))
    return spark.createDataFrame(rows, "isin string, date date, price double")


def test_planted_signal_is_recovered(spark):
    train = _planted(spark)
    models = fc.fit_forecasts(train)
    dates = future_dates_of(train, 30)
    pred = fc.predict(models, dates).join(dates, ["isin", "date"]).where("isin = 'A' and is_future").orderBy("date")
    rows = pred.collect()
    assert len(rows) == 30
    start = date(2020, 1, 1)
    for r in rows:
        t = (r.date - start).days
        truth = 100 + 0.05 * t + 3 * math.sin(2 * math.pi * t / 30.5)
        assert abs(r.yhat - truth) / truth < 0.01
        assert r.yhat_lower <= r.yhat <= r.yhat_upper


def test_fit_not_worse_than_a_line(spark):
    train = _planted(spark)
    for m in fc.fit_forecasts(train).collect():
        y = np.array([r.price for r in train.where(F.col("isin") == m.isin).orderBy("date").collect()])
        x = np.arange(len(y))
        resid = y - np.polyval(np.polyfit(x, y, 1), x)
        assert m.in_sample_rmse <= 1.05 * math.sqrt(np.mean(resid**2)) + 1e-9
        assert m.n_train == 900


def test_components_add_up(spark):
    train = _planted(spark, n=200, second=False)
    models = fc.fit_forecasts(train)
    dates = future_dates_of(train, 30).select("isin", "date")
    joined = fc.components(models, dates).join(fc.predict(models, dates), ["isin", "date"])
    for r in joined.collect():
        total = r.trend + r.monthly + r.weekly + r.yearly
        assert abs(total - r.yhat) <= 1e-9 * max(1.0, abs(r.yhat))
        assert r.yearly == 0.0


def test_components_history_matches_history_compare(spark, data_root):
    import os

    from kurswerk.plans import forecasts

    odd = os.path.join(data_root, "odd")
    parts = forecasts.forecast_components_history(spark, odd)
    compare = forecasts.forecast_history_compare(spark, odd).select("isin", "date", F.col("yhat").alias("p"), F.col("y").alias("y2"))
    rows = parts.join(compare, ["isin", "date"]).collect()
    assert rows
    for r in rows:
        assert (r.y is None and r.y2 is None) or r.y == r.y2
        assert r.p is not None and abs(r.yhat - r.p) <= 1e-9 * max(1.0, abs(r.p))
        assert abs(r.trend + r.monthly + r.weekly + r.yearly - r.yhat) <= 1e-9 * max(1.0, abs(r.yhat))
