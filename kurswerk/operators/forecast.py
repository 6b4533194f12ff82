"""Additive trend + seasonality forecasts for many series at once.

Model (after Taylor and Letham, *Forecasting at Scale*, 2018):

    y(t) = trend(t) + monthly(t) + weekly(t) + yearly(t) + noise

* trend: piecewise linear in scaled time ``s = (t - t0) / T`` with up to 25
  changepoints placed evenly over the first 80% of the history;
* seasonalities: Fourier terms ``sin/cos(2πk·t / P)`` of ``t`` in days since
  1970-01-01 — monthly (P = 30.5, order 5) always, weekly (7, order 3) when the
  history spans two weeks, yearly (365.25, order 10) when it spans two years.

Fitting is penalised least squares (a Gaussian stand-in for the sparse
changepoint prior): changepoint slopes get prior scale 0.05 and seasonal
coefficients prior scale 10, both on ``y`` divided by its largest absolute
value; intercept and slope are unpenalised, so the fit is never worse in
sample than a straight line. One group (series) is fitted per Python task with
NumPy; the result is one row per series with its parameters by name.

Prediction and components are native column expressions over that row, so
they run in the JVM; the parameter map is flattened to columns once per
series before it meets the (many) dates. The 80% interval adds the 10% and 90% quantiles of the
training residuals to the prediction; beyond the last training date it widens
with the square root of the horizon. Results are deterministic.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
SEASONALITIES = {
    "monthly": (30.5, 5, 0),
    "weekly": (7.0, 3, 14),
    "yearly": (365.25, 10, 730),
}
WIDEN_DAYS = 30.0

FIT_SCHEMA = T.StructType(
    [
        T.StructField("isin", T.StringType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("in_sample_rmse", T.DoubleType()),
        T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
    ]
)


def _fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        angle = 2.0 * math.pi * k * t_days / period
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit one series (columns ``isin, date, price``, no nulls) → one parameter row."""
    key, value = "isin", "price"
    pdf = pdf.sort_values("date")
    dates = pd.to_datetime(pdf["date"])
    t_days = ((dates - pd.Timestamp("1970-01-01")).dt.days).to_numpy(dtype=float)
    y = pdf[value].to_numpy(dtype=float)
    n = len(y)
    t0 = t_days[0]
    span = max(t_days[-1] - t0, 1.0)
    s = (t_days - t0) / span
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale

    n_cp = max(0, min(MAX_CHANGEPOINTS, int(math.floor(CHANGEPOINT_RANGE * n)) - 1))
    if n_cp:
        hist = int(math.floor(CHANGEPOINT_RANGE * n))
        idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        cps = s[idx]
    else:
        cps = np.array([])
    blocks = [np.ones((n, 1)), s[:, None]]
    names = ["m", "k"]
    prior = [math.inf, math.inf]
    if n_cp:
        blocks.append(np.maximum(s[:, None] - cps[None, :], 0.0))
        names += [f"delta_{j}" for j in range(n_cp)]
        prior += [CHANGEPOINT_PRIOR] * n_cp
    for name, (period, order, min_span) in SEASONALITIES.items():
        if t_days[-1] - t0 >= min_span:
            blocks.append(_fourier(t_days, period, order))
            for k in range(1, order + 1):
                names += [f"{name}_sin_{k}", f"{name}_cos_{k}"]
            prior += [SEASONALITY_PRIOR] * (2 * order)
    X = np.hstack(blocks)

    line, *_ = np.linalg.lstsq(X[:, :2], ys, rcond=None)
    line_resid = ys - X[:, :2] @ line
    sigma = float(np.std(line_resid)) or 1e-6
    lam = np.array([0.0 if math.isinf(p) else (sigma / p) ** 2 for p in prior])
    A = np.vstack([X, np.diag(np.sqrt(lam))])
    b = np.concatenate([ys, np.zeros(len(lam))])
    coef, *_ = np.linalg.lstsq(A, b, rcond=None)

    fitted = (X @ coef) * y_scale
    resid = y - fitted
    params = {name: float(c * y_scale) for name, c in zip(names, coef)}
    params.update({f"cp_{j}": float(c) for j, c in enumerate(cps)})
    params.update(
        {
            "t0": float(t0),
            "t_scale": float(span),
            "y_scale": y_scale,
            "n_changepoints": float(n_cp),
            "sigma": float(np.std(resid)),
            "resid_q10": float(np.quantile(resid, 0.1)),
            "resid_q90": float(np.quantile(resid, 0.9)),
        }
    )
    return pd.DataFrame(
        {
            key: [pdf[key].iloc[0]],
            "n_train": [n],
            "first_date": [pdf["date"].iloc[0]],
            "last_date": [pdf["date"].iloc[-1]],
            "in_sample_rmse": [float(np.sqrt(np.mean(resid**2)))],
            "params": [params],
        }
    )


def fit_forecasts(train: DataFrame, key: str = "isin", value: str = "price") -> DataFrame:
    """One fitted model row per series of ``train`` (``key, date, value``)."""
    from kurswerk.session import ship_package

    ship_package(train.sparkSession)
    rows = train.where(F.col(value).isNotNull()).select(
        F.col(key).alias("isin"), "date", F.col(value).cast("double").alias("price")
    )
    fitted = rows.groupBy("isin").applyInPandas(fit_series, schema=FIT_SCHEMA)
    return fitted.withColumnRenamed("isin", key) if key != "isin" else fitted


def param_names() -> list[str]:
    """Every parameter name a fitted model can hold, in a fixed order."""
    names = ["m", "k", "t0", "t_scale", "resid_q10", "resid_q90"]
    for j in range(MAX_CHANGEPOINTS):
        names += [f"delta_{j}", f"cp_{j}"]
    for name, (_, order, _) in SEASONALITIES.items():
        for k in range(1, order + 1):
            names += [f"{name}_sin_{k}", f"{name}_cos_{k}"]
    return names


def flat_models(models: DataFrame, key: str = "isin") -> DataFrame:
    """One column ``__p_<name>`` per parameter (0 where the model lacks it).

    Map lookups scan the map, so they are done once per series here rather
    than once per predicted row; prediction then reads plain columns.
    """
    cols = [
        (F.col("params")[n] if n == "t_scale" else F.coalesce(F.col("params")[n], F.lit(0.0))).alias(f"__p_{n}")
        for n in param_names()
    ]
    return models.select(key, "last_date", *cols)


def _p(name: str) -> Column:
    return F.col(f"__p_{name}")


def component_columns(date_col: str = "date") -> dict[str, Column]:
    """Trend and seasonal parts as expressions over the columns of :func:`flat_models`."""
    t = F.unix_date(F.col(date_col)).cast("double")
    s = (t - _p("t0")) / _p("t_scale")
    trend = _p("m") + _p("k") * s
    for j in range(MAX_CHANGEPOINTS):
        trend = trend + _p(f"delta_{j}") * F.greatest(s - _p(f"cp_{j}"), F.lit(0.0))
    parts = {"trend": trend}
    for name, (period, order, _) in SEASONALITIES.items():
        total = F.lit(0.0)
        for k in range(1, order + 1):
            angle = F.lit(2.0 * math.pi * k / period) * t
            total = total + _p(f"{name}_sin_{k}") * F.sin(angle) + _p(f"{name}_cos_{k}") * F.cos(angle)
        parts[name] = total
    return parts


def predict(models: DataFrame, dates: DataFrame, key: str = "isin") -> DataFrame:
    """``yhat`` with an 80% interval for each ``(key, date)`` of ``dates``."""
    joined = dates.join(flat_models(models, key), key)
    parts = component_columns()
    yhat = parts["trend"] + parts["monthly"] + parts["weekly"] + parts["yearly"]
    horizon = F.greatest(F.datediff("date", "last_date"), F.lit(0)).cast("double")
    widen = F.sqrt(1 + horizon / WIDEN_DAYS)
    lower = F.least(_p("resid_q10"), F.lit(0.0)) * widen
    upper = F.greatest(_p("resid_q90"), F.lit(0.0)) * widen
    return joined.select(
        key, "date",
        yhat.alias("yhat"),
        (yhat + lower).alias("yhat_lower"),
        (yhat + upper).alias("yhat_upper"),
    )


def components(models: DataFrame, dates: DataFrame, key: str = "isin") -> DataFrame:
    joined = dates.join(flat_models(models, key), key)
    parts = component_columns()
    return joined.select(key, "date", *[c.alias(n) for n, c in parts.items()])
