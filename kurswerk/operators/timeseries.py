"""Operators over long time-series tables ``(key, date, value)``.

Every series is a group of rows sharing a key. Window functions are always
partitioned by the key, so series never leak into each other and the work
spreads over as many tasks as there are series. Daily series are bounded in
length by their time span, so one series always fits one task; intraday data
is reduced to days with partial aggregation before any per-series window.

Frames are running frames (``unboundedPreceding`` to the current row) or short
fixed frames; no frame ends at ``unboundedFollowing``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(key, order):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def finite(c: Column) -> Column:
    """Null for NaN and ±infinity."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def no_nan(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def distinct_daily(df: DataFrame, key: str = "isin", date: str = "date", value: str = "adj_close",
                   cluster: bool = True) -> DataFrame:
    """One row per (key, date): the largest non-NaN value among repeated rows.

    With ``cluster`` the rows are hash-partitioned by ``key`` first, so the
    aggregate and every later per-series window share one shuffle.
    """
    if cluster:
        df = df.repartition(key)
    return df.groupBy(key, date).agg(F.max(no_nan(value)).alias(value))


def forward_fill(df: DataFrame, col: str, out: str | None = None, key="isin", order="date") -> DataFrame:
    """Carry the last non-null value forward without limit; leading nulls stay."""
    w = _w(key, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out or col, F.last(col, ignorenulls=True).over(w))


def ratio_return(p: Column, q: Column, log: bool = False) -> Column:
    """``p / q - 1`` or ``ln(p / q)``; null for a missing price and non-finite results.

    A fall to zero is a simple return of -1 and has no log return; after a zero
    price both are null.
    """
    ratio = F.try_divide(p, q)
    return finite(F.when(ratio > 0, F.ln(ratio)) if log else ratio - 1)


def add_returns(df: DataFrame, price: str, key="isin", order="date", simple: str = "simple_return",
                log: str = "log_return", padded: str | None = None) -> DataFrame:
    """Simple returns on the forward-filled price, log returns on the raw price.

    ``padded`` names an already forward-filled column; without it the fill is
    computed here. The previous value is the previous row, whatever the gap.
    """
    w = _w(key, order)
    if padded is None:
        padded = "__padded"
        df = forward_fill(df, price, padded, key, order)
    df = df.withColumn(simple, ratio_return(F.col(padded), F.lag(padded).over(w)))
    df = df.withColumn(log, ratio_return(F.col(price), F.lag(price).over(w), log=True))
    return df.drop("__padded")


def fill_calendar(df: DataFrame, value: str, key: str = "isin", date: str = "date",
                  raw: str = "raw_price", filled: str = "price", day_only=()) -> DataFrame:
    """Every calendar day from a series' first to its last date, both included.

    ``raw`` is the day's value (null when there was no row), ``filled`` the most
    recent non-null value on or before the day. Columns in ``day_only`` keep
    their value on observed days and are null on added days. Each observed row
    is expanded up to the day before the next observation, so no calendar join
    is needed.
    """
    day_only = list(day_only)
    w = _w(key, date)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    staged = df.select(
        key,
        date,
        F.col(value).alias("__v"),
        F.last(value, ignorenulls=True).over(running).alias("__ff"),
        F.coalesce(F.date_sub(F.lead(date).over(w), 1), F.col(date)).alias("__until"),
        *day_only,
    )
    days = staged.select(
        key,
        F.explode(F.sequence(F.col(date), F.col("__until"))).alias("__day"),
        F.col(date).alias("__obs"),
        "__v",
        "__ff",
        *day_only,
    )
    observed = F.col("__day") == F.col("__obs")
    return days.select(
        key,
        F.col("__day").alias(date),
        F.when(observed, F.col("__v")).alias(raw),
        F.col("__ff").alias(filled),
        *[F.when(observed, F.col(c)).alias(c) for c in day_only],
    )


def month_end_rows(df: DataFrame, date: str = "date") -> DataFrame:
    """Rows dated on the last day of their month (a partial last month has none)."""
    return df.where(F.col(date) == F.last_day(date))


def rolling_stats(df: DataFrame, col: str, n: int = 12, key="isin", order="date",
                  mean: str = "rolling_mean", std: str = "rolling_std") -> DataFrame:
    """Trailing mean and sample deviation over the current and ``n - 1`` previous
    rows, null unless all ``n`` rows exist with a non-null value."""
    frame = _w(key, order).rowsBetween(1 - n, 0)
    full = F.count(col).over(frame) == n
    return df.withColumn(mean, F.when(full, F.avg(col).over(frame))).withColumn(
        std, F.when(full, F.stddev_samp(col).over(frame))
    )


def last_per_month(df: DataFrame, value: str, key: str = "code", date: str = "date") -> DataFrame:
    """One row per key and calendar month from its first to its last month,
    labelled by month end: the non-null value with the latest date in the
    month, null for a month without one. A partial last month is kept."""
    v = no_nan(value)
    monthly = df.groupBy(key, F.last_day(date).alias("__m")).agg(
        F.max_by(v, F.when(v.isNotNull(), F.col(date))).alias("__v")
    )
    w = _w(key, "__m")
    staged = monthly.select(
        key,
        "__m",
        "__v",
        F.coalesce(F.lead("__m").over(w), F.col("__m")).alias("__next"),
    )
    spread = staged.select(
        key,
        "__m",
        "__v",
        F.explode(
            F.sequence(F.trunc("__m", "month"), F.trunc("__next", "month"), F.expr("interval 1 month"))
        ).alias("__first"),
    )
    spread = spread.where((F.last_day("__first") == F.col("__m")) | (F.last_day("__first") < F.col("__next")))
    return spread.select(
        key,
        F.last_day("__first").alias(date),
        F.when(F.last_day("__first") == F.col("__m"), F.col("__v")).alias(value),
    )


def first_rows(df: DataFrame, n: int, key="isin", order="date") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` per key (a per-group top-k)."""
    w = _w(key, order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")
