"""Price analytics over every instrument at once.

Daily vendor prices → deduplicated series → returns, calendar-filled prices,
month-end samples, inflation-adjusted monthly returns and rolling statistics.
Each public function of ``(spark, data_dir)`` reads the tables it needs from
``data_dir`` and returns a DataFrame; the DataFrame-level steps live in
``kurswerk.operators``.

Partitioning: prices are hash-partitioned by ``isin`` once; the dedup
aggregate, the calendar fill and all windows reuse that partitioning, so each
plan shuffles the price rows once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.functions.text import parse_decimal_comma
from kurswerk.operators import timeseries as ts
from kurswerk.operators.asof import asof_join
from kurswerk.sources.tables import read_table

DEFAULT_START = "2020-01-01"
DEFAULT_END = "2022-01-01"
DEFAULT_CUTOFF = "2022-07-01"
HISTORY_START = "2020-01-01"


# ------------------------------------------------------------------ building blocks
def clean_prices(raw: DataFrame, isins=None, start=None, end=None) -> DataFrame:
    """One row per (isin, date): the largest non-NaN ``adj_close`` of repeated rows.

    ``isins``, ``start`` (inclusive) and ``end`` (exclusive) are applied before
    the aggregate, so they reach the Parquet scan.
    """
    df = raw.select("isin", "date", "adj_close")
    if isins is not None:
        df = df.where(F.col("isin").isin(list(isins)))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") < F.lit(end).cast("date"))
    return ts.distinct_daily(df, "isin", "date", "adj_close")


def returns_of(prices: DataFrame) -> DataFrame:
    return ts.add_returns(prices, "adj_close").select(
        "isin", "date", "adj_close", "simple_return", "log_return"
    )


def filled_of(prices: DataFrame) -> DataFrame:
    return ts.fill_calendar(prices, "adj_close", "isin", "date", "raw_price", "price")


def month_ends_of(filled: DataFrame) -> DataFrame:
    return ts.month_end_rows(filled).select("isin", "date", "price")


def inflation_of(cpi: DataFrame) -> DataFrame:
    """Statistics rows → ``(date, inflation_rate)`` dated on the first of the month.

    Only ``MONAT01``…``MONAT12`` rows of four-digit years are kept; the rate is
    the year-on-year change in percent, read with a decimal comma, over 100.
    """
    month = F.regexp_extract("month_code", r"\AMONAT(0[1-9]|1[0-2])\z", 1)
    year_ok = F.col("zeit").rlike(r"\A[0-9]{4}\z")
    return cpi.where(year_ok & (month != "")).select(
        F.make_date(F.col("zeit").cast("int"), month.cast("int"), F.lit(1)).alias("date"),
        (parse_decimal_comma("yoy_change_pct") / 100).alias("inflation_rate"),
    )


def with_inflation(month_ends: DataFrame, inflation: DataFrame, direction: str = "nearest") -> DataFrame:
    """Attach the CPI month matched as of each month end (the rate table is small)."""
    return asof_join(
        month_ends, inflation, on="date", right_on="date", direction=direction, match_col="cpi_date"
    )


def real_returns_of(month_ends: DataFrame, inflation: DataFrame) -> DataFrame:
    monthly = ts.add_returns(month_ends, "price", padded="price")
    joined = with_inflation(monthly, inflation, "nearest")
    real = ts.finite(F.try_divide(1 + F.col("simple_return"), 1 + F.col("inflation_rate")) - 1)
    return joined.select(
        "isin",
        "date",
        F.col("price").alias("adj_close"),
        "inflation_rate",
        "simple_return",
        real.alias("real_return"),
        "log_return",
    )


def split_of(filled: DataFrame, cutoff: str | Column = DEFAULT_CUTOFF, history_start: str = HISTORY_START) -> DataFrame:
    """Label days ``train`` (before ``cutoff``) or ``test``; drop train rows without a price."""
    df = filled.where(F.col("date") >= F.lit(history_start).cast("date"))
    split = F.when(F.col("date") < F.lit(cutoff).cast("date"), "train").otherwise("test")
    df = df.select("isin", "date", "price", split.alias("split"))
    return df.where((F.col("split") == "test") | F.col("price").isNotNull())


def fourier_terms(t, period: float, order: int):
    """``sin`` then ``cos`` of ``2πk·t/period`` for k = 1..order, in that order."""
    terms = []
    for k in range(1, order + 1):
        angle = F.lit(2 * math.pi * k) * t / F.lit(float(period))
        terms += [F.sin(angle), F.cos(angle)]
    return terms


def seasonal_features_of(filled: DataFrame, period: float = 30.5, order: int = 5) -> DataFrame:
    t = F.unix_date("date").cast("double")
    return filled.select("isin", "date", F.array(*fourier_terms(t, period, order)).alias("features"))


def future_dates_of(train: DataFrame, periods: int = 30) -> DataFrame:
    """Training dates plus the ``periods`` calendar days after each series' last one."""
    known = train.select("isin", "date", F.lit(False).alias("is_future"))
    last = train.groupBy("isin").agg(F.max("date").alias("__last"))
    added = last.select(
        "isin",
        F.explode(F.sequence(F.date_add("__last", 1), F.date_add("__last", periods))).alias("date"),
        F.lit(True).alias("is_future"),
    )
    return known.unionByName(added)


# ------------------------------------------------------------------ queries
def _prices(spark, data_dir, **kw) -> DataFrame:
    return clean_prices(read_table(spark, data_dir, "daily_prices"), **kw)


def scan_prices(spark: SparkSession, data_dir: str, isins=None, start: str = DEFAULT_START,
                end: str = DEFAULT_END) -> DataFrame:
    """Adjusted daily prices of chosen instruments over ``start <= date < end``."""
    return _prices(spark, data_dir, isins=isins, start=start, end=end)


def scan_series(spark: SparkSession, data_dir: str, code: str = "MKT/MONTHLY_00000",
                start: str | None = "2000-01-01", end: str | None = "2011-12-31") -> DataFrame:
    """One vendor series by exact code between two inclusive dates."""
    df = read_table(spark, data_dir, "vendor_series").where(F.col("code") == code)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    return df.select("code", "date", "value")


def from_day(returns: DataFrame, start: str | None) -> DataFrame:
    """Rows from ``start`` on. Applied to finished returns, so the first day keeps the
    return over the price before it; chosen instruments and the end reach the scan."""
    return returns if start is None else returns.where(F.col("date") >= F.lit(start).cast("date"))


def daily_returns(spark: SparkSession, data_dir: str, isins=None, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Daily simple (padded) and log (unpadded) returns, of all or of chosen
    instruments, over all days or ``start <= date < end``."""
    return from_day(returns_of(_prices(spark, data_dir, isins=isins, end=end)), start)


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_of(_prices(spark, data_dir))


def month_end_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_ends_of(filled_of(_prices(spark, data_dir)))


def inflation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return inflation_of(read_table(spark, data_dir, "cpi_export"))


def asof_inflation(spark: SparkSession, data_dir: str, direction: str = "nearest") -> DataFrame:
    month_ends = month_ends_of(filled_of(_prices(spark, data_dir)))
    inflation = inflation_table(spark, data_dir)
    return with_inflation(month_ends, inflation, direction).select(
        "isin", "date", "price", "cpi_date", "inflation_rate"
    )


def asof_inflation_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end prices with the latest CPI month on or before each date, so no
    rate is taken from a month after the price (no look-ahead)."""
    return asof_inflation(spark, data_dir, "backward")


def monthly_real_returns(spark: SparkSession, data_dir: str, isins=None, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """Per instrument and calendar month end: price, simple, log and real return,
    of all or of chosen instruments, over all months or those in ``start <= date < end``."""
    month_ends = month_ends_of(filled_of(_prices(spark, data_dir, isins=isins, end=end)))
    return from_day(real_returns_of(month_ends, inflation_table(spark, data_dir)), start)


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per isin: date range, rows, distinct days, missing values and restated days."""
    raw = read_table(spark, data_dir, "daily_prices").select("isin", "date", "adj_close")
    per_day = raw.repartition("isin").groupBy("isin", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("adj_close").isNull() | F.isnan("adj_close")).alias("missing"),
        F.count_distinct(ts.no_nan("adj_close")).alias("values"),
    )
    return per_day.groupBy("isin").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        F.sum("missing").alias("nan_or_null"),
        F.count_if(F.col("values") >= 2).alias("restated_days"),
    )


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ts.first_rows(_prices(spark, data_dir), n).select("isin", "date", "adj_close")


def price_statistics_daily(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    filled = filled_of(_prices(spark, data_dir))
    return ts.rolling_stats(filled, "price", n).select("isin", "date", "price", "rolling_mean", "rolling_std")


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    series = read_table(spark, data_dir, "vendor_series").select("code", "date", "value")
    return ts.last_per_month(series.repartition("code"), "value", "code", "date")


def price_statistics_monthly(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Last value per month of every vendor series, unfilled, with 12-month rolling stats."""
    monthly = resample_monthly(spark, data_dir)
    return ts.rolling_stats(monthly, "value", n, key="code").select(
        "code", "date", "value", "rolling_mean", "rolling_std"
    )


def time_split(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return split_of(filled_of(_prices(spark, data_dir)), cutoff)


def seasonal_features(spark: SparkSession, data_dir: str, period: float = 30.5, order: int = 5) -> DataFrame:
    return seasonal_features_of(filled_of(_prices(spark, data_dir)), period, order)


def future_dates(spark: SparkSession, data_dir: str, periods: int = 30, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    train = time_split(spark, data_dir, cutoff).where(F.col("split") == "train")
    return future_dates_of(train, periods)


def news_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored article beside its instrument's return on the first trading
    day on or after the article's date."""
    articles = read_table(spark, data_dir, "article_store").select(
        "link_article",
        "isin",
        F.to_date(F.try_to_timestamp("timestamp", F.lit("dd.MM.yyyy HH:mm"))).alias("event_date"),
    ).where(F.col("event_date").isNotNull())
    returns = daily_returns(spark, data_dir).select("isin", "date", "simple_return", "log_return")
    joined = asof_join(
        articles, returns, on="event_date", by=["isin"], right_on="date",
        direction="forward", match_col="return_date",
    )
    return joined.select("link_article", "isin", "event_date", "return_date", "simple_return", "log_return")


# ------------------------------------------------------------------ reference SQL (DuckDB)
def _nan_to_null(c: str) -> str:
    """DuckDB's isnan misses some NaN bit patterns; test the printed value instead."""
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {c} END"


PRICES_SQL = f"""
SELECT isin, date, max({_nan_to_null('adj_close')}) AS adj_close
FROM daily_prices GROUP BY isin, date
"""

DAILY_RETURNS_SQL = f"""
WITH p AS ({PRICES_SQL}),
f AS (
  SELECT *, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY isin ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pf FROM p),
l AS (
  SELECT *, lag(pf) OVER (PARTITION BY isin ORDER BY date) AS qf,
            lag(adj_close) OVER (PARTITION BY isin ORDER BY date) AS q FROM f)
SELECT isin, date, adj_close,
  CASE WHEN qf <> 0 THEN pf / qf - 1 END AS simple_return,
  CASE WHEN adj_close <> 0 AND q <> 0 AND adj_close / q > 0 THEN ln(adj_close / q) END AS log_return
FROM l
"""

FILLED_DAILY_PRICES_SQL = f"""
WITH p AS ({PRICES_SQL}),
span AS (SELECT isin, min(date) AS lo, max(date) AS hi FROM p GROUP BY isin),
days AS (
  SELECT isin, CAST(d AS DATE) AS date
  FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)),
j AS (SELECT days.isin, days.date, p.adj_close AS raw_price
      FROM days LEFT JOIN p ON days.isin = p.isin AND days.date = p.date)
SELECT isin, date, raw_price,
  last_value(raw_price IGNORE NULLS) OVER (PARTITION BY isin ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
FROM j
"""

MONTH_END_VALUES_SQL = f"""
SELECT isin, date, price FROM ({FILLED_DAILY_PRICES_SQL}) WHERE date = last_day(date)
"""

INFLATION_TABLE_SQL = """
SELECT make_date(CAST(zeit AS INT), CAST(substr(month_code, 6, 2) AS INT), 1) AS date,
  CASE WHEN regexp_full_match(yoy_change_pct, '[+-]?[0-9]+(,[0-9]+)?')
       THEN CAST(replace(yoy_change_pct, ',', '.') AS DOUBLE) / 100 END AS inflation_rate
FROM cpi_export
WHERE regexp_full_match(zeit, '[0-9]{4}') AND regexp_full_match(month_code, 'MONAT(0[1-9]|1[0-2])')
"""

ASOF_INFLATION_SQL = f"""
WITH m AS ({MONTH_END_VALUES_SQL}), c AS ({INFLATION_TABLE_SQL}),
r AS (
  SELECT m.isin, m.date, m.price, c.date AS cpi_date, c.inflation_rate,
         row_number() OVER (PARTITION BY m.isin, m.date
                            ORDER BY abs(date_diff('day', m.date, c.date)), c.date) AS rn
  FROM m LEFT JOIN c ON true)
SELECT isin, date, price, cpi_date, inflation_rate FROM r WHERE rn = 1
"""

ASOF_INFLATION_BACKWARD_SQL = f"""
WITH m AS ({MONTH_END_VALUES_SQL}), c AS ({INFLATION_TABLE_SQL})
SELECT m.isin, m.date, m.price, c.date AS cpi_date, c.inflation_rate
FROM m ASOF LEFT JOIN c ON m.date >= c.date
"""

MONTHLY_REAL_RETURNS_SQL = f"""
WITH a AS ({ASOF_INFLATION_SQL}),
l AS (SELECT *, lag(price) OVER (PARTITION BY isin ORDER BY date) AS q FROM a),
s AS (SELECT *, CASE WHEN q <> 0 THEN price / q - 1 END AS simple_return,
                CASE WHEN price <> 0 AND q <> 0 AND price / q > 0 THEN ln(price / q) END AS log_return FROM l)
SELECT isin, date, price AS adj_close, inflation_rate, simple_return,
  CASE WHEN 1 + inflation_rate <> 0 THEN (1 + simple_return) / (1 + inflation_rate) - 1 END AS real_return,
  log_return
FROM s
"""

SERIES_EXTENT_SQL = f"""
WITH d AS (
  SELECT isin, date, count(*) AS n,
         count(*) FILTER (WHERE {_nan_to_null('adj_close')} IS NULL) AS missing,
         count(DISTINCT {_nan_to_null('adj_close')}) AS vals
  FROM daily_prices GROUP BY isin, date)
SELECT isin, min(date) AS first_date, max(date) AS last_date, sum(n) AS rows, count(*) AS days,
       sum(missing) AS nan_or_null, count(*) FILTER (WHERE vals >= 2) AS restated_days
FROM d GROUP BY isin
"""

SCAN_PRICES_SQL = f"""
SELECT * FROM ({PRICES_SQL}) WHERE date >= DATE '2020-01-01' AND date < DATE '2022-01-01'
"""

SCAN_SERIES_SQL = """
SELECT code, date, value FROM vendor_series
WHERE code = 'MKT/MONTHLY_00000' AND date BETWEEN DATE '2000-01-01' AND DATE '2011-12-31'
"""

FIRST_ROWS_SQL = f"""
SELECT isin, date, adj_close FROM ({PRICES_SQL})
QUALIFY row_number() OVER (PARTITION BY isin ORDER BY date) <= 5
"""

PRICE_STATISTICS_DAILY_SQL = f"""
WITH f AS ({FILLED_DAILY_PRICES_SQL})
SELECT isin, date, price,
  CASE WHEN count(price) OVER w = 12 THEN avg(price) OVER w END AS rolling_mean,
  CASE WHEN count(price) OVER w = 12 THEN stddev_samp(price) OVER w END AS rolling_std
FROM f WINDOW w AS (PARTITION BY isin ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

RESAMPLE_MONTHLY_SQL = f"""
WITH v AS (SELECT code, date, {_nan_to_null('value')} AS value FROM vendor_series),
span AS (SELECT code, min(last_day(date)) AS lo, max(last_day(date)) AS hi FROM v GROUP BY code),
months AS (
  SELECT code, last_day(CAST(m AS DATE)) AS date
  FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                             CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)),
last AS (SELECT code, last_day(date) AS date, arg_max(value, date) AS value
         FROM v WHERE value IS NOT NULL GROUP BY code, last_day(date))
SELECT months.code, months.date, last.value
FROM months LEFT JOIN last ON months.code = last.code AND months.date = last.date
"""

PRICE_STATISTICS_MONTHLY_SQL = f"""
WITH m AS ({RESAMPLE_MONTHLY_SQL})
SELECT code, date, value,
  CASE WHEN count(value) OVER w = 12 THEN avg(value) OVER w END AS rolling_mean,
  CASE WHEN count(value) OVER w = 12 THEN stddev_samp(value) OVER w END AS rolling_std
FROM m
WINDOW w AS (PARTITION BY code ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

TIME_SPLIT_SQL = f"""
SELECT isin, date, price, CASE WHEN date < DATE '2022-07-01' THEN 'train' ELSE 'test' END AS split
FROM ({FILLED_DAILY_PRICES_SQL})
WHERE date >= DATE '2020-01-01' AND (date >= DATE '2022-07-01' OR price IS NOT NULL)
"""

FUTURE_DATES_SQL = f"""
WITH t AS (SELECT * FROM ({TIME_SPLIT_SQL}) WHERE split = 'train'),
last AS (SELECT isin, max(date) AS d FROM t GROUP BY isin)
SELECT isin, date, false AS is_future FROM t
UNION ALL
SELECT isin, CAST(d + INTERVAL (k) DAY AS DATE) AS date, true AS is_future
FROM last, range(1, 31) AS r(k)
"""

NEWS_EVENT_RETURNS_SQL = f"""
WITH a AS (
  SELECT link_article, isin, CAST(try_strptime(timestamp, '%d.%m.%Y %H:%M') AS DATE) AS event_date
  FROM article_store),
r AS ({DAILY_RETURNS_SQL}),
m AS (
  SELECT a.link_article, a.isin, a.event_date, r.date AS return_date, r.simple_return, r.log_return,
         row_number() OVER (PARTITION BY a.link_article ORDER BY r.date) AS rn
  FROM a LEFT JOIN r ON a.isin = r.isin AND r.date >= a.event_date
  WHERE a.event_date IS NOT NULL)
SELECT link_article, isin, event_date, return_date, simple_return, log_return FROM m WHERE rn = 1
"""
