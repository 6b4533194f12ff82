"""Which instruments move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurswerk.operators.correlation import best_correlated
from kurswerk.plans.prices import DAILY_RETURNS_SQL, daily_returns


def correlated_instruments(spark: SparkSession, data_dir: str, top: int = 10, least_days: int = 250) -> DataFrame:
    """The ``top`` instruments whose daily log returns moved most like each one's own.

    A portfolio that holds several of them is less diverse than it looks. Two instruments
    are compared over the dates on which both have a return, if these are ``least_days`` or more.
    """
    best = best_correlated(daily_returns(spark, data_dir), "isin", "date", "log_return", top, least_days)
    return best.toDF("isin", "rank", "other_isin", "correlation", "days")


# ------------------------------------------------------------------ reference SQL (DuckDB)
CORRELATED_INSTRUMENTS_SQL = f"""
WITH r AS (SELECT isin, date, log_return AS v FROM ({DAILY_RETURNS_SQL}) WHERE log_return IS NOT NULL AND isin IS NOT NULL),
p AS (SELECT a.isin, b.isin AS other_isin, corr(a.v, b.v) AS correlation, count(*) AS days
      FROM r AS a JOIN r AS b ON a.date = b.date AND a.isin <> b.isin
      GROUP BY a.isin, b.isin
      HAVING count(*) >= 250 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v))
SELECT isin, CAST(row_number() OVER w AS INTEGER) AS rank, other_isin, correlation, days
FROM p
WINDOW w AS (PARTITION BY isin ORDER BY round(correlation, 9) DESC, other_isin)
QUALIFY row_number() OVER w <= 10
"""
