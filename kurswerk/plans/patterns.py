"""When price trends changed, and after how many days price patterns repeat, for every instrument."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.operators.patterns import repeating_period, trend_segments
from kurswerk.plans.prices import filled_daily_prices
from kurswerk.plans.risk import sound_prices
from kurswerk.session import ship_package


def trends_of(prices: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Segments of constant growth of each ``isin`` from its ``date`` and ``price``; one task holds one series."""
    ship_package(prices.sparkSession)

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        rows = [
            (series["isin"].iloc[0], int(series["day"].iloc[a]), int(series["day"].iloc[b]), b - a + 1, float(np.expm1(slope)))
            for a, b, slope in trend_segments(series["day"].to_numpy(float), np.log(series["price"].to_numpy()), penalty)
        ]
        return pd.DataFrame(rows, columns=["isin", "start", "end", "n", "daily_growth"])

    days = prices.select("isin", F.unix_date("date").alias("day"), "price")
    found = days.groupBy("isin").applyInPandas(cut, "isin string, start int, end int, n long, daily_growth double")
    dates = [F.date_from_unix_date(c).alias(f"{c}_date") for c in ("start", "end")]
    return found.select("isin", *dates, "n", "daily_growth")


def trend_breaks(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """Every stretch of constant price growth; where one starts after another, the trend broke."""
    return trends_of(sound_prices(spark, data_dir), penalty)


def periods_of(prices: DataFrame) -> DataFrame:
    """``period`` and ``strength`` of the pattern in the relative changes of each ``isin``'s ``price``, or nulls."""
    ship_package(prices.sparkSession)

    def search(series: pd.DataFrame) -> pd.DataFrame:
        price = series.sort_values("date")["price"].to_numpy()
        period, strength = repeating_period(np.diff(np.log(price))) or (None, None)
        return pd.DataFrame({"isin": [series["isin"].iloc[0]], "n": [len(price)], "period": [period], "strength": [strength]})

    return prices.groupBy("isin").applyInPandas(search, "isin string, n long, period int, strength double")


def seasonal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """After how many days each instrument's price pattern repeats, on all calendar days."""
    price = F.col("price")
    return periods_of(filled_daily_prices(spark, data_dir).where((price > 0) & (price < float("inf"))).select("isin", "date", "price"))
