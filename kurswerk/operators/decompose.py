"""Multiplicative seasonal decomposition of many series, with windows only.

For each series (rows ordered by date, gap-free): the trend is a centred
moving average over ``period`` rows (``period + 1`` rows with half weight on
the two end rows when the period is even), null for the first and last
``period // 2`` rows. The phase of row ``i`` (from 1) is ``(i - 1) % period``.
The seasonal factor of a phase is the mean of ``value / trend`` over its rows
with a trend, divided by the mean of the phase means; the residual is
``value / (trend * seasonal)``. Series that are not strictly positive or are
shorter than two periods are flagged ``eligible = false`` with null parts.

All steps are windows partitioned by the series key (and phase), which the
key's hash partitioning already satisfies, so the plan shuffles once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_decompose(df: DataFrame, value: str = "price", key: str = "isin", order: str = "date",
                       period: int = 7) -> DataFrame:
    half = period // 2
    w = Window.partitionBy(key).orderBy(order)
    whole = Window.partitionBy(key)
    frame = w.rowsBetween(-half, half)
    df = df.select(
        key, order, value,
        F.row_number().over(w).alias("__i"),
        F.count(F.lit(1)).over(whole).alias("__n"),
        F.min(value).over(whole).alias("__min"),
        F.count(value).over(whole).alias("__nn"),
    )
    full = F.count(value).over(frame) == 2 * half + 1
    if period % 2:
        trend = F.avg(value).over(frame)
    else:
        ends = F.lag(value, half).over(w) + F.lead(value, half).over(w)
        trend = (F.sum(value).over(frame) - ends / 2) / period
    df = df.withColumn("trend", F.when(full, trend)).withColumn("__phase", (F.col("__i") - 1) % period)
    by_phase = Window.partitionBy(key, "__phase")
    ratio = F.try_divide(F.col(value), F.col("trend"))
    df = df.withColumn("__ratio", ratio)
    df = df.withColumn("__pm", F.avg("__ratio").over(by_phase)).withColumn(
        "__pc", F.count("__ratio").over(by_phase)
    )
    share = F.when(F.col("__ratio").isNotNull(), F.col("__pm") / F.col("__pc"))
    phases = F.when(F.col("__ratio").isNotNull(), 1.0 / F.col("__pc"))
    mean_of_means = F.sum(share).over(whole) / F.sum(phases).over(whole)
    eligible = (F.col("__min") > 0) & (F.col("__nn") == F.col("__n")) & (F.col("__n") >= 2 * period)
    df = df.withColumn("eligible", F.coalesce(eligible, F.lit(False)))
    seasonal = F.when(F.col("eligible"), F.try_divide(F.col("__pm"), mean_of_means))
    df = df.withColumn("seasonal", seasonal).withColumn("trend", F.when(F.col("eligible"), F.col("trend")))
    resid = F.try_divide(F.col(value), F.col("trend") * F.col("seasonal"))
    return df.select(key, order, value, "trend", "seasonal", resid.alias("resid"), "eligible")
