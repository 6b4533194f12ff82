"""Decomposition and forecast jobs over every instrument's filled daily price.

The backtest splits each series at a cutoff, fits one model per series on the
training days, predicts the next days and sets the held-out prices beside the
predictions. The split, the fitted model table and the predictions are written to the
shared checkpoint folder and read back, so the price pipeline and the
per-series fit run once even though several outputs use them, and lineage
stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.operators import forecast as fc
from kurswerk.operators.decompose import seasonal_decompose
from kurswerk.plans import prices as pr
from kurswerk.session import fresh_dir, materialize, ship_package

SKILL_CUTOFFS = tuple(f"{year}-{month:02d}-01" for year in (2022, 2023, 2024) for month in (1, 4, 7, 10))[2:10]


def seasonal_decomposition(spark: SparkSession, data_dir: str, period: int = 7) -> DataFrame:
    """Multiplicative trend, seasonal factor and residual of each filled daily price."""
    filled = pr.filled_daily_prices(spark, data_dir).where(F.col("price").isNotNull())
    return seasonal_decompose(filled.select("isin", "date", "price"), "price", "isin", "date", period)


def split_table(spark: SparkSession, data_dir: str, cutoff: str = pr.DEFAULT_CUTOFF) -> DataFrame:
    """The train/test split, written once: fitting, the dates to predict and
    the held-out rows all read it, so the price pipeline runs once."""
    return materialize(pr.time_split(spark, data_dir, cutoff), "forecast-split")


def _train_of(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def models_of(split: DataFrame, persist: bool = True) -> DataFrame:
    """Fit one model per series on the training rows; by default the model
    table is written and read back, so the fit runs once for all its uses."""
    ship_package(split.sparkSession)
    models = fc.fit_forecasts(_train_of(split))
    return materialize(models, "forecast-models") if persist else models


def fitted_models(spark: SparkSession, data_dir: str, cutoff: str = pr.DEFAULT_CUTOFF,
                  persist: bool = True) -> DataFrame:
    """Fit and (by default) write the model table, returning it read back."""
    return models_of(pr.time_split(spark, data_dir, cutoff), persist)


def fit_forecasts(spark: SparkSession, data_dir: str, cutoff: str = pr.DEFAULT_CUTOFF) -> DataFrame:
    return fitted_models(spark, data_dir, cutoff, persist=False)


def predictions_of(split: DataFrame, models: DataFrame, periods: int) -> DataFrame:
    dates = pr.future_dates_of(_train_of(split), periods)
    return fc.predict(models, dates.select("isin", "date"))


def predict_forecasts(spark: SparkSession, data_dir: str, periods: int = 30,
                      cutoff: str = pr.DEFAULT_CUTOFF) -> DataFrame:
    split = split_table(spark, data_dir, cutoff)
    return predictions_of(split, models_of(split), periods)


def forecast_components(spark: SparkSession, data_dir: str, periods: int = 30,
                        cutoff: str = pr.DEFAULT_CUTOFF) -> DataFrame:
    split = split_table(spark, data_dir, cutoff)
    dates = pr.future_dates_of(_train_of(split), periods)
    return fc.components(models_of(split), dates.select("isin", "date"))


def backtest_of(spark: SparkSession, data_dir: str, cutoff: str = pr.DEFAULT_CUTOFF,
                periods: int = 30) -> DataFrame:
    split = split_table(spark, data_dir, cutoff)
    preds = materialize(predictions_of(split, models_of(split), periods), "forecast-predictions")
    test = split.where(F.col("split") == "test")
    return test.join(preds, ["isin", "date"], "left").select(
        "isin", "date", F.col("price").alias("y"), "yhat", "yhat_lower", "yhat_upper"
    )


def error_summary_of(backtest: DataFrame) -> DataFrame:
    rows = backtest.where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
    err = F.abs(F.col("y") - F.col("yhat"))
    inside = (F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))
    return rows.groupBy("isin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae"),
        F.avg(F.when(F.col("y") != 0, err / F.abs(F.col("y")))).alias("mape"),
        F.avg(inside.cast("double")).alias("coverage"),
    )


def forecast_backtest(spark: SparkSession, data_dir: str, cutoff: str = pr.DEFAULT_CUTOFF,
                      periods: int = 30, errors_dir: str | None = None) -> DataFrame:
    """Held-out prices beside 30-day predictions and bounds; the error summary per
    instrument is written to ``errors_dir`` (a new folder by default)."""
    bt = materialize(backtest_of(spark, data_dir, cutoff, periods), "forecast-backtest")
    error_summary_of(bt).write.mode("overwrite").parquet(errors_dir or fresh_dir(spark, "forecast-errors"))
    return bt


def forecast_error_summary(spark: SparkSession, data_dir: str, cutoff: str = pr.DEFAULT_CUTOFF,
                           periods: int = 30) -> DataFrame:
    return error_summary_of(backtest_of(spark, data_dir, cutoff, periods))


def forecast_skill(spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = SKILL_CUTOFFS,
                   periods: int = 30) -> DataFrame:
    """Backtest at several past dates against carrying the last known price forward.

    Each instrument and cutoff is a series of its own, so all backtests are fitted in
    one distributed pass. ``skill`` is 1 - ``mae`` / ``naive_mae``.
    """
    filled = pr.filled_daily_prices(spark, data_dir)
    cuts = F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("cutoff")
    series = filled.select(cuts, "isin", "date", "price").withColumn("isin", F.concat_ws(" ", "cutoff", "isin"))
    split = materialize(pr.split_of(series, F.col("cutoff")), "skill-split")
    train = _train_of(split)
    added = pr.future_dates_of(train, periods).where("is_future").select("isin", "date")
    predicted = fc.predict(models_of(split), added)
    carried = train.groupBy("isin").agg(F.max_by("price", "date").alias("last_price"))
    rows = split.where((F.col("split") == "test") & F.col("price").isNotNull())
    rows = rows.join(predicted, ["isin", "date"]).where(F.col("yhat").isNotNull()).join(carried, "isin")
    inside = (F.col("yhat_lower") <= F.col("price")) & (F.col("price") <= F.col("yhat_upper"))
    errors = rows.groupBy("isin").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("price") - F.col("yhat"))).alias("mae"),
        F.avg(F.abs(F.col("price") - F.col("last_price"))).alias("naive_mae"),
        F.avg(inside.cast("double")).alias("coverage"),
    )
    return errors.select(
        F.substring("isin", 12, 1 << 20).alias("isin"),
        F.substring("isin", 1, 10).cast("date").alias("cutoff"),
        "n", "mae", "naive_mae",
        (1 - F.try_divide("mae", "naive_mae")).alias("skill"),
        "coverage",
    )


def forecast_history_compare(spark: SparkSession, data_dir: str, cutoff: str = pr.DEFAULT_CUTOFF,
                             periods: int = 365) -> DataFrame:
    """All actual prices beside a 365-day forecast; ``forecast`` flags the test period."""
    split = split_table(spark, data_dir, cutoff)
    preds = predictions_of(split, models_of(split), periods)
    out = split.join(preds, ["isin", "date"], "left")
    return out.select(
        "isin", "date", F.col("price").alias("y"), "yhat", "yhat_lower", "yhat_upper",
        (F.col("date") >= F.lit(cutoff).cast("date")).alias("forecast"),
    )


def forecast_components_history(spark: SparkSession, data_dir: str, cutoff: str = pr.DEFAULT_CUTOFF,
                                periods: int = 365) -> DataFrame:
    """Trend and seasonal parts of each instrument's forecast over its training
    dates and the next ``periods`` days, beside the actual price of each date
    (null where none is known) and their sum ``yhat``; ``forecast`` flags dates
    on or after the cutoff. This is the table behind a components chart."""
    split = split_table(spark, data_dir, cutoff)
    dates = pr.future_dates_of(_train_of(split), periods).select("isin", "date")
    parts = fc.components(models_of(split), dates)
    actual = split.select("isin", "date", F.col("price").alias("y"))
    out = parts.join(actual, ["isin", "date"], "left")
    yhat = F.col("trend") + F.col("monthly") + F.col("weekly") + F.col("yearly")
    return out.select(
        "isin", "date", "y", "trend", "monthly", "weekly", "yearly", yhat.alias("yhat"),
        (F.col("date") >= F.lit(cutoff).cast("date")).alias("forecast"),
    )
