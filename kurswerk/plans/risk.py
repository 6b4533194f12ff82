"""How likely an instrument's price is to fall within the next days, judged by its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kurswerk.plans.forecasts import SKILL_CUTOFFS
from kurswerk.plans.prices import daily_returns
from kurswerk.session import fresh_dir, materialize

FALLS = (5, 10, 20)
LEAST_DATES = 365


def sound_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``isin``, ``date`` and ``price`` where the adjusted close is finite and above zero."""
    price = F.col("adj_close")
    return daily_returns(spark, data_dir).where((price > 0) & (price < float("inf"))).select("isin", "date", price.alias("price"))


def chances_of(prices: DataFrame, falls: tuple[int, ...] = FALLS, days: int = 30, cutoffs: tuple[str, ...] = ()) -> DataFrame:
    """Per instrument and fall in percent, how often the price fell further than that within ``days``.

    Every past date counts as a start, so times of rising, falling and breaking trends enter as
    often as they occurred. ``cutoff`` is null where all prices are known; for each of ``cutoffs`` the
    same is worked out from the prices before it alone, in the same pass. Instruments with
    fewer than ``LEAST_DATES`` dates are left out.
    """
    ends = F.array(F.lit(None).cast("date"), *[F.lit(c).cast("date") for c in cutoffs])
    known = prices.select("*", F.explode(ends).alias("cutoff")).where("cutoff IS NULL OR date < cutoff")
    own = Window.partitionBy("isin", "cutoff").orderBy(F.unix_date("date"))
    known = known.withColumn("lowest", F.min("price").over(own.rangeBetween(1, days)))
    known = known.withColumn("latest", F.lead("date").over(own).isNull())
    last = F.when(F.col("latest"), F.struct("date", "price"))

    def share(fall: int) -> F.Column:
        fell = F.coalesce(F.col("lowest") < F.col("price") * (1 - fall / 100), F.lit(False))
        return F.avg(F.when(~F.col("latest"), fell.cast("double")))

    chances = F.array(*[F.struct(F.lit(f).alias("fall_pct"), share(f).alias("chance")) for f in falls])
    found = known.groupBy("isin", "cutoff").agg(F.count("*").alias("dates"), F.max(last).alias("last"), chances.alias("chances"))
    found = found.where(F.col("dates") >= LEAST_DATES)
    return found.select("isin", "cutoff", F.col("last.date").alias("last_date"), F.col("last.price").alias("last_price"), F.inline("chances"))


def risk_report(chances: DataFrame, prices: DataFrame, days: int = 30) -> DataFrame:
    """Mean chance at the past cutoffs against the share of falls that followed, per fall in percent."""
    own = Window.partitionBy("isin").orderBy(F.unix_date("date"))
    end = F.max("date").over(Window.partitionBy("isin"))
    after = prices.select(
        "isin", F.col("date").alias("last_date"), F.min("price").over(own.rangeBetween(1, days)).alias("lowest"), (end > F.date_add("date", days)).alias("complete")
    )
    judged = chances.where("cutoff IS NOT NULL").join(after, ["isin", "last_date"]).where("complete")
    fell = F.coalesce(F.col("lowest") < F.col("last_price") * (1 - F.col("fall_pct") / 100), F.lit(False))
    return judged.groupBy("fall_pct").agg(F.count("*").alias("n"), F.avg("chance").alias("mean_chance"), F.avg(fell.cast("double")).alias("observed_share"))


def price_risk(spark: SparkSession, data_dir: str, falls: tuple[int, ...] = FALLS, days: int = 30, report_dir: str | None = None) -> DataFrame:
    """The chance of each fall for every instrument. How well such chances held in the past is
    written to ``report_dir``, a new folder by default."""
    prices = materialize(sound_prices(spark, data_dir), "sound-prices")
    chances = materialize(chances_of(prices, falls, days, SKILL_CUTOFFS), "fall-chances")
    risk_report(chances, prices, days).write.mode("overwrite").parquet(report_dir or fresh_dir(spark, "risk-report"))
    return chances.where("cutoff IS NULL").select("isin", "fall_pct", "last_date", "last_price", "chance")
