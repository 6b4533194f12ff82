"""How instruments and indexes did: returns over a period, factsheets, and vendor prices against the trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kurswerk.functions.text import strip_whitespace
from kurswerk.operators import timeseries as ts
from kurswerk.plans import instruments, news, prices, profiles, ticks
from kurswerk.session import materialize
from kurswerk.sources.tables import read_table


def period_performance(spark: SparkSession, data_dir: str, isins=None, start: str = prices.DEFAULT_START,
                       end: str = prices.DEFAULT_END) -> DataFrame:
    """Total, yearly and real return of each instrument over ``start <= date < end``, and
    its deepest fall below an earlier price. Prices of zero or less don't count."""
    priced = prices.scan_prices(spark, data_dir, isins, start, end).where(F.col("adj_close") > 0)
    so_far = Window.partitionBy("isin").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    priced = priced.withColumn("fall", F.col("adj_close") / F.max("adj_close").over(so_far) - 1)
    total = F.max_by("adj_close", "date") / F.min_by("adj_close", "date") - 1
    spans = priced.groupBy("isin").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), total.alias("total_return"), F.min("fall").alias("max_drawdown")
    )
    months = F.sequence(F.trunc("first_date", "month"), F.trunc("last_date", "month"), F.expr("interval 1 month"))
    rates = prices.inflation_table(spark, data_dir).withColumnRenamed("date", "month")
    spans = materialize(spans, "periods")
    inflation = spans.select("isin", F.explode(months).alias("month")).join(rates, "month")
    inflation = inflation.groupBy("isin").agg(F.avg("inflation_rate").alias("inflation_rate"))
    years = F.datediff("last_date", "first_date") / 365.25
    yearly = F.when(years > 0, F.pow(1 + F.col("total_return"), 1 / years) - 1)
    out = spans.join(inflation, "isin", "left").withColumn("annual_return", ts.finite(yearly))
    real = F.try_divide(1 + F.col("annual_return"), 1 + F.col("inflation_rate")) - 1
    return out.select(
        "isin", "first_date", "last_date", ts.finite(F.col("total_return")).alias("total_return"), "annual_return",
        "inflation_rate", ts.finite(real).alias("real_return"), ts.finite(F.col("max_drawdown")).alias("max_drawdown"),
    )


def price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor prices against the trade feed, per instrument and day of the feed's span:
    days that one side lacks, and differences in close and volume."""
    reports = read_table(spark, data_dir, "trade_ticks")
    feed = ticks.distinct_reports(reports).groupBy("isin", F.to_date("ts").alias("date")).agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), F.struct("ts", "tick_id"))).alias("feed_close"),
        F.sum("size").alias("feed_volume"),
        F.lit(True).alias("fed"),
    )
    first, last = (reports.select(F.to_date(f("ts"))).scalar() for f in (F.min, F.max))
    vendor = read_table(spark, data_dir, "daily_prices").where(F.col("date").between(first, last))
    vendor = vendor.groupBy("isin", "date").agg(
        F.max(ts.no_nan("close")).alias("vendor_close"), F.max("volume").alias("vendor_volume"), F.lit(True).alias("sold")
    )
    both = feed.join(vendor, ["isin", "date"], "full")
    status = F.when(F.col("sold").isNull(), "feed_only").when(F.col("fed").isNull(), "vendor_only").otherwise("both")
    diff = ts.finite(F.try_divide("feed_close", "vendor_close") - 1)
    return both.select(
        "isin", "date", status.alias("status"), "feed_close", "vendor_close", diff.alias("close_diff"), "feed_volume", "vendor_volume"
    )


def index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs of index name and member ISIN, white space around the ISIN removed."""
    pairs = profiles.broker_profiles(spark, data_dir).select(F.explode("indexes").alias("index_name"), strip_whitespace("isin").alias("isin"))
    return materialize(pairs.where(F.col("isin").isNotNull()).distinct(), "index-members")


def index_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index by month as the equally weighted return of its members, before and
    after inflation, and its level from 100 on."""
    members = index_members(spark, data_dir)
    returns = prices.monthly_real_returns(spark, data_dir).where(F.col("simple_return").isNotNull())
    monthly = members.join(returns, "isin").groupBy("index_name", "date").agg(
        F.count("*").alias("priced"), F.avg("simple_return").alias("simple_return"), F.max("inflation_rate").alias("rate")
    )
    sizes = members.groupBy("index_name").agg(F.count("*").alias("members"))
    so_far = Window.partitionBy("index_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    real = F.try_divide(1 + F.col("simple_return"), 1 + F.col("rate")) - 1
    return monthly.join(sizes, "index_name").select(
        "index_name", "date", "members", "priced", "simple_return", real.alias("real_return"),
        (100 * F.product(1 + F.col("simple_return")).over(so_far)).alias("level"),
    )


def instrument_factsheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed instrument: master data, last price, return and volatility over
    one year, news and indexes. Instruments without prices, news or indexes stay."""
    master = instruments.instrument_master(spark, data_dir).select("isin", "name", "currency", "wkn")
    returns = materialize(prices.daily_returns(spark, data_dir), "daily-returns")
    priced = F.col("adj_close").isNotNull()
    last = returns.where(priced).groupBy("isin").agg(F.max("date").alias("last_date"), F.max_by("adj_close", "date").alias("last_price"))
    last = last.withColumn("year_ago", F.add_months("last_date", -12))
    in_year = (F.col("date") > F.col("year_ago")) & (F.col("date") <= F.col("last_date"))
    year = returns.join(last, "isin").groupBy("isin", "last_date", "last_price").agg(
        F.max_by("adj_close", F.when(priced & (F.col("date") <= F.col("year_ago")), F.col("date"))).alias("old_price"),
        F.stddev_samp(F.when(in_year, F.col("log_return"))).alias("volatility_1y"),
    )
    year = year.select(
        "isin", "last_date", "last_price", ts.finite(F.try_divide("last_price", "old_price") - 1).alias("return_1y"),
        ts.finite(F.col("volatility_1y")).alias("volatility_1y"),
    )
    read = news.news_per_instrument(spark, data_dir).select("isin", "articles", F.col("last_date").alias("last_news"))
    listed = index_members(spark, data_dir).groupBy("isin").agg(F.array_sort(F.collect_set("index_name")).alias("indexes"))
    out = master.join(year, "isin", "left").join(read, "isin", "left").join(listed, "isin", "left")
    return out.select(
        "isin", "name", "currency", "wkn", "last_date", "last_price", "return_1y", "volatility_1y",
        F.coalesce("articles", F.lit(0)).alias("articles"), "last_news",
        F.coalesce("indexes", F.array().cast("array<string>")).alias("indexes"),
    )
