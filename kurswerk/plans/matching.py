"""Which listed instrument a page belongs to, judged by name, where its printed identifier doesn't tell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kurswerk.functions.text import repair_encoding
from kurswerk.plans.instruments import extract_instrument_details, instrument_master
from kurswerk.session import materialize

PIECE = 3


def name_pieces(name: str | Column) -> Column:
    """The distinct runs of three characters of a name, without letter case and punctuation."""
    plain = F.btrim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    starts = F.when(F.length(plain) >= PIECE, F.sequence(F.lit(1), F.length(plain) - PIECE + 1))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(plain, i, PIECE)))


def weighed_names(instruments: DataFrame) -> DataFrame:
    """``isin``, ``name`` and its ``pieces`` with their ``weight``, rarest first; common ones like legal forms count little."""
    pieces = instruments.select("isin", "name", F.explode(name_pieces("name")).alias("piece"))
    total = instruments.count()
    weights = pieces.groupBy("piece").agg(F.log(1 + total / F.count("*")).alias("weight"))
    ordered = F.reverse(F.array_sort(F.collect_list(F.struct("weight", "piece"))))
    return pieces.join(weights, "piece").groupBy("isin", "name").agg(ordered.alias("pieces"))


def match_names(pages: DataFrame, instruments: DataFrame, least: float = 0.8, most: int = 3) -> DataFrame:
    """For each page (``url``, ``stock_name``) up to ``most`` instruments (``isin``, ``name``) whose pieces it holds.

    Similarity is the share of the weight of an instrument's pieces that the page's name has.
    To reach ``least``, a page can't lack all of the rarest pieces that weigh more than the
    rest allows; only pairs that share one of these are compared.
    """
    weighed = materialize(weighed_names(instruments), "weighed-names")
    asked = materialize(pages.select("url", "stock_name", name_pieces("stock_name").alias("held")), "asked-names")
    whole = F.aggregate("pieces", F.lit(0.0), lambda total, p: total + p["weight"])
    ranked = weighed.select("isin", F.posexplode("pieces").alias("at", "p"), whole.alias("whole"))
    before = F.coalesce(F.sum("p.weight").over(Window.partitionBy("isin").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    # a little more than needed, as sums may differ in their last digits
    rare = ranked.withColumn("before", before).where(F.col("before") <= (1 - least + 1e-6) * F.col("whole")).select("isin", F.col("p.piece").alias("piece"))
    pairs = asked.select("url", F.explode("held").alias("piece")).join(rare, "piece").select("url", "isin").distinct()
    compared = pairs.join(asked, "url").join(weighed, "isin")
    common = F.aggregate(F.filter("pieces", lambda p: F.array_contains("held", p["piece"])), F.lit(0.0), lambda total, p: total + p["weight"])
    compared = compared.select("url", "stock_name", "isin", "name", (common / whole).alias("similarity"))
    close = F.round("similarity", 9)
    order = Window.partitionBy("url").orderBy(close.desc(), "isin")
    best = compared.where(close >= least).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.select("url", "rank", "stock_name", "isin", "name", "similarity")


def instrument_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely instruments of pages that print no listed ISIN."""
    master = materialize(instrument_master(spark, data_dir).select("isin", repair_encoding("name").alias("name")), "listed-names")
    pages = extract_instrument_details(spark, data_dir).where("stock_name IS NOT NULL")
    lost = pages.join(master.select(F.col("isin").alias("printed_isin")), "printed_isin", "left_anti")
    return match_names(lost, master)
