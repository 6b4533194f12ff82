"""What each instrument's news is about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kurswerk.plans.articles import plain_text
from kurswerk.session import materialize, ship_package
from kurswerk.sources.tables import read_table

LEAST_LETTERS = 3


def words_of(text: str) -> F.Column:
    """The distinct lower-case words of a text: whole runs of at least ``LEAST_LETTERS`` letters of any script."""
    runs = F.regexp_extract_all(text, F.lit(rf"(\p{{L}}{{{LEAST_LETTERS},}})"))
    return F.array_distinct(F.transform(runs, F.lower))


def keywords_of(texts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words that set the ``content_clean`` of each ``isin`` apart from all other rows.

    A word scores the number of the instrument's articles that contain it times the
    logarithm of how rare it is among all articles. Articles without an instrument
    count only towards that rarity. Words are counted per instrument first, and the
    counts over all articles are sums of these, so the texts are shuffled only once
    and in counted form.
    """
    articles = texts.select("isin", words_of("content_clean").alias("words"))
    articles = materialize(articles, "article-words")
    counts = articles.select("isin", F.explode("words").alias("word")).groupBy("isin", "word").agg(F.count("*").alias("articles"))
    counts = materialize(counts, "word-counts")
    everywhere = counts.groupBy("word").agg(F.sum("articles").alias("holders"))
    rarity = F.log(F.lit(articles.count()) / F.col("holders"))
    scored = counts.where("isin IS NOT NULL").join(everywhere, "word").withColumn("score", F.col("articles") * rarity)
    order = Window.partitionBy("isin").orderBy(F.desc(F.round("score", 9)), "word")
    ranked = scored.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("isin", "rank", "word", "articles", "score")


def news_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten telling words for the stored articles of each instrument."""
    ship_package(spark)
    store = read_table(spark, data_dir, "article_store").select("isin", "content_html")
    return keywords_of(plain_text(store))
