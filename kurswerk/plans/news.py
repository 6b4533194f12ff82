"""News overview pages → the news index of every instrument.

Each instrument page links to a news overview (``/news/N``). The overview's
pagination lists the pages to read (all links but the trailing "next" one);
cards on those pages give date, source, kicker, title and article link. An
overview without pagination yields no news and is reported as a failed link.

Every ``/news/`` capture is parsed once; instruments, overviews and listed
pages are then equi-joins on URL over the small parsed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurswerk.functions.text import absolute_link, repair_encoding
from kurswerk.operators import pages as pg
from kurswerk.operators.parsers import DETAIL_FIELDS, OVERVIEW_FIELDS, parse_instrument, parse_news_overview
from kurswerk.plans.instruments import details_from, details_of
from kurswerk.plans.snapshots import good_capture_urls
from kurswerk.session import fresh_dir, materialize, ship_package
from kurswerk.sources import files
from kurswerk.sources.tables import read_table

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("isin", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("kicker", T.StringType()),
        T.StructField("link_article", T.StringType()),
    ]
)
CARD_TEXT = ["date", "source", "kicker", "title"]


def overview_pages(captures: DataFrame) -> DataFrame:
    """Every usable ``/news/`` page, parsed: pagination links and cards."""
    return pg.parse_usable(captures, pg.NEWS_URL, parse_news_overview, OVERVIEW_FIELDS)


def page_links_of(pages: DataFrame) -> DataFrame:
    """Pagination links of each page without the trailing one, numbered from 0."""
    kept = F.slice("pagination_hrefs", 1, F.greatest(F.size("pagination_hrefs") - 1, F.lit(0)))
    rows = pages.select("url", F.posexplode(kept).alias("pos", "href"))
    return rows.select(
        F.col("url").alias("page_url"),
        F.col("pos").cast("int").alias("pos"),
        F.concat(pg.site_base(), F.col("href")).alias("link_url"),
    )


def cards_of(pages: DataFrame, empty_link: bool = False) -> DataFrame:
    """One row per page and card, texts encoding-repaired.

    ``link_article`` is base + href; an empty href stays empty. With
    ``empty_link`` a card without a link gets an empty link instead of null.
    """
    rows = pages.select("url", F.posexplode("cards").alias("pos", "card"))
    link = absolute_link(pg.site_base(), F.col("card.href"))
    if empty_link:
        link = F.coalesce(link, F.lit(""))
    return rows.select(
        F.col("url").alias("page_url"),
        F.col("pos").cast("int").alias("pos"),
        *[repair_encoding(F.col(f"card.{c}")).alias(c) for c in CARD_TEXT],
        link.alias("link_article"),
    )


def instrument_news_links(captures: DataFrame) -> DataFrame:
    """Searched ISIN and news overview URL of every instrument page with a news link."""
    return news_links_from(details_of(captures))


def news_links_from(details: DataFrame) -> DataFrame:
    d = details.where(F.col("news_link").isNotNull())
    return d.select("url", F.col("searched_isin").alias("isin"), F.col("news_link").alias("overview_url"))


def index_pages(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed overview pages, instrument news links), from one parsing pass
    over the captures written once as a table, so each page is read and
    parsed once however often the index joins use it."""
    kinds = {
        "news": (pg.NEWS_URL, parse_news_overview, OVERVIEW_FIELDS),
        "instrument": (pg.INSTRUMENT_URL, parse_instrument, DETAIL_FIELDS),
    }
    parsed = materialize(pg.parse_usable_kinds(captures, kinds), "news-index-pages")
    pages = parsed.where(F.col("kind") == "news").select("url", "capture_id", *OVERVIEW_FIELDS.fieldNames())
    details = parsed.where(F.col("kind") == "instrument").select("url", "capture_id", *DETAIL_FIELDS.fieldNames())
    return pages, news_links_from(details_from(details))


def index_of(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(news index, overviews without pagination) from all captures."""
    return index_from(*index_pages(captures))


def index_from(pages: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(news index, overviews without pagination) from the tables of :func:`index_pages`,
    which several joins read."""
    overviews = instruments.join(pages.select(F.col("url").alias("overview_url"), "has_pagination",
                                              "pagination_hrefs"), "overview_url")
    links = page_links_of(overviews.select(F.col("overview_url").alias("url"), "pagination_hrefs"))
    listed = overviews.select("isin", "overview_url").distinct().join(
        links.select(F.col("page_url").alias("overview_url"), F.col("link_url").alias("page_url")).distinct(),
        "overview_url",
    )
    cards = cards_of(pages, empty_link=True).withColumnRenamed("pos", "card_pos")
    index = listed.join(cards, "page_url").select(*INDEX_SCHEMA.fieldNames())
    failed = overviews.join(links.select(F.col("page_url").alias("overview_url")).distinct(), "overview_url",
                            "left_anti").select("isin", "overview_url")
    return index, failed


def unpaginated_of(captures: DataFrame) -> DataFrame:
    pages, instruments = index_pages(captures)
    firsts = pages.where(F.col("url").rlike(r"/news/[^/?#]+$"))
    named = instruments.groupBy(F.col("overview_url").alias("url")).agg(
        F.min_by("isin", F.col("url")).alias("isin")
    )
    linked = page_links_of(firsts).select(F.col("page_url").alias("url")).distinct()
    out = firsts.join(named, "url").join(linked, "url", "left_anti")
    return out.select(F.col("url").alias("page_url"), "isin", F.size("cards").cast("int").alias("n_cards"))


def first_per_url_of(index: DataFrame) -> DataFrame:
    """One index row per article link: smallest ISIN, then page URL, then card."""
    rows = index.where(F.col("link_article") != "")
    order = F.struct("isin", "page_url", "card_pos")
    cols = ["isin", "page_url", "card_pos", "date", "title", "source", "kicker"]
    best = rows.groupBy("link_article").agg(
        F.min_by(F.struct(*cols), order).alias("r"), F.count_distinct("isin").alias("n_instruments")
    )
    return best.select("link_article", *[F.col("r")[c].alias(c) for c in cols], "n_instruments")


def assigned_isin(index: DataFrame) -> DataFrame:
    """The ISIN each article link is stored under: the smallest linking to it."""
    return index.where(F.col("link_article") != "").groupBy("link_article").agg(F.min("isin").alias("isin"))


# ------------------------------------------------------------------ queries
def _captures(spark, data_dir):
    ship_package(spark)
    return read_table(spark, data_dir, "page_captures")


def extract_news_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards_of(overview_pages(_captures(spark, data_dir))).select(
        "page_url", "pos", "date", "source", "kicker", "title", "link_article"
    )


def news_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_links_of(overview_pages(_captures(spark, data_dir)))


def unpaginated_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpaginated_of(_captures(spark, data_dir))


def build_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the news index, write it as a table, a CSV export in parts and the list of
    overviews without pagination; return the table read back."""
    out_dir = out_dir or fresh_dir(spark, "news-index")
    index, failed = index_of(_captures(spark, data_dir))
    index.write.mode("overwrite").parquet(f"{out_dir}/table")
    failed.write.mode("overwrite").parquet(f"{out_dir}/failed_links")
    table = spark.read.schema(INDEX_SCHEMA).parquet(f"{out_dir}/table")
    files.write_csv(table, f"{out_dir}/news_index.csv", single_file=False)
    return table


def news_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_index(spark, data_dir)


def news_index_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news index written as one CSV with header, read back unchanged."""
    index, _ = index_of(_captures(spark, data_dir))
    path = f"{fresh_dir(spark, 'news-index-export')}/news_index.csv"
    files.write_csv(index, path)
    return files.read_csv(spark, path, INDEX_SCHEMA)


def news_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    index, _ = index_of(_captures(spark, data_dir))
    day = F.try_to_date(F.col("date"), "dd.MM.yy")
    return index.groupBy("isin").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct(F.when(F.col("link_article") != "", F.col("link_article"))).alias("articles"),
        F.count_distinct("source").alias("sources"),
        F.max(day).alias("last_date"),
    )


def shared_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    index, _ = index_of(_captures(spark, data_dir))
    rows = index.where(F.col("link_article") != "")
    out = rows.groupBy("link_article").agg(F.array_sort(F.collect_set("isin")).alias("isins"))
    return out.where(F.size("isins") >= 2).select("link_article", "isins", F.col("isins")[0].alias("stored_under"))


def first_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    index, _ = index_of(_captures(spark, data_dir))
    return first_per_url_of(index)


def pending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index links not yet in the store, with their ISIN and whether a usable capture exists."""
    caps = _captures(spark, data_dir)
    index, _ = index_of(caps)
    store = read_table(spark, data_dir, "article_store").select("link_article")
    links = assigned_isin(index).join(store, "link_article", "left_anti")
    good = good_capture_urls(caps).select(F.col("url").alias("link_article"), F.lit(True).alias("has_capture"))
    out = links.join(good, "link_article", "left")
    return out.select("link_article", "isin", F.coalesce("has_capture", F.lit(False)).alias("has_capture"))
