"""What the next crawl must request, and which requested pages yielded nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.operators import pages as pg
from kurswerk.operators.parsers import ARTICLE_FIELDS, DETAIL_FIELDS, LISTING_FIELDS
from kurswerk.operators.parsers import parse_article, parse_instrument, parse_listing
from kurswerk.plans import listings, news, snapshots
from kurswerk.session import fresh_dir, ship_package
from kurswerk.sources.tables import read_table

KINDS = ["listing", "instrument", "overview", "article"]


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wanted URL without a usable capture, once, under the first kind that wants it.

    Wanted are all pages of the listings, the page of each ISIN of the newest
    snapshot, the news overviews and their linked pages, and articles not stored yet.
    """
    ship_package(spark)
    captures = read_table(spark, data_dir, "page_captures")
    pages, instruments = news.index_pages(captures)
    index, _ = news.index_from(pages, instruments)
    stored = read_table(spark, data_dir, "article_store").select("link_article")
    # a link without an address would lead to the site's front page
    named = pages.withColumn("pagination_hrefs", F.transform("pagination_hrefs", lambda h: F.when(h != "", h)))
    wanted = [
        listings.listing_page_urls(spark, data_dir).select("url"),
        snapshots.detail_request_urls(spark, data_dir).select("url"),
        instruments.select("overview_url").union(news.page_links_of(named).select("link_url")),
        index.select("link_article").join(stored, "link_article", "left_anti"),
    ]
    urls = None
    for number, links in enumerate(wanted):
        rows = links.toDF("url").where(F.col("url") != "").select("url", F.lit(number).alias("kind"))
        urls = rows if urls is None else urls.union(rows)
    urls = urls.groupBy("url").agg(F.min("kind").alias("kind"))
    known = pg.resolve(captures).select("url", "attempts", "last_status", "needs_capture")
    plan = urls.join(known, "url", "left").where(F.coalesce("needs_capture", F.lit(True)))
    kind = F.array(*[F.lit(k) for k in KINDS])[F.col("kind")]
    return plan.select("url", kind.alias("kind"), F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status")


def failed_pages(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Requested pages that yielded nothing, with the reason; a failure followed by a good
    capture is none. The report is written to ``report_dir`` (a new folder by default)."""
    ship_package(spark)
    captures = read_table(spark, data_dir, "page_captures")
    # each parser fills those of the three fields that its pages have
    kinds = {
        "listing": (pg.LISTING_URL, parse_listing, _only(LISTING_FIELDS, "results_text")),
        "instrument": (pg.INSTRUMENT_URL, parse_instrument, _only(DETAIL_FIELDS, "headline")),
        "article": (pg.ARTICLE_URL, parse_article, _only(ARTICLE_FIELDS, "teaser")),
    }
    parsed = pg.parse_usable_kinds(captures, kinds).select("url", F.col("kind").alias("parsed_as"), "results_text", "headline", "teaser")
    lonely = news.unpaginated_of(captures).select(F.col("page_url").alias("url"), F.lit(True).alias("lonely"))
    pages = pg.resolve(captures).join(parsed, "url", "left").join(lonely, "url", "left")
    as_ = F.col("parsed_as")
    healthy = F.coalesce(F.contains("results_text", F.lit("Ergebnisse")), F.lit(False))
    reason = (
        F.when(F.col("chosen_capture_id").isNull(), "no_usable_capture")
        .when((as_ == "listing") & ~healthy, "no_results")
        .when(as_.isin("instrument", "article") & F.col("headline").isNull(), "no_headline")
        .when((as_ == "article") & F.col("teaser").isNull(), "no_teaser")
        .when(F.col("lonely"), "no_pagination")
    )
    report = pages.select(
        "url", pg.page_kind().alias("kind"), reason.alias("reason"), F.col("chosen_capture_id").alias("capture_id"), "attempts", "last_status"
    ).where("reason IS NOT NULL")
    report_dir = report_dir or fresh_dir(spark, "failed-pages")
    report.write.mode("overwrite").parquet(report_dir)
    return spark.read.schema(report.schema).parquet(report_dir)


def _only(fields, name: str):
    return type(fields)([fields[name]])
