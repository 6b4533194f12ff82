"""One stored table of everything read from captured pages; each capture is parsed once ever.

A run parses only captures whose id the table doesn't hold yet and appends one row for
each, pages without any record included. Stored are the raw fields of the page's kind, so
jobs that parse pages can start from ``pages_of`` instead; ``records_of`` turns them
into uniform records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurswerk.functions.text import absolute_link, last_token, last_wins_map, repair_encoding, split_label_value, strip_whitespace
from kurswerk.operators import pages as pg
from kurswerk.operators import parsers as ps
from kurswerk.plans.articles import body_text_of
from kurswerk.plans.news import CARD_TEXT
from kurswerk.session import fresh_dir, materialize, ship_package
from kurswerk.sources.files import path_exists
from kurswerk.sources.tables import read_table

KINDS = {
    "listing": (ps.parse_listing, ps.LISTING_FIELDS),
    "instrument": (ps.parse_instrument, ps.DETAIL_FIELDS),
    "overview": (ps.parse_news_overview, ps.OVERVIEW_FIELDS),
    "article": (ps.parse_article, ps.ARTICLE_FIELDS),
    "profile": (ps.parse_profile, ps.PROFILE_FIELDS),
}
_CAPTURE = ["capture_id", "url", "fetched_at", "kind"]
# kinds share fields of one name and type
_FIELDS = T.StructType(list({f.name: f for _, fields in KINDS.values() for f in fields}.values()))


def take_in(captures: DataFrame, store: str) -> None:
    """Parse the usable captures that ``store`` doesn't hold yet and append them.

    The write appears as a whole; after a stop before it, the next run parses the same captures.
    """
    spark = captures.sparkSession
    ship_package(spark)
    new = pg.spread(pg.usable(captures).withColumn("kind", pg.page_kind()).where("kind <> 'other'").select(*_CAPTURE, "html"))
    if path_exists(spark, store):
        # the list of new captures is written, so Spark knows its size: if small, it goes to every task and no page is shuffled
        known = spark.read.parquet(store).select("capture_id")
        ids = materialize(new.select("capture_id").join(known, "capture_id", "left_anti"), "new-captures")
        if ids.isEmpty():
            return
        new = new.join(ids, "capture_id", "left_semi").select(*_CAPTURE, "html")
    parsed = pg.run_pass(new, {kind: parse for kind, (parse, _) in KINDS.items()}, _FIELDS, _CAPTURE, by="kind")
    # a capture delivered twice is one capture
    parsed.dropDuplicates(["capture_id"]).write.mode("append").parquet(store)


def pages_of(stored: DataFrame, kind: str) -> DataFrame:
    """The latest capture of each page of a kind, with the fields of its parser."""
    fields = KINDS[kind][1].fieldNames()
    latest = stored.where(F.col("kind") == kind).groupBy("url").agg(F.max_by(F.struct("capture_id", *fields), pg.latest_order()).alias("page"))
    return latest.select("url", "page.*")


def _record(**values: Column) -> Column:
    pairs = [part for name, value in values.items() for part in (F.lit(name), value)]
    return F.map_filter(F.create_map(*pairs), lambda _, value: value.isNotNull())


def _card(card: Column) -> Column:
    texts = {name: repair_encoding(card[name]) for name in CARD_TEXT}
    return _record(**texts, link_article=absolute_link(pg.site_base(), card["href"]))


def records_of(stored: DataFrame) -> DataFrame:
    """One row per record of each capture: a listed item, a news card, or the instrument, article or profile shown."""
    link = F.when(F.col("news_href").isNotNull(), absolute_link(pg.site_base(), F.col("news_href")))
    error = F.when(F.col("headline").isNull(), "no_headline").when(F.col("teaser").isNull(), "no_teaser")
    printed = last_wins_map(split_label_value("badges"))["ISIN"]
    headline = repair_encoding("headline")
    records = {
        "listing": F.transform("items", lambda item: _record(isin=last_token(item["p"]), stock=strip_whitespace(item["h4"]))),
        "instrument": F.array(_record(stock_name=headline, printed_isin=printed, news_link=link)),
        "overview": F.transform("cards", _card),
        "article": F.array(
            _record(headline=headline, teaser=repair_encoding("teaser"), timestamp=F.col("timestamp"), body_text=body_text_of("body_text"), error=error)
        ),
        "profile": F.array(_record(**{name: F.col(name) for name in ("name", "type", "wkn", "isin", "description")})),
    }
    found = None
    for kind, record in records.items():
        own = stored.where(F.col("kind") == kind).select(*_CAPTURE, F.posexplode(record).alias("pos", "fields"))
        found = own if found is None else found.union(own)
    return found


def parsed_pages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Everything read from the captured pages, after taking in those that are new to ``store``."""
    store = store or f"{fresh_dir(spark, 'parsed-pages')}/pages"
    take_in(read_table(spark, data_dir, "page_captures"), store)
    return records_of(spark.read.parquet(store))
