"""Instrument pages → details, identifier columns, enrichment and the master.

An instrument page (``.../suche?q=ISIN``) shows the instrument's name, a bar
of identifier badges (``ISIN …``, ``WKN …``, ``Symbol …``) and a link to its
news overview. Enrichment joins the newest cleaned snapshot to these details
on the ISIN *printed* on the page, which may differ from the one searched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.functions.identifiers import isin_is_valid, request_url
from kurswerk.functions.text import absolute_link, last_wins_map, repair_encoding, split_label_value
from kurswerk.operators import pages as pg
from kurswerk.operators.parsers import DETAIL_FIELDS, parse_instrument
from kurswerk.plans import snapshots as sn
from kurswerk.session import fresh_dir, ship_package
from kurswerk.sources import files
from kurswerk.sources.tables import read_table

ENRICHED_COLUMNS = ["snapshot_id", "isin", "name", "currency", "stock_name", "identifiers", "wkn", "symbol", "news_link"]


def searched_isin(url="url"):
    return F.regexp_extract(F.col(url), r"[?&]q=([^&#]*)", 1)


def details_of(captures: DataFrame) -> DataFrame:
    """One row per instrument page URL with its parsed details."""
    return details_from(pg.parse_usable(captures, pg.INSTRUMENT_URL, parse_instrument, DETAIL_FIELDS))


def details_from(pages: DataFrame) -> DataFrame:
    """Details of parsed instrument pages (``url`` and the fields of ``parse_instrument``)."""
    identifiers = last_wins_map(split_label_value("badges"))
    out = pages.select(
        "url",
        searched_isin().alias("searched_isin"),
        repair_encoding("headline").alias("stock_name"),
        "badges",
        identifiers.alias("identifiers"),
        F.when(F.col("news_href").isNotNull(), absolute_link(pg.site_base(), F.col("news_href"))).alias("news_link"),
        F.when(F.col("headline").isNull(), F.lit("no_headline")).alias("error"),
    )
    return out.select(
        "url", "searched_isin", "stock_name", "badges", "identifiers",
        F.col("identifiers")["ISIN"].alias("printed_isin"), "news_link", "error",
    )


def identifier_columns_of(details: DataFrame) -> DataFrame:
    ids = F.col("identifiers")
    known = F.array(*[F.lit(k) for k in ("ISIN", "WKN", "Symbol")])
    other = F.size(F.array_except(F.map_keys(ids), known))
    return details.select(
        "url",
        ids["ISIN"].alias("isin"),
        ids["WKN"].alias("wkn"),
        ids["Symbol"].alias("symbol"),
        other.cast("int").alias("other_labels"),
    )


def enrich(latest_clean: DataFrame, details: DataFrame, template: str = sn.DETAIL_URL_TEMPLATE) -> DataFrame:
    """Left join of snapshot rows to details on the printed ISIN.

    Only the detail pages of the snapshot's own ISINs are used (each looked up
    once); when several pages print the same ISIN, the smallest URL wins.
    """
    wanted = latest_clean.select(request_url(template, "isin").alias("url")).distinct()
    looked_up = details.join(wanted, "url", "left_semi").where(F.col("printed_isin").isNotNull())
    best = looked_up.groupBy(F.col("printed_isin").alias("isin")).agg(
        F.min_by(F.struct("stock_name", "identifiers", "news_link"), F.col("url")).alias("d")
    )
    out = latest_clean.join(best, "isin", "left")
    return out.select(
        "snapshot_id", "isin", "name", "currency",
        F.col("d.stock_name").alias("stock_name"),
        F.col("d.identifiers").alias("identifiers"),
        F.col("d.identifiers")["WKN"].alias("wkn"),
        F.col("d.identifiers")["Symbol"].alias("symbol"),
        F.col("d.news_link").alias("news_link"),
    )


def master_of(enriched: DataFrame) -> DataFrame:
    """One row per ISIN: smallest name, then smallest currency (nulls last)."""
    order = F.struct("name", F.col("currency").isNull(), "currency")
    cols = ["name", "currency", "stock_name", "wkn", "symbol", "news_link"]
    best = enriched.groupBy("isin").agg(F.min_by(F.struct(*cols), order).alias("r"))
    return best.select("isin", *[F.col("r")[c].alias(c) for c in cols], isin_is_valid("isin").alias("valid_isin"))


# ------------------------------------------------------------------ queries
def _captures(spark, data_dir):
    ship_package(spark)
    return read_table(spark, data_dir, "page_captures")


def extract_instrument_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return details_of(_captures(spark, data_dir))


def identifier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return identifier_columns_of(details_of(_captures(spark, data_dir)))


def isin_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    d = details_of(_captures(spark, data_dir))
    differs = F.col("printed_isin").isNull() | (F.col("printed_isin") != F.col("searched_isin"))
    return d.where(differs).select("url", "searched_isin", "printed_isin")


def _enriched(spark, data_dir, write_dir=None):
    latest = sn.latest_of(read_table(spark, data_dir, "instrument_snapshots"))
    clean = sn.clean_of(latest)
    enriched = enrich(clean, details_of(_captures(spark, data_dir)))
    if write_dir is not None:
        files.write_stage(latest, f"{write_dir}/raw")
        files.write_stage(clean, f"{write_dir}/clean")
        files.write_stage(enriched, f"{write_dir}/enriched")
        enriched = spark.read.parquet(f"{write_dir}/enriched").select(*ENRICHED_COLUMNS)
    return enriched


def enrich_latest_snapshot(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Newest cleaned snapshot with page details; the enriched stage is written
    partitioned by snapshot and read back."""
    stage_dir = stage_dir or fresh_dir(spark, "instruments")
    return _enriched(spark, data_dir, stage_dir)


def instrument_master(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """One row per ISIN of the newest snapshot with details and an ISIN check."""
    stage_dir = stage_dir or fresh_dir(spark, "instruments")
    return master_of(_enriched(spark, data_dir, stage_dir))
