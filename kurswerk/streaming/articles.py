"""Article ingestion as a stream over page captures: each link stored once ever.

Every micro-batch parses its usable article captures, keeps those with a
headline and a teaser (rejects are never stored, so a failed or broken
capture never blocks a later good one), picks per link the earliest capture
by ``fetched_at`` (ties: smaller ``capture_id``), and appends it unless the link
was in the store at start or an equal or earlier capture of it was emitted. So
files may arrive in any order: an earlier capture that comes late replaces the
later one when the emitted table is read. That table is the state: reprocessing
a batch after a failure or restart adds nothing. It is dealt into folders by link, as
are the stored links, and a batch reads only the folders of its own links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurswerk.functions.text import repair_encoding
from kurswerk.operators import pages as pg
from kurswerk.operators.parsers import ARTICLE_FIELDS, parse_article
from kurswerk.plans.articles import STORE_COLUMNS
from kurswerk.session import fresh_dir
from kurswerk.sources.files import path_exists, table_feed
from kurswerk.sources.links import append_by_link, in_buckets, read_by_link, table_by_link, touched_buckets
from kurswerk.sources.tables import ARTICLE_STORE_SCHEMA, SCHEMAS

EMITTED_SCHEMA = T.StructType(
    ARTICLE_STORE_SCHEMA.fields + [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("capture_id", T.LongType())]
)
STORED_SCHEMA = "link_article string"
ASSIGNED_SCHEMA = "link_article string, isin string"


def _capture() -> Column:
    """Orders captures: the earliest first, ties by the smaller id."""
    return F.struct("fetched_at", "capture_id")


def counting_captures(pages: DataFrame) -> DataFrame:
    """Usable article captures, parsed; ``error`` is null for those that yield
    a headline and a teaser."""
    p = pg.run_pass(pages, parse_article, ARTICLE_FIELDS, ["url", "capture_id", "fetched_at"])
    error = F.when(F.col("headline").isNull(), "no_headline").when(F.col("teaser").isNull(), "no_teaser")
    return p.select(
        "url", "capture_id", "fetched_at", "timestamp", "content_html",
        repair_encoding("headline").alias("headline"),
        repair_encoding("teaser").alias("teaser"),
        error.alias("error"),
    )


def ingest_batch(batch: DataFrame, store: DataFrame, assigned: DataFrame, emitted_path: str) -> None:
    """One micro-batch: append the earliest counting capture of each link that
    is not stored, unless one as early was emitted before. ``store`` has the
    ``link_article`` of stored articles and ``assigned`` the ``isin`` of each link; of
    tables by link only the folders that the batch needs are read.

    Known captures are removed on narrow columns first, so only pages that may
    be emitted are fetched by ``capture_id`` and parsed.
    """
    spark = batch.sparkSession
    articles = batch.where(pg.is_kind(pg.ARTICLE_URL))
    buckets = touched_buckets(articles, "url")
    store = in_buckets(store, buckets).select("link_article")
    done = read_by_link(spark, emitted_path, "link_article string, fetched_at timestamp_ntz, capture_id bigint", buckets)
    done = done.groupBy(F.col("link_article").alias("url")).agg(F.min(_capture()).alias("seen"))
    pages = pg.usable(articles)
    keys = pages.select("url", "capture_id", "fetched_at").join(store.toDF("url"), "url", "left_anti")
    keys = keys.join(done, "url", "left").where(F.col("seen").isNull() | (_capture() < F.col("seen"))).select("capture_id")
    ok = counting_captures(pages.join(keys, "capture_id", "left_semi")).where(F.col("error").isNull())
    first = ok.groupBy("url").agg(
        F.min_by(F.struct("timestamp", "headline", "teaser", "content_html", "fetched_at", "capture_id"), _capture()).alias("a")
    )
    rows = first.select(F.col("url").alias("link_article"), "a.*")
    append_by_link(rows.join(in_buckets(assigned, buckets), "link_article", "left").select(*EMITTED_SCHEMA.fieldNames()), emitted_path)


def capture_feed(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["page_captures"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", glob)
        .parquet(folder)
    )


def run_ingest_stream(feed: DataFrame, store: DataFrame, assigned: DataFrame, emitted_path: str, checkpoint: str):
    """Run the ingestion stream over all available captures.

    ``store`` has the ``link_article`` of stored articles, ``assigned`` the ``isin`` of each link.
    """
    known = fresh_dir(feed.sparkSession, "article-stream-links")
    append_by_link(store.select("link_article"), f"{known}/stored")
    append_by_link(assigned.select("link_article", "isin"), f"{known}/assigned")

    def each(batch: DataFrame, batch_id: int) -> None:
        stored = table_by_link(batch.sparkSession, f"{known}/stored", STORED_SCHEMA)
        ingest_batch(batch, stored, table_by_link(batch.sparkSession, f"{known}/assigned", ASSIGNED_SCHEMA), emitted_path)

    query = (
        feed.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_emitted(spark: SparkSession, emitted_path: str) -> DataFrame:
    """One row per emitted link, from its earliest capture."""
    if not path_exists(spark, emitted_path):
        return spark.createDataFrame([], ARTICLE_STORE_SCHEMA)
    emitted = spark.read.schema(EMITTED_SCHEMA).parquet(emitted_path)
    return emitted.groupBy("link_article").agg(F.min_by(F.struct(*STORE_COLUMNS), _capture()).alias("row")).select("row.*")


def article_ingest_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the captures, storing each article link once ever; returns the
    emitted rows after all captures have been read."""
    from kurswerk.plans import news as nw
    from kurswerk.session import ship_package
    from kurswerk.sources.tables import read_table

    ship_package(spark)
    work_dir = work_dir or fresh_dir(spark, "article-stream")
    captures = read_table(spark, data_dir, "page_captures")
    index, _ = nw.index_of(captures)
    assigned = nw.assigned_isin(index)
    store = read_table(spark, data_dir, "article_store").select("link_article")
    run_ingest_stream(
        table_feed(spark, data_dir, "page_captures"),
        store, assigned, f"{work_dir}/emitted", f"{work_dir}/checkpoint",
    )
    return read_emitted(spark, f"{work_dir}/emitted")
