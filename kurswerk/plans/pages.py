"""Capture bookkeeping: which URL has a usable capture and how captures fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.operators import pages as pg
from kurswerk.sources.tables import read_table


def resolve_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per URL: the chosen capture, attempts, last status, and whether
    the URL still needs capturing."""
    return pg.resolve(read_table(spark, data_dir, "page_captures"))


def status_report_of(captures: DataFrame) -> DataFrame:
    """Per status: captures, distinct URLs, captures with a body, and URLs that
    also have a usable capture.

    Captures are first grouped per URL (small structs, partial aggregation),
    so the URL-level facts need no join; the per-status totals are then a
    second aggregate over one row per URL and status.
    """
    slim = captures.select("url", "status", F.col("html").isNotNull().alias("h"))
    good = (F.col("status") == 200) & F.col("h")
    per_url = slim.groupBy("url", "status").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("h").alias("nh"), F.max(good).alias("good_here")
    )
    per_url = per_url.groupBy("url").agg(
        F.collect_list(F.struct("status", "n", "nh")).alias("s"), F.max("good_here").alias("good")
    )
    rows = per_url.select("url", "good", F.inline("s"))
    return rows.groupBy("status").agg(
        F.sum("n").alias("captures"),
        F.count(F.lit(1)).alias("urls"),
        F.sum("nh").alias("with_html"),
        F.count_if("good").alias("recovered_urls"),
    )


def successful_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_report_of(read_table(spark, data_dir, "page_captures"))


RESOLVE_PAGES_SQL = """
SELECT url,
  arg_max(capture_id, (fetched_at, capture_id)) FILTER (WHERE status = 200 AND html IS NOT NULL) AS chosen_capture_id,
  count(*) AS attempts,
  arg_max(status, (fetched_at, capture_id)) AS last_status,
  arg_max(capture_id, (fetched_at, capture_id)) FILTER (WHERE status = 200 AND html IS NOT NULL) IS NULL AS needs_capture
FROM page_captures GROUP BY url
"""

SUCCESSFUL_PAGES_SQL = """
WITH good AS (SELECT DISTINCT url FROM page_captures WHERE status = 200 AND html IS NOT NULL)
SELECT status, count(*) AS captures, count(DISTINCT url) AS urls, count(html) AS with_html,
  count(DISTINCT url) FILTER (WHERE url IN (SELECT url FROM good)) AS recovered_urls
FROM page_captures GROUP BY status
"""
