"""Instrument listing snapshots: newest snapshot, history, cleaning, samples.

A snapshot is the set of listing rows stored by one crawl run, keyed by
``snapshot_id`` (its time as ``yyyyMMddTHHmmss``, so string order is time
order). Stages written by these jobs are partitioned by ``snapshot_id`` with
dynamic partition overwrite, so a rerun replaces only its own snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurswerk.functions.identifiers import request_url, snapshot_time
from kurswerk.functions.text import currency_code, repair_encoding, split_name_currency, strip_whitespace
from kurswerk.session import fresh_dir
from kurswerk.sources import files
from kurswerk.sources.tables import read_table

DETAIL_URL_TEMPLATE = "https://www.quotes-portal.test/suche?q=%s"

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("isin", T.StringType()),
        T.StructField("stock", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("currency_text", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)


def latest_of(snapshots: DataFrame) -> DataFrame:
    """Rows of the greatest ``snapshot_id``; raises when there is no snapshot.

    The newest id is a scalar subquery over the id column only; on a table
    partitioned by ``snapshot_id`` the filter prunes partitions.
    """
    newest = snapshots.select(F.max("snapshot_id").alias("m")).select(
        F.when(F.col("m").isNull(), F.raise_error(F.lit("no listing snapshot exists"))).otherwise(F.col("m"))
    )
    return snapshots.where(F.col("snapshot_id") == newest.scalar())


def clean_of(snapshots: DataFrame) -> DataFrame:
    """Name (line 1, untrimmed), currency text (line 2) and currency code."""
    name, currency_text = split_name_currency("stock")
    return snapshots.select(
        "snapshot_id", "isin", "stock",
        name.alias("name"),
        currency_text.alias("currency_text"),
        currency_code(currency_text).alias("currency"),
    )


def history_of(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: time, rows, distinct ISINs, and ISINs new or gone since the
    previous snapshot."""
    counts = snapshots.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("isin").alias("n_isins")
    )
    ids = counts.select("snapshot_id")
    order = Window.orderBy("snapshot_id")
    links = ids.select("snapshot_id", F.lead("snapshot_id").over(order).alias("next_id"))
    pairs = snapshots.select("snapshot_id", "isin").distinct()
    carried = pairs.join(links, "snapshot_id").where(F.col("next_id").isNotNull()).select(
        F.col("next_id").alias("snapshot_id"), "isin", F.lit(True).alias("in_prev")
    )
    both = pairs.withColumn("in_this", F.lit(True)).join(carried, ["snapshot_id", "isin"], "full")
    changes = both.groupBy("snapshot_id").agg(
        F.count_if(F.col("in_this") & F.col("in_prev").isNull()).alias("n_new"),
        F.count_if(F.col("in_prev") & F.col("in_this").isNull()).alias("n_gone"),
    )
    out = counts.join(changes, "snapshot_id", "left")
    return out.select(
        "snapshot_id",
        snapshot_time("snapshot_id").alias("snapshot_time"),
        "n_rows",
        "n_isins",
        F.coalesce("n_new", F.col("n_isins")).alias("n_new"),
        F.coalesce("n_gone", F.lit(0)).cast("bigint").alias("n_gone"),
    )


def changes_of(snapshots: DataFrame) -> DataFrame:
    """ISINs that entered or left each snapshot, as rows.

    One row per snapshot and distinct ISIN that is ``entered`` (absent from the
    snapshot with the next smaller id; every ISIN of the first snapshot) or
    ``left`` (present in that previous snapshot, absent from this one), with
    the previous snapshot id. Per snapshot the counts equal ``n_new`` and
    ``n_gone`` of :func:`history_of`. The snapshot-id table has one row per
    crawl run; Spark broadcasts it only while its measured size is small.
    """
    pairs = snapshots.select("snapshot_id", "isin").distinct()
    order = Window.orderBy("snapshot_id")
    links = pairs.select("snapshot_id").distinct().select(
        "snapshot_id",
        F.lag("snapshot_id").over(order).alias("previous_snapshot_id"),
        F.lead("snapshot_id").over(order).alias("__next"),
    )
    carried = pairs.join(links.select("snapshot_id", "__next"), "snapshot_id").where(
        F.col("__next").isNotNull()
    ).select(F.col("__next").alias("snapshot_id"), "isin", F.lit(True).alias("__in_prev"))
    both = pairs.withColumn("__in_this", F.lit(True)).join(carried, ["snapshot_id", "isin"], "full")
    change = F.when(F.col("__in_this") & F.col("__in_prev").isNull(), "entered").when(
        F.col("__in_prev") & F.col("__in_this").isNull(), "left"
    )
    out = both.select("snapshot_id", "isin", change.alias("change")).where(F.col("change").isNotNull())
    out = out.join(links.select("snapshot_id", "previous_snapshot_id"), "snapshot_id")
    return out.select("snapshot_id", "previous_snapshot_id", "isin", "change")


def listing_periods_of(snapshots: DataFrame) -> DataFrame:
    """From when until when each ISIN was listed under one name and currency.

    One row per ISIN and longest run of consecutive snapshots with the same repaired
    name and currency. ``until_snapshot`` is the first snapshot after the run, null if
    it is still going. Of several rows in a snapshot the smallest name counts, then the
    smallest currency. The numbering of snapshots sees one row per crawl run.
    """
    order = Window.orderBy("snapshot_id")
    runs = snapshots.select("snapshot_id").distinct().select(
        "snapshot_id", F.row_number().over(order).alias("number"), F.lead("snapshot_id").over(order).alias("next_id")
    )
    clean = clean_of(snapshots).select(
        "snapshot_id", "isin", strip_whitespace(repair_encoding("name")).alias("name"), F.upper("currency").alias("currency")
    )
    rank = F.struct(F.col("name").isNull(), "name", F.col("currency").isNull(), "currency")
    listed = clean.groupBy("isin", "snapshot_id").agg(F.min_by(F.struct("name", "currency"), rank).alias("as_"))
    listed = listed.join(runs, "snapshot_id")
    series = Window.partitionBy("isin").orderBy("number")
    goes_on = (F.lag("number").over(series) == F.col("number") - 1) & F.lag("as_").over(series).eqNullSafe(F.col("as_"))
    listed = listed.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    listed = listed.withColumn("run", F.sum("starts").over(series))
    periods = listed.groupBy("isin", "run").agg(
        F.min("snapshot_id").alias("from_snapshot"),
        F.max_by("next_id", "number").alias("until_snapshot"),
        F.first("as_").alias("as_"),
        F.count("*").alias("snapshots"),
    )
    return periods.select("isin", "from_snapshot", "until_snapshot", "as_.name", "as_.currency", "snapshots")


def sample_of(latest: DataFrame, n: int = 5, seed: str = "0") -> DataFrame:
    """A repeatable sample: one row per ISIN (smallest stock), ordered by
    ``md5(seed || isin)`` then ISIN, first ``n`` rows (a distributed top-k)."""
    per_isin = latest.groupBy("isin").agg(F.min("stock").alias("stock"))
    order = F.md5(F.concat(F.lit(seed), F.col("isin")))
    return per_isin.orderBy(order, "isin").limit(n)


# ------------------------------------------------------------------ queries
def _snapshots(spark, data_dir):
    return read_table(spark, data_dir, "instrument_snapshots")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_of(_snapshots(spark, data_dir))


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_of(_snapshots(spark, data_dir))


def instrument_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing periods of every instrument over all stored snapshots."""
    return listing_periods_of(_snapshots(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, the ISINs that entered or left since the previous one."""
    return changes_of(_snapshots(spark, data_dir))


def clean_instrument_snapshots(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Cleaned snapshot rows, written as a stage partitioned by snapshot and read back."""
    stage_dir = stage_dir or fresh_dir(spark, "instruments-clean")
    files.write_stage(clean_of(_snapshots(spark, data_dir)), stage_dir)
    return files.read_stage(spark, stage_dir, CLEAN_SCHEMA)


def currency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments and rows per snapshot and currency code (case-sensitive)."""
    return clean_of(_snapshots(spark, data_dir)).groupBy("snapshot_id", "currency").agg(
        F.count_distinct("isin").alias("instruments"), F.count(F.lit(1)).alias("rows")
    )


def sample_instruments(spark: SparkSession, data_dir: str, n: int = 5, seed: str = "0") -> DataFrame:
    return sample_of(latest_of(_snapshots(spark, data_dir)), n, seed)


def good_capture_urls(captures: DataFrame) -> DataFrame:
    """Distinct URLs having a status-200 capture with a body."""
    return captures.where((F.col("status") == 200) & F.col("html").isNotNull()).select("url").distinct()


def detail_request_urls(spark: SparkSession, data_dir: str, template: str = DETAIL_URL_TEMPLATE) -> DataFrame:
    """Instrument page URL of each ISIN of the newest snapshot, flagged when captured."""
    isins = latest_of(_snapshots(spark, data_dir)).select("isin").distinct()
    urls = isins.select("isin", request_url(template, "isin").alias("url"))
    good = good_capture_urls(read_table(spark, data_dir, "page_captures")).withColumn("captured", F.lit(True))
    out = urls.join(good, "url", "left")
    return out.select("isin", "url", F.coalesce("captured", F.lit(False)).alias("captured"))


# ------------------------------------------------------------------ reference SQL (DuckDB)
LATEST_SNAPSHOT_SQL = """
SELECT * FROM instrument_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM instrument_snapshots)
"""

SNAPSHOT_HISTORY_SQL = """
WITH ids AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev_id
             FROM (SELECT DISTINCT snapshot_id FROM instrument_snapshots)),
p AS (SELECT DISTINCT snapshot_id, isin FROM instrument_snapshots)
SELECT i.snapshot_id,
  try_strptime(i.snapshot_id, '%Y%m%dT%H%M%S') AS snapshot_time,
  (SELECT count(*) FROM instrument_snapshots s WHERE s.snapshot_id = i.snapshot_id) AS n_rows,
  (SELECT count(*) FROM p WHERE p.snapshot_id = i.snapshot_id) AS n_isins,
  (SELECT count(*) FROM p WHERE p.snapshot_id = i.snapshot_id
     AND p.isin NOT IN (SELECT isin FROM p q WHERE q.snapshot_id IS NOT DISTINCT FROM i.prev_id)) AS n_new,
  (SELECT count(*) FROM p q WHERE q.snapshot_id = i.prev_id
     AND q.isin NOT IN (SELECT isin FROM p WHERE p.snapshot_id = i.snapshot_id)) AS n_gone
FROM ids i
"""

SNAPSHOT_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT snapshot_id, isin FROM instrument_snapshots),
ids AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_snapshot_id
        FROM (SELECT DISTINCT snapshot_id FROM p))
SELECT i.snapshot_id, i.previous_snapshot_id, p.isin, 'entered' AS change
FROM ids i JOIN p ON p.snapshot_id = i.snapshot_id
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.snapshot_id = i.previous_snapshot_id AND q.isin = p.isin)
UNION ALL
SELECT i.snapshot_id, i.previous_snapshot_id, q.isin, 'left' AS change
FROM ids i JOIN p q ON q.snapshot_id = i.previous_snapshot_id
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.snapshot_id = i.snapshot_id AND p.isin = q.isin)
"""

CLEAN_INSTRUMENT_SNAPSHOTS_SQL = """
SELECT snapshot_id, isin, stock,
  split_part(stock, chr(10), 1) AS name,
  CASE WHEN strpos(stock, chr(10)) > 0 THEN split_part(stock, chr(10), 2) END AS currency_text,
  nullif(regexp_extract(CASE WHEN strpos(stock, chr(10)) > 0 THEN split_part(stock, chr(10), 2) END,
                        '[[:alnum:]_]+'), '') AS currency
FROM instrument_snapshots
"""

CURRENCY_BREAKDOWN_SQL = f"""
SELECT snapshot_id, currency, count(DISTINCT isin) AS instruments, count(*) AS rows
FROM ({CLEAN_INSTRUMENT_SNAPSHOTS_SQL}) GROUP BY snapshot_id, currency
"""

SAMPLE_INSTRUMENTS_SQL = f"""
SELECT isin, min(stock) AS stock FROM ({LATEST_SNAPSHOT_SQL}) GROUP BY isin
ORDER BY md5('0' || isin), isin LIMIT 5
"""

DETAIL_REQUEST_URLS_SQL = f"""
SELECT l.isin, 'https://www.quotes-portal.test/suche?q=' || l.isin AS url,
  EXISTS (SELECT 1 FROM page_captures c WHERE c.url = 'https://www.quotes-portal.test/suche?q=' || l.isin
          AND c.status = 200 AND c.html IS NOT NULL) AS captured
FROM (SELECT DISTINCT isin FROM ({LATEST_SNAPSHOT_SQL})) l
"""
