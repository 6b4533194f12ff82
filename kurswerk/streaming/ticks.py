"""Trade feed as a stream: each report landed once, daily closes kept current.

Both jobs run one ``foreachBatch`` function per micro-batch with a checkpoint:

* **Landing** keeps each ``tick_id`` once. The landed table is partitioned by
  trade date; a batch is anti-joined with the landed partitions of the dates
  it touches, so the state lives in the table rather than in an ever-growing
  state store, and reprocessing a batch after a failure adds nothing.
* **Daily closes** never look back at earlier reports. Spark's state store
  remembers which ``tick_id`` it has seen, and each batch adds one small row per
  instrument and day it touches: its last trade and its sums. Such rows add up in
  any order, so late reports still change their day, resent ones change nothing,
  and a batch costs the same however long the day has been. A batch repeated
  after a failure overwrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurswerk.plans.ticks import LATE_AFTER_SECONDS, delay_seconds
from kurswerk.sources.files import path_exists, table_feed
from kurswerk.sources.tables import SCHEMAS

LANDED_SCHEMA = T.StructType(
    SCHEMAS["trade_ticks"].fields + [T.StructField("late", T.BooleanType()), T.StructField("date", T.DateType())]
)
CLOSE_SCHEMA = "isin string, date date, last struct<ts:timestamp_ntz,tick_id:bigint,price:double>, reports bigint, volume bigint"


def _dates_of(batch: DataFrame) -> list:
    return [r[0] for r in batch.select("date").distinct().collect()]


def land_batch(batch: DataFrame, landed_path: str, late_after: int = LATE_AFTER_SECONDS) -> list:
    """Append the batch's reports not landed yet; returns the trade dates touched."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["tick_id"]).withColumn("late", delay_seconds() > late_after)
    rows = rows.withColumn("date", F.to_date("ts")).select(*LANDED_SCHEMA.fieldNames())
    # resends repeat the whole row, so the raw batch touches the same dates;
    # reading them there avoids running the dedup shuffle twice
    dates = _dates_of(batch.select(F.to_date("ts").alias("date")))
    if not dates:
        return []
    if path_exists(spark, landed_path):
        seen = spark.read.schema(LANDED_SCHEMA).parquet(landed_path).where(F.col("date").isin(dates))
        rows = rows.join(seen.select("date", "tick_id"), ["date", "tick_id"], "left_anti")
    # a date's reports come together first, or every task would write a file for every date
    rows.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(landed_path)
    return dates


def partial_closes(reports: DataFrame) -> DataFrame:
    """Per instrument and day the last trade with a price, and how many reports of what size there are."""
    trade = F.when(F.col("price").isNotNull(), F.struct("ts", "tick_id", "price"))
    return reports.groupBy("isin", F.to_date("ts").alias("date")).agg(
        F.max(trade).alias("last"), F.count("*").alias("reports"), F.sum("size").alias("volume")
    )


def run_daily_close(feed: DataFrame, close_path: str, checkpoint: str, resent_within: str | None = None):
    """Add all available reports of the feed to the closes at ``close_path``; returns the finished query.

    Every ``tick_id`` is remembered for good, or only as long as a resend may take
    (``resent_within``, like ``7 days`` of trading time), which bounds the state.
    """
    if resent_within is None:
        new = feed.dropDuplicates(["tick_id"])
    else:
        timed = feed.withColumn("event_time", F.col("ts").cast("timestamp")).withWatermark("event_time", resent_within)
        new = timed.dropDuplicatesWithinWatermark(["tick_id"])

    def each(batch: DataFrame, batch_id: int) -> None:
        partial_closes(batch).write.mode("overwrite").parquet(f"{close_path}/batch={batch_id}")

    query = new.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def trade_feed(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """The trade feed: Parquet files landing in ``folder`` (matching ``glob``), read
    as a stream in arrival order."""
    return (
        spark.readStream.schema(SCHEMAS["trade_ticks"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", glob)
        .parquet(folder)
    )


def run_landing(feed: DataFrame, landed_path: str, checkpoint: str, close_path: str | None = None):
    """Run the landing stream over all available input, and then that of the daily
    closes if ``close_path`` is given; returns the finished landing query."""

    def each(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, landed_path)

    query = (
        feed.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if close_path is not None:
        run_daily_close(feed, close_path, f"{checkpoint}-close")
    return query


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    cols = [c for c in LANDED_SCHEMA.fieldNames() if c != "date"]
    return spark.read.schema(LANDED_SCHEMA).parquet(landed_path).select(*cols)


def read_daily_close(spark: SparkSession, close_path: str) -> DataFrame:
    """One row per instrument and day with reports. Days without any price saw no trade."""
    parts = spark.read.schema(CLOSE_SCHEMA).parquet(close_path)
    days = parts.groupBy("isin", "date").agg(F.max("last").alias("last"), F.sum("reports").alias("trades"), F.sum("volume").alias("volume"))
    traded = F.col("last").isNotNull()
    return days.select("isin", "date", F.col("last.price").alias("close"), *[F.when(traded, F.col(c)).otherwise(0).alias(c) for c in ("trades", "volume")])


def tick_stream_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the trade feed, each report once; returns the landed table."""
    from kurswerk.session import fresh_dir

    work_dir = work_dir or fresh_dir(spark, "tick-stream")
    run_landing(table_feed(spark, data_dir, "trade_ticks"), f"{work_dir}/landed", f"{work_dir}/checkpoint")
    return read_landed(spark, f"{work_dir}/landed")


def tick_stream_daily_close(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily closes maintained from the trade feed; returns the close table."""
    from kurswerk.session import fresh_dir, state_session

    work_dir = work_dir or fresh_dir(spark, "tick-stream")
    feed = table_feed(state_session(spark), data_dir, "trade_ticks")  # as many states as there are reports
    run_daily_close(feed, f"{work_dir}/daily_close", f"{work_dir}/checkpoint")
    return read_daily_close(spark, f"{work_dir}/daily_close")


# ------------------------------------------------------------------ reference SQL (DuckDB)
TICK_STREAM_DEDUP_SQL = """
SELECT DISTINCT tick_id, isin, ts, price, size, received_at,
  (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60 AS late
FROM trade_ticks
"""

TICK_STREAM_DAILY_CLOSE_SQL = """
SELECT isin, CAST(ts AS DATE) AS date,
  arg_max(price, (ts, tick_id)) FILTER (WHERE price IS NOT NULL) AS close,
  CASE WHEN count(price) > 0 THEN count(*) ELSE 0 END AS trades,
  CASE WHEN count(price) > 0 THEN sum(size) ELSE 0 END AS volume
FROM (SELECT DISTINCT * FROM trade_ticks) GROUP BY isin, CAST(ts AS DATE)
"""
