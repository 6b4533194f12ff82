"""The enriched instrument list as the wide CSV file that users receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurswerk.plans import instruments, snapshots
from kurswerk.session import fresh_dir, materialize
from kurswerk.sources import files
from kurswerk.sources.tables import read_table

FIXED = ["ISIN", "STOCK", "CURRENCY", "stock_name", "news_link"]


def write_wide_csv(enriched: DataFrame, path: str) -> list[str]:
    """Write enriched instruments with a column for every badge label that occurs; returns the columns.

    Labels are distinct exactly as written, so two may differ in case only. Spark's column names
    can't, so columns are numbered and their names are the first line of the one file.
    """
    labels = enriched.select(F.explode(F.map_keys("identifiers")).alias("label")).distinct()
    labels = sorted(r.label for r in labels.where(F.col("label") != "").collect() if r.label not in FIXED)
    columns = [*FIXED[:4], *labels, FIXED[4]]
    badges = [F.col("identifiers")[label] for label in labels]
    values = ["isin", "name", "currency", "stock_name", *badges, "news_link"]
    spark = enriched.sparkSession
    names = [f"c{i}" for i in range(len(columns))]
    rows = enriched.select(F.lit(1).alias("line"), *[(F.col(v) if isinstance(v, str) else v).alias(n) for n, v in zip(names, values, strict=True)])
    header = spark.range(1).select(F.lit(0).alias("line"), *[F.lit(c).alias(n) for n, c in zip(names, columns, strict=True)])
    lines = header.union(rows).repartition(1).sortWithinPartitions("line").drop("line")
    lines.write.mode("overwrite").options(**files.CSV_WRITE_OPTIONS | {"header": False}).csv(path)
    return columns


def column_summary(written: DataFrame, columns: list[str]) -> DataFrame:
    """Per column of the file how many rows have a value, and how many different ones."""
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"c{i}").alias("value")) for i in range(len(columns))])
    known = written.select(F.inline(cells)).where("value <> ''").groupBy("position")
    known = known.agg(F.count("*").alias("filled"), F.count_distinct("value").alias("distinct_values"))
    named = written.sparkSession.createDataFrame(list(enumerate(columns)), "position int, column_name string")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("filled", "distinct_values")]
    return named.join(known, "position", "left").select("column_name", "position", *numbers)


def enriched_snapshot_export(
    spark: SparkSession, data_dir: str, num_stocks: int | None = None, seed: str = "0", folder: str | None = None
) -> DataFrame:
    """Write the newest snapshot with page details to ``folder`` and sum up the file's columns.

    The file is named after the snapshot. With ``num_stocks`` only a repeatable sample is exported, to a
    file of its own.
    """
    folder = folder or fresh_dir(spark, "enriched-export")
    enriched = instruments.enrich_latest_snapshot(spark, data_dir)
    name = "enriched"
    if num_stocks is not None:
        latest = snapshots.latest_of(read_table(spark, data_dir, "instrument_snapshots"))
        enriched = materialize(enriched.join(snapshots.sample_of(latest, num_stocks, seed), "isin", "left_semi"), "export-sample")
        name = f"sample-{num_stocks}-{seed}"
    snapshot = enriched.agg(F.max("snapshot_id")).first()[0]
    path = f"{folder}/{snapshot}_{name}.csv"
    columns = write_wide_csv(enriched, path)
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(columns))])
    return column_summary(files.read_csv(spark, path, schema), columns)
