"""File scans and sinks: snapshot CSVs, statistics exports, JSON stores, saved pages.

Snapshots are CSV files named ``<snapshot_id>_xetra.csv``, or folders of that name
when Spark wrote one alone; reading by the pattern ``*_xetra.csv`` selects both. The
file name is kept as lineage through ``_metadata.file_path``.

CSV writes keep fields byte for byte: fields are quoted when needed with ``"``
escaped by doubling, leading and trailing spaces are not trimmed (Spark trims
on write by default), and empty strings stay distinct from nulls.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurswerk.functions.identifiers import snapshot_id_from_path
from kurswerk.session import materialize
from kurswerk.sources.tables import ARTICLE_STORE_SCHEMA, SCHEMAS, table_path

# Stands for a quoted empty field while reading; nulls are written unquoted.
_EMPTY_MARK = "\u0001"
CSV_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": _EMPTY_MARK,
}
SNAPSHOT_CSV_SCHEMA = T.StructType([T.StructField("isin", T.StringType()), T.StructField("stock", T.StringType())])
STATISTICS_COLUMNS = {
    "Zeit": "zeit",
    "2_Auspraegung_Code": "month_code",
    "CH0004__Veraenderung_zum_Vorjahresmonat__in_(%)": "yoy_change_pct",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_feed(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """A table as a stream of its files: the part files of a folder, or the one file it is.

    A batch takes as many files as ``batch_bytes`` allows, and at least one, so their number
    grows with the data and not with the files that it came in.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if is_folder(spark, path):
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


# ------------------------------------------------------------------ CSV
def write_csv(df: DataFrame, path: str, single_file: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header, overwriting ``path``.

    ``single_file`` writes one part file (for small exports meant to be
    handed on as one file); large outputs should pass ``False``. The rows are
    moved to one partition by a shuffle rather than ``coalesce(1)``, which
    would pull the computation before it into a single task as well.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def _restore_empty(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read CSV written by :func:`write_csv`: multi-line fields, quotes, spaces,
    and empty strings versus nulls all come back as written."""
    opts = CSV_READ_OPTIONS | options
    return _restore_empty(spark.read.schema(schema).options(**opts).csv(path))


def export_csv(df: DataFrame, path: str, index_by: str | None = None, index_col: str = "row_index") -> None:
    """CSV export; with ``index_by`` a 0-based row index in that order comes first."""
    if index_by is not None:
        df = with_row_index(df, index_by, index_col)
    write_csv(df, path)


def with_row_index(df: DataFrame, order_by: str, name: str = "row_index") -> DataFrame:
    """0-based row numbers in ``order_by`` order (``order_by`` should be unique).

    Rows are range-partitioned and sorted within each partition, where
    ``monotonically_increasing_id`` gives each row its position; partition
    offsets come from a tiny table of per-partition counts, so no single task
    sees all rows and no second shuffle is needed.
    """
    ranged = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    # ranges come from a sample, so the positions are written once: counts and rows must see the same ranges
    mid = F.monotonically_increasing_id()
    with_pos = ranged.withColumn("__mid", mid).select(
        "*",
        F.shiftright("__mid", 33).alias("__pid"),
        (F.col("__mid") - F.shiftleft(F.shiftright("__mid", 33), 33)).alias("__pos"),
    )
    with_pos = materialize(with_pos, "positions")
    counts = with_pos.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = with_pos.join(F.broadcast(offsets), "__pid")
    return out.select((F.col("__off") + F.col("__pos")).cast("bigint").alias(name), *df.columns)


# ------------------------------------------------------------------ snapshots
def write_snapshot_csv(df: DataFrame, folder: str, snapshot_id: str, suffix: str = "_xetra.csv") -> str:
    """Write one snapshot (``isin, stock``) as ``<folder>/<snapshot_id><suffix>``."""
    path = f"{folder.rstrip('/')}/{snapshot_id}{suffix}"
    write_csv(df.select("isin", "stock"), path)
    return path


def read_snapshot_csvs(spark: SparkSession, folder: str, pattern: str = "*_xetra.csv") -> DataFrame:
    """All snapshot files matching ``pattern``; ``snapshot_id`` comes from the name."""
    df = read_csv(spark, f"{folder.rstrip('/')}/{pattern}", SNAPSHOT_CSV_SCHEMA)
    return df.select(snapshot_id_from_path(F.col("_metadata.file_path")).alias("snapshot_id"), "isin", "stock")


def write_snapshot_csvs(df: DataFrame, folder: str, suffix: str = "_xetra.csv") -> list[str]:
    """Write every snapshot of ``df`` as one CSV file named ``<snapshot_id><suffix>``; returns the paths.

    One job writes all of them to a hidden folder beside, from which they are moved to their
    names. Only the distinct snapshot ids (one per crawl run) reach the driver. A snapshot that
    was written before is an error, and is left as it is.
    """
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    ids = sorted(r[0] for r in df.select("snapshot_id").distinct().dropna().collect())
    paths = [f"{folder.rstrip('/')}/{i}{suffix}" for i in ids]
    if taken := [p for p in paths if path_exists(spark, p)]:
        raise FileExistsError(f"snapshots already written: {taken}")
    numbers = spark.createDataFrame(list(enumerate(ids)), "number int, snapshot_id string")
    staged = f"{folder.rstrip('/')}/.snapshots-{uuid.uuid4().hex}"
    rows = df.join(numbers, "snapshot_id").select("isin", "stock", "number").repartition("number")
    rows.write.partitionBy("number").options(**CSV_WRITE_OPTIONS).csv(staged)
    fs = hadoop.Path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for number, path in enumerate(paths):
        [part] = fs.globStatus(hadoop.Path(f"{staged}/number={number}/part-*"))
        if not fs.rename(part.getPath(), hadoop.Path(path)):
            raise OSError(f"could not move a snapshot to {path}")
    fs.delete(hadoop.Path(staged), True)
    return paths


def write_stage(df: DataFrame, folder: str, partition_col: str = "snapshot_id") -> None:
    """Write a pipeline stage partitioned by snapshot; rewriting a snapshot
    replaces only that snapshot's partition."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(folder)
    )


def read_stage(spark: SparkSession, folder: str, schema: T.StructType, partition_col: str = "snapshot_id") -> DataFrame:
    """Read a stage written by :func:`write_stage`, partition column kept as a string."""
    df = spark.read.schema(schema).parquet(folder)
    return df.select(*[c for c in schema.fieldNames()])


# ------------------------------------------------------------------ statistics export
def read_statistics_csv(spark: SparkSession, path: str, columns: dict[str, str] = STATISTICS_COLUMNS,
                        encoding: str = "ISO-8859-1", sep: str = ";") -> DataFrame:
    """A Latin-1, semicolon-separated statistics export, every field as text."""
    schema = T.StructType([T.StructField(k, T.StringType()) for k in columns])
    df = spark.read.schema(schema).option("header", True).option("sep", sep).option("encoding", encoding).csv(path)
    return df.select(*[F.col(f"`{k}`").alias(v) for k, v in columns.items()])


# ------------------------------------------------------------------ JSON article store
def read_article_store(spark: SparkSession, path: str, schema: T.StructType = ARTICLE_STORE_SCHEMA) -> DataFrame:
    """The JSON Lines store; a store that does not exist yet reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def append_articles(df: DataFrame, path: str) -> None:
    """Append records to the JSON Lines store, creating it if absent."""
    df.write.mode("append").json(path)


# ------------------------------------------------------------------ saved pages
SCANS_PER_TASK = 32


@F.pandas_udf(T.StringType())
def _decode_pages(content: pd.Series, charset: pd.Series) -> pd.Series:
    return pd.Series([None if b is None else bytes(b).decode(cs, errors="replace") for b, cs in zip(content, charset)])


def read_saved_pages(spark: SparkSession, folder: str, charsets: dict[str, str] | None = None,
                     default_charset: str = "utf-8", glob: str = "*.html", subfolders: bool = False) -> DataFrame:
    """A folder of saved HTML files → ``pages(url, status, html)``, one row per file.

    ``charsets`` maps file-name patterns (SQL ``LIKE``) to a charset; the first
    matching pattern wins, others use ``default_charset``. ``url`` is the file name and ``status`` is 200, as a saved
    page is a successful capture. Decoding runs in a vectorised UDF because
    Spark's ``decode`` accepts only a few charsets (not windows-1252). With ``subfolders``
    files below the folder are read too; many files are listed faster when dealt into some.

    Spark plans a task for about every 32 small files; these are joined to tasks of
    up to ``SCANS_PER_TASK`` times as many, as long as every core has one.
    """
    from kurswerk.session import ship_package

    ship_package(spark)
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", subfolders).load(folder)
    raw = raw.select("path", "content")
    scans = raw.rdd.getNumPartitions()
    raw = raw.coalesce(max(1, scans // SCANS_PER_TASK, min(scans, spark.sparkContext.defaultParallelism)))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    charset = F.lit(default_charset)
    for pattern, cs in reversed(list((charsets or {}).items())):
        charset = F.when(name.like(pattern), F.lit(cs)).otherwise(charset)
    return raw.select(
        name.alias("url"),
        F.lit(200).alias("status"),
        _decode_pages(F.col("content"), charset).alias("html"),
    )
