"""Declared schemas of the input tables and a reader that applies them.

Declaring the schema avoids inference and keeps identifiers as strings.
Each table is one Parquet data set named ``<name>.parquet`` in a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
SCHEMAS: dict[str, T.StructType] = {
    "page_captures": T.StructType(
        [
            T.StructField("capture_id", T.LongType()),
            T.StructField("url", S),
            T.StructField("status", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("html", S),
        ]
    ),
    "instrument_snapshots": T.StructType(
        [T.StructField("snapshot_id", S), T.StructField("isin", S), T.StructField("stock", S)]
    ),
    "article_store": T.StructType(
        [
            T.StructField("link_article", S),
            T.StructField("isin", S),
            T.StructField("timestamp", S),
            T.StructField("headline", S),
            T.StructField("teaser", S),
            T.StructField("content_html", S),
        ]
    ),
    "daily_prices": T.StructType(
        [
            T.StructField("isin", S),
            T.StructField("date", T.DateType()),
            T.StructField("open", T.DoubleType()),
            T.StructField("high", T.DoubleType()),
            T.StructField("low", T.DoubleType()),
            T.StructField("close", T.DoubleType()),
            T.StructField("adj_close", T.DoubleType()),
            T.StructField("volume", T.LongType()),
        ]
    ),
    "trade_ticks": T.StructType(
        [
            T.StructField("tick_id", T.LongType()),
            T.StructField("isin", S),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("size", T.IntegerType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    ),
    "vendor_series": T.StructType(
        [T.StructField("code", S), T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType())]
    ),
    "cpi_export": T.StructType(
        [T.StructField("zeit", S), T.StructField("month_code", S), T.StructField("yoy_change_pct", S)]
    ),
}

ARTICLE_STORE_SCHEMA = SCHEMAS["article_store"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
