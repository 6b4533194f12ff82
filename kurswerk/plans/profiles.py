"""Broker profile pages → structured profiles, facts, themes and index memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.functions.text import last_wins_map
from kurswerk.operators import pages as pg
from kurswerk.operators.parsers import PROFILE_FIELDS, parse_profile
from kurswerk.session import materialize, ship_package
from kurswerk.sources.tables import read_table


def profiles_of(captures: DataFrame) -> DataFrame:
    p = pg.parse_usable(captures, pg.PROFILE_URL, parse_profile, PROFILE_FIELDS)
    return p.select(
        "url", "title", "name", "type", "wkn", "isin",
        last_wins_map("fact_rows").alias("facts"),
        "description",
        F.coalesce("trends", F.array().cast("array<string>")).alias("trends"),
        F.coalesce("indexes", F.array().cast("array<string>")).alias("indexes"),
    )


def memberships_of(profiles: DataFrame) -> DataFrame:
    """One row per profile and listed index, with the index's member count."""
    rows = profiles.select("url", "isin", F.posexplode("indexes").alias("pos", "index_name"))
    members = rows.where(F.col("isin").isNotNull()).groupBy("index_name").agg(
        F.count_distinct("isin").alias("members")
    )
    out = rows.join(members, "index_name", "left")
    return out.select(
        "url", "isin", F.col("pos").cast("int").alias("pos"), "index_name",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
    )


def facts_long_of(profiles: DataFrame) -> DataFrame:
    return profiles.select("url", F.explode("facts").alias("fact_key", "fact_value"))


def theme_counts_of(profiles: DataFrame) -> DataFrame:
    rows = profiles.select("url", "isin", F.explode("trends").alias("theme"))
    return rows.groupBy("theme").agg(
        F.count_distinct("isin").alias("instruments"), F.count_distinct("url").alias("profiles")
    )


def _profiles(spark, data_dir):
    ship_package(spark)
    return profiles_of(read_table(spark, data_dir, "page_captures"))


def broker_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiles(spark, data_dir)


def index_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return memberships_of(materialize(_profiles(spark, data_dir).select("url", "isin", "indexes"), "profiles"))


def profile_facts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_long_of(_profiles(spark, data_dir))


def theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return theme_counts_of(_profiles(spark, data_dir))
