"""The stored table of parsed pages: taken in bit by bit, and against the jobs that parse pages themselves."""

import pytest

from kurswerk.operators import pages as pg
from kurswerk.plans import instruments, parsed_pages, profiles
from kurswerk.session import ship_package
from kurswerk.sources.tables import read_table


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def captures(spark, data_root):
    ship_package(spark)
    return read_table(spark, f"{data_root}/sf0.001", "page_captures").cache()


def test_any_order_of_runs_gives_the_same_table(spark, captures, tmp_dir):
    whole, parts = f"{tmp_dir}/whole", f"{tmp_dir}/parts"
    parsed_pages.take_in(captures, whole)
    for part in (captures.where("capture_id % 3 = 2"), captures.where("capture_id % 3 > 0"), captures, captures.union(captures)):
        parsed_pages.take_in(part, parts)
    stored = spark.read.parquet(parts)
    assert rows(parsed_pages.records_of(stored)) == rows(parsed_pages.records_of(spark.read.parquet(whole)))
    assert stored.count() == stored.select("capture_id").distinct().count()
    expected = pg.usable(captures).where(pg.page_kind() != "other")
    assert stored.count() == expected.select("capture_id").distinct().count()
