"""Inputs that single bad rows, other time zones and other file layouts bring. All rows are made up."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurswerk.functions.identifiers import isin_is_valid, snapshot_time
from kurswerk.functions.text import repair_encoding, repair_encoding_lossy
from kurswerk.operators import _dom
from kurswerk.operators import pages as pg
from kurswerk.sources.files import table_feed, with_row_index
from kurswerk.sources.tables import SCHEMAS
from kurswerk.streaming import articles as stream
from kurswerk.streaming import ticks as tick_stream
from kurswerk.streaming.alerts import price_alerts_stream


def test_text_with_a_final_line_separator_is_kept(spark):
    texts = ["MÃ¼ller", "Kurs ", "Kurs € ", "plain"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(repair_encoding("t")).collect()]
    assert got == ["Müller", "Kurs ", "Kurs € ", "plain"]


def test_lossy_repair_drops_invalid_bytes_but_no_encoded_replacement_character(spark):
    rows = [("Müller",), ("aï¿½b",)]
    assert [r[0] for r in spark.createDataFrame(rows, "t string").select(repair_encoding_lossy("t")).collect()] == ["Mller", "a�b"]


def test_isin_with_a_line_feed_is_invalid(spark):
    rows = [("US0378331005",), ("US0378331005\n",), ("US037833100\n",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "i string").select(isin_is_valid("i")).collect()]
    assert got == [True, False, False, False, False]


def test_deep_nesting_is_written_out_and_bare_signs_join_text():
    markup = "<p>x" * 3000
    assert _dom.parse(markup).html().count("<p>") == 3000
    assert _dom.text_of("<b>x<5</b> a &amp; b<i>c</i>", "|") == "x<5| a & b|c"


def test_row_index_is_dense_over_many_partitions(spark):
    df = spark.range(0, 600_000, 1, 7).select(F.sha1(F.col("id").cast("string")).alias("link"))
    got = with_row_index(df, "link")
    assert got.agg(F.countDistinct("row_index"), F.min("row_index"), F.max("row_index")).first()[:] == (600_000, 0, 599_999)
    ordered = [r.link for r in got.where("row_index < 50").orderBy("row_index").collect()]
    assert ordered == [r.link for r in df.orderBy("link").limit(50).collect()]


def test_pages_of_a_kind_that_lie_together_are_parsed_by_several_tasks(spark):
    def task_of(html):
        from pyspark import TaskContext

        return {"task": TaskContext.get().partitionId()}

    # eight splits, the first of which holds all news pages
    url = F.concat(F.when(F.col("id") < 50, "https://a.example/news/").otherwise("https://a.example/artikel/"), "id")
    captures = spark.range(0, 400, 1, 8).select(
        F.col("id").alias("capture_id"), url.alias("url"), F.lit(200).alias("status"), F.lit(datetime(2024, 5, 4)).alias("fetched_at"), F.lit("<p>").alias("html")
    )
    fields = T.StructType([T.StructField("task", T.IntegerType())])
    for parsed in (pg.parse_usable(captures, pg.NEWS_URL, task_of, fields), pg.parse_usable_kinds(captures, {"news": (pg.NEWS_URL, task_of, fields)})):
        assert parsed.agg(F.count("*"), F.count_distinct("url")).first()[:] == (50, 50)
        assert parsed.select("task").distinct().count() >= 4


def test_tick_stream_reads_a_table_of_part_files(spark, sf001, tmp_dir):
    ticks = spark.read.parquet(os.path.join(sf001, "trade_ticks.parquet")).limit(3000)
    ticks.repartition(3).write.parquet(os.path.join(tmp_dir, "trade_ticks.parquet"))
    landed = tick_stream.tick_stream_dedup(spark, tmp_dir)
    assert landed.count() == ticks.select("tick_id").distinct().count()


@pytest.mark.parametrize("query", [tick_stream.tick_stream_dedup, tick_stream.tick_stream_daily_close, price_alerts_stream])
def test_small_files_of_trades_share_a_batch(spark, tmp_dir, query):
    at = datetime(2024, 5, 3, 9)
    for number in range(4):
        trade = spark.createDataFrame([(number, "XX0000000001", at, 10.0 + number, 5, at)], SCHEMAS["trade_ticks"])
        trade.repartition(1).write.mode("append").parquet(f"{tmp_dir}/trade_ticks.parquet")
    assert query(spark, tmp_dir, f"{tmp_dir}/work").count() == {"tick_stream_dedup": 4, "tick_stream_daily_close": 1}.get(query.__name__, 0)
    assert "1" not in os.listdir(f"{tmp_dir}/work/checkpoint/offsets")


def test_small_files_of_captures_share_a_batch(spark, tmp_dir):
    page = "<div class='single-article'><h1>h</h1></div><div class='teaser teaser-snapshot'><div>t</div></div>"
    for number in range(3):
        row = (number, f"https://news.example/artikel/a-{number}", 200, datetime(2024, 5, 4), page)
        spark.createDataFrame([row], SCHEMAS["page_captures"]).repartition(1).write.mode("append").parquet(f"{tmp_dir}/page_captures.parquet")
    spark.createDataFrame([], SCHEMAS["article_store"]).write.parquet(f"{tmp_dir}/article_store.parquet")
    assert stream.article_ingest_stream(spark, tmp_dir, f"{tmp_dir}/work").count() == 3
    assert "1" not in os.listdir(f"{tmp_dir}/work/checkpoint/offsets")


def test_article_stream_keeps_the_earliest_capture_of_files_in_any_order(spark, tmp_dir):
    page = '<div class="row news-snapshot"><h1>{0}</h1></div><div class="teaser teaser-snapshot"><div>t</div></div><div id="news-container"><p>{0}</p></div>'
    schema = "capture_id long, url string, status int, fetched_at timestamp_ntz, html string"
    work, url = os.path.join(tmp_dir, "work"), "https://news.example/artikel/a-1"
    captured = [(2, datetime(2024, 5, 4), "late"), (1, datetime(2024, 5, 3), "early"), (3, datetime(2024, 5, 5), "last")]
    store = spark.createDataFrame([], "link_article string")
    assigned = spark.createDataFrame([(url, "XX0000000001")], "link_article string, isin string")
    for number, at, text in captured:
        batch = spark.createDataFrame([(number, url, 200, at, page.format(text))], schema)
        stream.ingest_batch(batch, store, assigned, f"{work}/emitted")
    rows = stream.read_emitted(spark, f"{work}/emitted").collect()
    assert [(r.link_article, r.isin, r.headline) for r in rows] == [(url, "XX0000000001", "early")]


def test_a_single_file_is_streamed_too(spark, sf001):
    assert table_feed(spark, sf001, "page_captures").isStreaming
