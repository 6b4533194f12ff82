"""Article ingestion, batch and stream, on small made-up captures.

Pages and links below are invented for the tests. They cover a failed
capture followed by a good one, a page without a teaser (a reject), a link
that is already stored, a link captured twice, and an overview page linking
two of the articles from two instruments.
"""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from kurswerk.sources import files
from kurswerk.sources.tables import SCHEMAS
from kurswerk.streaming import articles as sa

BASE = "https://example.test"
T0 = datetime(2024, 5, 3, 8, 0, 0)


def _article(headline, teaser="Teaser text."):
    teaser_div = "" if teaser is None else f'<div class="teaser teaser-snapshot"><div>{teaser}</div></div>'
    return (
        f'<html><body><div class="row news-snapshot"><h1>{headline}</h1></div>{teaser_div}'
        '<div class="pull-left mright-20">03.05.2024 08:00</div>'
        f'<div id="news-container"><p>Body of {headline}.</p></div></body></html>'
    )


def _instrument(isin):
    return f'<h1 class="snapshot__headline">Name {isin}</h1><a class="display-none-md font-whitespace-nowrap-md" href="/news/1">News</a>'


OVERVIEW = (
    '<div class="news news--item-with-media"><a class="news__card" href="/artikel/a-1">x</a></div>'
    '<div class="news news--item-with-media"><a class="news__card" href="/artikel/b-2">y</a></div>'
    '<ul class="pagination__list"><li><a class="pagination__text" href="/news/1?p=1">1</a></li>'
    '<li><a class="pagination__text" href="/news/1?p=2">next</a></li></ul>'
)


def _capture(cid, path, minutes, status=200, html=""):
    return (cid, BASE + path, status, T0 + timedelta(minutes=minutes), html if status == 200 else None)


FIRST = [
    _capture(1, "/suche?q=XXB000000001", 0, html=_instrument("XXB000000001")),
    _capture(2, "/suche?q=XXA000000001", 0, html=_instrument("XXA000000001")),
    _capture(3, "/news/1?p=1", 1, html=OVERVIEW),
    _capture(11, "/news/1", 1, html=OVERVIEW),
    _capture(4, "/artikel/a-1", 2, status=503),
    _capture(5, "/artikel/b-2", 3, html=_article("Beta")),
    _capture(6, "/artikel/c-3", 4, html=_article("Gamma", teaser=None)),
    _capture(7, "/artikel/s-9", 5, html=_article("Stored again")),
]
SECOND = [
    _capture(8, "/artikel/a-1", 60, html=_article("Alpha")),
    _capture(9, "/artikel/b-2", 61, html=_article("Beta rewritten")),
    _capture(10, "/artikel/c-3", 62, html=_article("Gamma", teaser="Now with teaser.")),
]
STORED = [(BASE + "/artikel/s-9", "XXA000000001", None, "Stored", "Old teaser", "<div>old</div>")]


def _write_captures(folder, name, rows):
    schema = pa.schema([("capture_id", pa.int64()), ("url", pa.string()), ("status", pa.int32()),
                        ("fetched_at", pa.timestamp("us")), ("html", pa.string())])
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
    pq.write_table(table, os.path.join(folder, name))


@pytest.fixture()
def data_dir(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "data")
    os.makedirs(folder)
    _write_captures(folder, "page_captures.parquet", FIRST + SECOND)
    spark.createDataFrame(STORED, SCHEMAS["article_store"]).write.parquet(os.path.join(folder, "article_store.parquet"))
    return folder


def test_stream_restart_keeps_each_link_once(spark, data_dir, tmp_dir):
    feed = os.path.join(tmp_dir, "feed")
    os.makedirs(feed)
    work = os.path.join(tmp_dir, "stream")
    store = spark.createDataFrame(STORED, SCHEMAS["article_store"]).select("link_article")
    assigned = spark.createDataFrame([(BASE + "/artikel/a-1", "XXA000000001")], "link_article string, isin string")

    def run():
        feed_df = sa.capture_feed(spark, feed)
        sa.run_ingest_stream(feed_df, store, assigned, f"{work}/emitted", f"{work}/checkpoint")
        return {r.link_article: r for r in sa.read_emitted(spark, f"{work}/emitted").collect()}

    _write_captures(feed, "part-1.parquet", FIRST)
    after_first = run()
    # b-2 is good; a-1 failed and c-3 lacks a teaser, so both stay retryable; s-9 is stored already
    assert set(after_first) == {BASE + "/artikel/b-2"}

    _write_captures(feed, "part-2.parquet", SECOND)
    after_second = run()
    assert set(after_second) == {BASE + "/artikel/a-1", BASE + "/artikel/b-2", BASE + "/artikel/c-3"}
    assert after_second[BASE + "/artikel/b-2"].headline == "Beta"  # earliest counting capture wins
    assert after_second[BASE + "/artikel/a-1"].isin == "XXA000000001"

    # a restart with nothing new, and a replay of the last batch (as after a crash
    # between the sink write and the checkpoint commit), emit nothing twice
    run()
    commits = os.path.join(work, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    emitted = [r.link_article for r in sa.read_emitted(spark, f"{work}/emitted").collect()]
    assert len(emitted) == len(set(emitted)) == 3


def test_news_index_reads_listed_pages_only(spark, tmp_dir):
    from kurswerk.plans import news

    folder = os.path.join(tmp_dir, "news")
    os.makedirs(folder)
    lone = '<div class="news news--item-with-media"><a class="news__card" href="">z</a></div>'
    rows = [
        _capture(1, "/suche?q=XXB000000001", 0, html=_instrument("XXB000000001")),
        _capture(2, "/suche?q=XXA000000001", 0, html=_instrument("XXA000000001")),
        _capture(3, "/news/1", 1, html=OVERVIEW),
        _capture(4, "/news/1?p=1", 1, html=OVERVIEW + lone),
        _capture(5, "/news/1?p=2", 1, html=OVERVIEW),  # only named by the dropped "next" link
        _capture(6, "/suche?q=XXC000000001", 0,
                 html='<a class="display-none-md font-whitespace-nowrap-md" href="/news/7">News</a>'),
        _capture(7, "/news/7", 1, html=lone),  # an overview without pagination
    ]
    _write_captures(folder, "page_captures.parquet", rows)
    index = news.news_index_build(spark, folder).collect()
    got = sorted((r.isin, r.page_url, r.card_pos, r.link_article) for r in index)
    page = BASE + "/news/1?p=1"
    expected = []
    for isin in ("XXA000000001", "XXB000000001"):
        expected += [(isin, page, 0, BASE + "/artikel/a-1"), (isin, page, 1, BASE + "/artikel/b-2"), (isin, page, 2, "")]
    assert got == sorted(expected)
    lonely = news.unpaginated_news_pages(spark, folder).collect()
    assert [(r.page_url, r.isin, r.n_cards) for r in lonely] == [(BASE + "/news/7", "XXC000000001", 1)]
