"""Page parsers on small hand-written pages (made up for the tests)."""

import pyarrow as pa

from kurswerk.operators import parsers as ps
from kurswerk.operators._dom import parse
from kurswerk.operators.pages import page_slices

LISTING = """
<div class="results">1.234 Ergebnisse</div>
<ul class="nav-page">
  <li><button value="9" type="submit" title="10" name="p">10</button></li>
  <li><button value="24" type="submit" title="25" name="p">25</button></li>
  <li><button value="99" type="submit" title="next" name="p" class="next">next</button></li>
</ul>
<div class="searchList list"><ol>
  <li><h4> Alpha AG
(EUR) </h4><p>ISIN: XX0000000001</p></li>
  <li><h4>No identifier</h4></li>
</ol></div>
"""

INSTRUMENT = """
<h1 class="snapshot__headline">MÃ¼ller Aktie</h1>
<div class="badge-bar">
  <h2 class="badge background-color-de-black-haze pointer display-none-md margin-vertical-0.00">ISIN XX0000000001</h2>
  <h2 class="badge">Other ignored</h2>
</div>
<a class="display-none-md font-whitespace-nowrap-md" href="/news/1">News</a>
"""

OVERVIEW = """
<div class="news news--item-with-media"><a class="news__card" href="/a/1">
  <time class="news__date">02.01.24</time><span class="news__source">Wire</span>
  <span class="news__title">Alpha rises</span></a></div>
<ul class="pagination__list">
  <li><a class="pagination__text" href="/news/1?p=1">1</a></li>
  <li><a class="pagination__text" href="/news/1?p=2">2</a></li>
  <li><a class="pagination__text" href="/news/1?p=2">next</a></li>
</ul>
"""

ARTICLE = """
<div class="single-article"><h1>Alpha rises</h1></div>
<div class="teaser teaser-snapshot"><div>Label</div><div>Profit doubled.</div></div>
<div class="pull-left mright-20">02.01.2024 09:30</div>
<div id="news-container">
  <div class="pull-right"><div>Share</div></div><p>Sales &amp; profit <b>grew</b>.</p>
  <div class="pull-right">Print</div><h3>Weitere News zum Thema Alpha</h3><p>Related</p>
</div>
"""

PROFILE = """
<title>Alpha</title>
<div class="headline-content"><h1 class="headline instrument-name">Alpha AG</h1>
  <span class="instrument-type-name">Aktie</span><span class="instrument-wkn">000001</span>
  <span class="instrument-isin">XX0000000001</span></div>
<div class="sh-facts-list"><table>
  <tr><td>Land</td><td>AT</td></tr><tr><td>Land</td><td>DE</td></tr><tr><td>solo</td></tr></table></div>
<div class="description">Makes widgets.</div>
<div class="sh-share-trends"><a class="sh-button-default wide">Robotics</a></div>
<div class="sh-share-affiliated-indexes"><a class="sh-button-default">Index 40</a></div>
"""


def test_listing():
    got = ps.parse_listing(LISTING)
    assert got["results_text"] == "1.234 Ergebnisse"
    assert got["button_values"] == ["9", "24"]
    assert got["items"] == [{"h4": " Alpha AG\n(EUR) ", "p": "ISIN: XX0000000001"}]


def test_instrument():
    got = ps.parse_instrument(INSTRUMENT)
    assert got == {"headline": "MÃ¼ller Aktie", "badges": ["ISIN XX0000000001"], "news_href": "/news/1"}


def test_overview():
    got = ps.parse_news_overview(OVERVIEW)
    assert got["pagination_hrefs"] == ["/news/1?p=1", "/news/1?p=2", "/news/1?p=2"]
    card = got["cards"][0]
    assert (card["date"], card["source"], card["kicker"], card["title"], card["href"]) == (
        "02.01.24", "Wire", None, "Alpha rises", "/a/1"
    )
    assert ps.parse_news_overview("<p>none</p>")["pagination_hrefs"] == []


def test_article_fallback_and_body():
    got = ps.parse_article(ARTICLE)
    assert got["headline"] == "Alpha rises" and got["teaser"] == "Profit doubled."
    assert got["timestamp"] == "02.01.2024 09:30"
    body = " ".join(parse(got["content_html"]).text(" ").split("Weitere News zum Thema")[0].split())
    assert body == "Sales & profit grew . Print"


def test_empty_snapshot_container_wins():
    got = ps.parse_article('<div class="row news-snapshot"></div>' + ARTICLE)
    assert got["has_snapshot"] and got["headline"] is None


def test_profile():
    got = ps.parse_profile(PROFILE)
    assert got["title"] == "Alpha"
    assert (got["name"], got["type"], got["wkn"], got["isin"]) == ("Alpha AG", "Aktie", "000001", "XX0000000001")
    assert got["fact_rows"] == [{"k": "Land", "v": "AT"}, {"k": "Land", "v": "DE"}]
    assert got["trends"] == ["Robotics"] and got["indexes"] == ["Index 40"]


def test_malformed_markup():
    # Made-up broken page: unclosed tags, a stray end tag, a script holding </p>, a comment and entities.
    html = "<div id='x'><p>one <b>two<p>three</div></span><script>var s='</p>';</script><!-- c -->&lt;x&gt;"
    root = parse(html)
    assert root.text() == "one twothree<x>"
    assert root.find("div").text() == "one twothree"


def test_pages_are_parsed_in_slices():
    pages = ["x" * 400, None, "ü" * 300, "y" * 5000, "", "z"]
    batch = pa.record_batch({"n": range(6), "html": pages})
    parts = [p.to_pydict() for p in page_slices(batch, "html", 1000)]
    assert [p["n"] for p in parts] == [[0, 1, 2], [3], [4, 5]]
    assert [page for p in parts for page in p["html"]] == pages
    assert not list(page_slices(batch.slice(0, 0), "html"))
