"""Per-page extraction: one function per page kind, from raw HTML to raw fields.

Each function parses one document once and returns plain strings, lists and
dicts. Everything that can be expressed as a column expression (encoding
repair, trimming, number parsing, URL building, maps) is left to Spark, so
these functions stay small. Selectors are parameters with the site's defaults.

Selector conventions: ``class_is`` compares the whole ``class`` attribute,
``has_class`` matches one class token. A selector takes the first match unless
the name says "all".
"""

from __future__ import annotations

from pyspark.sql import types as T

from kurswerk.operators._dom import Element, parse, text_of

# Classes of article-body widgets and adverts removed before the body is
# stored, in the order they are applied; the last one is an empty class
# attribute.
REMOVAL_CLASSES = (
    "dropdown-container-triangle seperate-triangle",
    "dropdown-container-chartflow relative",
    "visible-xs-block",
    "pull-right",
    "lvgSearchOuter",
    "native-content-ad-container",
    "medium-font light-grey",
    "",
)

# Exact class attributes of the instrument page elements that are read.
BADGE_CLASS = "badge background-color-de-black-haze pointer display-none-md margin-vertical-0.00"
NEWS_LINK_CLASS = "display-none-md font-whitespace-nowrap-md"
NEWS_CARD_CLASS = "news news--item-with-media"


def _text_or_none(el: Element | None) -> str | None:
    return None if el is None else el.text()


def _first_with_class(root: Element, tag: str | None, token: str) -> Element | None:
    return root.find(tag, lambda e: e.has_class(token))


def _first_class_is(root: Element, tag: str | None, value: str) -> Element | None:
    return root.find(tag, lambda e: e.class_is(value))


# ---------------------------------------------------------------- listings
LISTING_FIELDS = T.StructType(
    [
        T.StructField("results_text", T.StringType()),
        T.StructField("button_values", T.ArrayType(T.StringType())),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("h4", T.StringType()),
                        T.StructField("p", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

_BUTTON_ATTRS = frozenset(("value", "type", "title", "name"))


def parse_listing(html: str | None) -> dict:
    """Results banner, pagination button values and listed items of a listing page."""
    if html is None:
        return {"results_text": None, "button_values": [], "items": []}
    root = parse(html)
    results = _first_with_class(root, "div", "results")
    values = []
    nav = _first_with_class(root, "ul", "nav-page")
    if nav is not None:
        for li in nav.find_all("li"):
            button = li.find("button")
            if button is not None and set(button.attrs) == _BUTTON_ATTRS:
                values.append(button.attrs["value"])
    items = []
    box = _first_class_is(root, "div", "searchList list")
    if box is not None:
        for li in box.find_all("li"):
            h4, p = li.find("h4"), li.find("p")
            if h4 is not None and p is not None:
                items.append({"h4": h4.text(), "p": p.text()})
    return {
        "results_text": _text_or_none(results),
        "button_values": values,
        "items": items,
    }


# ---------------------------------------------------------- instrument pages
DETAIL_FIELDS = T.StructType(
    [
        T.StructField("headline", T.StringType()),
        T.StructField("badges", T.ArrayType(T.StringType())),
        T.StructField("news_href", T.StringType()),
    ]
)


def parse_instrument(html: str | None) -> dict:
    """Headline, identifier badges and news link of an instrument page."""
    if html is None:
        return {"headline": None, "badges": [], "news_href": None}
    root = parse(html)
    headline = _first_with_class(root, "h1", "snapshot__headline")
    badges = []
    bar = _first_with_class(root, "div", "badge-bar")
    if bar is not None:
        badges = [h2.text() for h2 in bar.find_all("h2", lambda e: e.class_is(BADGE_CLASS))]
    link = _first_class_is(root, "a", NEWS_LINK_CLASS)
    return {
        "headline": _text_or_none(headline),
        "badges": badges,
        "news_href": None if link is None else link.attrs.get("href"),
    }


# ------------------------------------------------------- news overview pages
CARD_TYPE = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("kicker", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("href", T.StringType()),
    ]
)
OVERVIEW_FIELDS = T.StructType(
    [
        T.StructField("has_pagination", T.BooleanType()),
        T.StructField("pagination_hrefs", T.ArrayType(T.StringType())),
        T.StructField("cards", T.ArrayType(CARD_TYPE)),
    ]
)


def parse_news_overview(html: str | None) -> dict:
    """Pagination links and news cards of a news overview page."""
    if html is None:
        return {"has_pagination": False, "pagination_hrefs": [], "cards": []}
    root = parse(html)
    pager = _first_with_class(root, "ul", "pagination__list")
    hrefs = []
    if pager is not None:
        hrefs = [a.attrs.get("href") for a in pager.find_all("a", lambda e: e.has_class("pagination__text"))]
    cards = []
    for card in root.find_all("div", lambda e: e.class_is(NEWS_CARD_CLASS)):
        link = _first_with_class(card, "a", "news__card")
        cards.append(
            {
                "date": _text_or_none(_first_with_class(card, "time", "news__date")),
                "source": _text_or_none(_first_with_class(card, "span", "news__source")),
                "kicker": _text_or_none(_first_with_class(card, "span", "news__kicker")),
                "title": _text_or_none(_first_with_class(card, "span", "news__title")),
                "href": None if link is None else link.attrs.get("href"),
            }
        )
    return {"has_pagination": pager is not None, "pagination_hrefs": hrefs, "cards": cards}


# ------------------------------------------------------------ article pages
ARTICLE_FIELDS = T.StructType(
    [
        T.StructField("has_snapshot", T.BooleanType()),
        T.StructField("has_single", T.BooleanType()),
        T.StructField("has_teaser", T.BooleanType()),
        T.StructField("headline", T.StringType()),
        T.StructField("teaser", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("has_container", T.BooleanType()),
        T.StructField("content_html", T.StringType()),
        T.StructField("body_text", T.StringType()),
    ]
)


def _remove_divs(container: Element, classes, remove_all: bool) -> None:
    """For each class value in order, delete the first ``div`` of ``container``
    whose class attribute equals it (every such ``div`` with ``remove_all``).

    Candidates are collected in one walk; a candidate inside a subtree removed
    by an earlier rule is no longer in the container and is skipped, so the
    result is the same as searching again after each removal.
    """
    wanted = {c: [] for c in classes}
    for e in container.iter():
        if e.tag == "div":
            hits = wanted.get(e.attrs.get("class"))
            if hits is not None:
                hits.append(e)
    for cls in classes:
        for hit in wanted[cls]:
            if hit.is_inside(container):
                hit.remove()
                if not remove_all:
                    break


def parse_article(html: str | None, removal_classes=REMOVAL_CLASSES, remove_all: bool = False) -> dict:
    """Headline, teaser, time text and cleaned body of an article page.

    The headline is read from the ``row news-snapshot`` container when the page
    has one, even if it holds no ``h1``; otherwise from ``single-article``.
    The body is ``div#news-container`` after deleting, for each removal class in
    order, the first ``div`` whose class attribute equals it (every such ``div``
    with ``remove_all``).
    """
    empty = {f.name: None for f in ARTICLE_FIELDS.fields}
    if html is None:
        return empty
    root = parse(html)
    snapshot = _first_class_is(root, "div", "row news-snapshot")
    single = _first_class_is(root, "div", "single-article")
    teaser_box = _first_class_is(root, "div", "teaser teaser-snapshot")
    box = snapshot if snapshot is not None else single
    h1 = None if box is None else box.find("h1")
    teaser = None
    if teaser_box is not None:
        divs = teaser_box.find_all("div")
        if divs:
            teaser = divs[-1].text()
    stamp = _first_class_is(root, "div", "pull-left mright-20")
    container = root.find("div", lambda e: e.attrs.get("id") == "news-container")
    content_html = body_text = None
    if container is not None:
        _remove_divs(container, removal_classes, remove_all)
        content_html = container.html()
        body_text = text_of(content_html, " ")
    return {
        "has_snapshot": snapshot is not None,
        "has_single": single is not None,
        "has_teaser": teaser_box is not None,
        "headline": _text_or_none(h1),
        "teaser": teaser,
        "timestamp": _text_or_none(stamp),
        "has_container": container is not None,
        "content_html": content_html,
        "body_text": body_text,
    }


# ------------------------------------------------------------ markup to text
TEXT_FIELDS = T.StructType([T.StructField("text", T.StringType())])


def markup_text(markup: str | None, sep: str = "") -> dict:
    """Element text of a markup fragment; ``sep`` is put at each tag boundary."""
    return {"text": None if markup is None else text_of(markup, sep)}


def markup_text_spaced(markup: str | None) -> dict:
    return markup_text(markup, " ")


# ----------------------------------------------------------- broker profiles
PROFILE_FIELDS = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("wkn", T.StringType()),
        T.StructField("isin", T.StringType()),
        T.StructField(
            "fact_rows",
            T.ArrayType(
                T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
            ),
        ),
        T.StructField("description", T.StringType()),
        T.StructField("trends", T.ArrayType(T.StringType())),
        T.StructField("indexes", T.ArrayType(T.StringType())),
    ]
)


def _button_texts(root: Element, box_class: str) -> list[str]:
    box = _first_with_class(root, "div", box_class)
    if box is None:
        return []
    return [a.text() for a in box.find_all("a", lambda e: e.has_class("sh-button-default"))]


def parse_profile(html: str | None) -> dict:
    """Title, header fields, facts, description, themes and indexes of a broker profile."""
    if html is None:
        return {f.name: None for f in PROFILE_FIELDS.fields} | {"fact_rows": [], "trends": [], "indexes": []}
    root = parse(html)
    head = _first_with_class(root, None, "headline-content")

    def header(pred):
        return None if head is None else _text_or_none(head.find(None, pred))

    facts = []
    table = _first_with_class(root, "div", "sh-facts-list")
    if table is not None:
        for tr in table.find_all("tr"):
            cells = tr.find_all("td")
            if len(cells) == 2:
                facts.append({"k": cells[0].text(), "v": cells[1].text()})
    return {
        "title": _text_or_none(root.find("title")),
        "name": header(lambda e: e.class_is("headline instrument-name")),
        "type": header(lambda e: e.has_class("instrument-type-name")),
        "wkn": header(lambda e: e.has_class("instrument-wkn")),
        "isin": header(lambda e: e.has_class("instrument-isin")),
        "fact_rows": facts,
        "description": _text_or_none(_first_with_class(root, "div", "description")),
        "trends": _button_texts(root, "sh-share-trends"),
        "indexes": _button_texts(root, "sh-share-affiliated-indexes"),
    }
