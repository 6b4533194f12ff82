"""Instrument, news, crawl, performance and forecast jobs on small tables, with expected rows.

All pages, names, identifiers and prices are made up for the tests.
"""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from kurswerk.plans import crawl, forecasts, instruments, news, performance, prices, snapshots
from kurswerk.sources.tables import SCHEMAS

SITE = "https://www.quotes-portal.test"
BADGE = "badge background-color-de-black-haze pointer display-none-md margin-vertical-0.00"
A, B, C = "XX0000000010", "XX0000000011", "XX0000000036"
OLD, NEW = "20240101T000000", "20240201T000000"


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def instrument(name, badges, news_href):
    bar = "".join(f'<h2 class="{BADGE}">{b}</h2>' for b in badges)
    head = "" if name is None else f'<h1 class="snapshot__headline big">{name}</h1>'
    return f'{head}<div class="badge-bar">{bar}</div><a class="display-none-md font-whitespace-nowrap-md" href="{news_href}">News</a>'


def card(link):
    return f'<div class="news news--item-with-media"><a class="news__card" href="{link}">x</a></div>'


NEWS = (
    card("/artikel/a") + card("/artikel/b")
    + '<ul class="pagination__list"><li><a class="pagination__text" href="/news/1">1</a></li>'
    '<li><a class="pagination__text" href="/news/1?p=2">2</a></li><li><a class="pagination__text" href="/news/1?p=2">next</a></li></ul>'
)
PAGES = [
    (f"/suche?q={A}", 200, instrument("MÃ¼ller AG", [f"ISIN {A}", "WKN 111111", "Symbol MUE", "Land DE", "WKN 222222", "lone"], "/news/1")),
    (f"/suche?q={B}", 200, instrument("Other", [f"ISIN {A}"], "/news/1")),
    (f"/suche?q={C}", 200, instrument(None, [], "/news/3")),
    ("/news/1", 200, NEWS),
    ("/news/3", 200, card("/artikel/c")),
    ("/artikel/a", 200, '<div class="single-article"><h1>Alpha</h1></div>'),
    ("/artikel/b", 503, None),
    ("/aktien/suche/seg1?p=0", 200, '<div class="results">keine ergebnisse</div>'),
]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    captures = [(i, SITE + url, status, datetime(2024, 2, 1, 8, i), html) for i, (url, status, html) in enumerate(PAGES)]
    listed = [(OLD, C, "Old\n(EUR)"), (NEW, A, "Zeta\n(EUR)"), (NEW, A, "Muller\n(USD)"), (NEW, B, "Gamma\n(EUR)")]
    store = [(SITE + "/artikel/a", A, None, "Alpha", "t", "<div/>")]
    return write(spark, str(tmp_path_factory.mktemp("site")), page_captures=captures, instrument_snapshots=listed, article_store=store)


def test_instrument_details(spark, site):
    got = {r.searched_isin: r for r in instruments.extract_instrument_details(spark, site).collect()}
    assert (got[A].stock_name, got[A].printed_isin, got[A].news_link, got[A].error) == ("Müller AG", A, SITE + "/news/1", None)
    assert got[A].identifiers == {"ISIN": A, "WKN": "222222", "Symbol": "MUE", "Land": "DE"}  # the last WKN wins
    assert (got[C].stock_name, got[C].badges, got[C].error) == (None, [], "no_headline")
    wide = {r.url: tuple(r)[1:] for r in instruments.identifier_columns(spark, site).collect()}
    assert wide[f"{SITE}/suche?q={A}"] == (A, "222222", "MUE", 1) and wide[f"{SITE}/suche?q={C}"] == (None, None, None, 0)
    assert {(r.searched_isin, r.printed_isin) for r in instruments.isin_mismatches(spark, site).collect()} == {(B, A), (C, None)}


def test_enrichment_follows_the_printed_isin(spark, site):
    rows = {(r.snapshot_id, r.isin, r.name, r.stock_name, r.wkn) for r in instruments.enrich_latest_snapshot(spark, site).collect()}
    assert rows == {(NEW, A, "Zeta", "Müller AG", "222222"), (NEW, A, "Muller", "Müller AG", "222222"), (NEW, B, "Gamma", None, None)}
    master = {tuple(r) for r in instruments.instrument_master(spark, site).collect()}
    assert master == {
        (A, "Muller", "USD", "Müller AG", "222222", "MUE", SITE + "/news/1", True),
        (B, "Gamma", "EUR", None, None, None, None, False),  # wrong check digit
    }


def test_news_per_link_and_instrument(spark, site):
    a, b = SITE + "/artikel/a", SITE + "/artikel/b"
    first = {(r.link_article, r.isin, r.page_url, r.card_pos, r.n_instruments) for r in news.first_per_url(spark, site).collect()}
    assert first == {(a, A, SITE + "/news/1", 0, 2), (b, A, SITE + "/news/1", 1, 2)}
    assert {tuple(r) for r in news.pending_articles(spark, site).collect()} == {(b, A, False)}
    assert {(r.link_article, tuple(r.isins), r.stored_under) for r in news.shared_articles(spark, site).collect()} == {(a, (A, B), A), (b, (A, B), A)}
    assert {(r.isin, r.cards, r.articles) for r in news.news_per_instrument(spark, site).collect()} == {(A, 2, 2), (B, 2, 2)}
    exported = news.news_index_csv_export(spark, site)
    assert sorted(exported.collect()) == sorted(news.news_index_build(spark, site).collect())


def test_crawl_plan_and_failures(spark, site, tmp_dir):
    plan = {tuple(r) for r in crawl.crawl_plan(spark, site).collect()}
    assert plan == {(SITE + "/news/1?p=2", "overview", 0, None), (SITE + "/artikel/b", "article", 1, 503)}
    failed = crawl.failed_pages(spark, site, f"{tmp_dir}/failed")
    assert {(r.url.removeprefix(SITE), r.kind, r.reason) for r in failed.collect()} == {
        (f"/suche?q={C}", "instrument", "no_headline"),
        ("/news/3", "overview", "no_pagination"),
        ("/artikel/a", "article", "no_teaser"),
        ("/artikel/b", "article", "no_usable_capture"),
        ("/aktien/suche/seg1?p=0", "listing", "no_results"),
    }
    assert spark.read.parquet(f"{tmp_dir}/failed").count() == 5


def test_listing_periods(spark):
    rows = [("1", "a", "N\n(EUR)"), ("2", "a", " N \n(EUR)"), ("2", "a", "Z\n(EUR)"), ("3", "b", "B"), ("4", "a", "N\n(EUR)"), ("5", "a", "M\n(EUR)")]
    got = snapshots.listing_periods_of(spark.createDataFrame(rows, SCHEMAS["instrument_snapshots"])).collect()
    assert sorted(map(tuple, got)) == [
        ("a", "1", "3", "N", "EUR", 2), ("a", "4", "5", "N", "EUR", 1), ("a", "5", None, "M", "EUR", 1), ("b", "3", "4", "B", None, 1)
    ]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    days = {"p": [(1, 100.0), (2, 50.0), (3, None), (4, 0.0), (5, 80.0)], "q": [(2, 10.0)]}
    daily = [(i, date(2021, 3, d), None, None, None, v, v, 5) for i, row in days.items() for d, v in row]
    rates = [("2021", "MONAT03", "2,0"), ("2021", "MONAT04", "9,0"), ("2021", "MONAT02", "-")]
    reports = [(1, "p", 2, 49.0, 3), (2, "p", 2, None, 4), (1, "p", 2, 49.0, 3), (3, "r", 3, None, 7), (4, "p", 4, 60.0, 1)]
    reports = [(i, isin, datetime(2021, 3, d, 9, i), v, n, datetime(2021, 3, d, 10)) for i, isin, d, v, n in reports]
    return write(spark, str(tmp_path_factory.mktemp("market")), daily_prices=daily, cpi_export=rates, trade_ticks=reports)


def test_period_performance(spark, market):
    got = {r.isin: r for r in performance.period_performance(spark, market).collect()}
    p = got["p"]
    yearly = 0.8 ** (365.25 / 4) - 1
    assert (p.first_date, p.last_date, p.max_drawdown) == (date(2021, 3, 1), date(2021, 3, 5), -0.5)
    assert [p.total_return, p.annual_return, p.real_return] == pytest.approx([-0.2, yearly, (1 + yearly) / 1.02 - 1])
    assert (got["q"].total_return, got["q"].annual_return, got["q"].real_return, got["q"].inflation_rate) == (0, None, None, 0.02)


def test_returns_around_zero_and_of_chosen_days(spark, market):
    every = prices.daily_returns(spark, market)
    assert [(r.simple_return, r.log_return) for r in every.where("isin = 'p'").orderBy("date").collect()] == [
        (None, None), (-0.5, pytest.approx(math.log(0.5))), (0, None), (-1, None), (None, None)
    ]
    some = prices.daily_returns(spark, market, isins=["p"], start="2021-03-02", end="2021-03-04")
    assert sorted(some.collect()) == sorted(every.where("isin = 'p' AND date IN (DATE '2021-03-02', DATE '2021-03-03')").collect())
    scan = some._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(isin,p)" in scan and "LessThan(date" in scan


def test_index_level_and_factsheet(spark, sf001):
    members = {}
    for r in performance.index_members(spark, sf001).collect():
        members.setdefault(r.index_name, set()).add(r.isin)
    returns = [r for r in prices.monthly_real_returns(spark, sf001).collect() if r.simple_return is not None]
    level = dict.fromkeys(members, 100.0)
    for r in performance.index_returns(spark, sf001).orderBy("date").collect():
        own = [x.simple_return for x in returns if x.date == r.date and x.isin in members[r.index_name]]
        level[r.index_name] *= 1 + sum(own) / len(own)
        assert (r.members, r.priced) == (len(members[r.index_name]), len(own))
        assert r.level == pytest.approx(level[r.index_name])
    filled = {(r.isin, r.date): r.price for r in prices.filled_daily_prices(spark, sf001).collect()}
    for r in performance.instrument_factsheet(spark, sf001).where("last_date IS NOT NULL").collect():
        old = filled.get((r.isin, r.last_date.replace(year=r.last_date.year - 1)))
        assert r.return_1y == (None if old is None else pytest.approx(r.last_price / old - 1))


def test_seasonal_features(spark):
    row = prices.seasonal_features_of(spark.createDataFrame([("a", date(1970, 1, 8))], "isin string, date date")).first()
    assert row.features == pytest.approx([f(2 * math.pi * k * 7 / 30.5) for k in range(1, 6) for f in (math.sin, math.cos)])


def test_forecast_errors(spark, sf001, tmp_dir):
    rows = [("a", 10.0, 8.0, 7.0, 9.0), ("a", 0.0, 1.0, -1.0, 2.0), ("a", None, 1.0, 0.0, 2.0), ("a", 5.0, None, None, None)]
    made = spark.createDataFrame(rows, "isin string, y double, yhat double, yhat_lower double, yhat_upper double")
    assert tuple(forecasts.error_summary_of(made).first()) == ("a", 2, 1.5, 0.2, 0.5)
    backtest = forecasts.forecast_backtest(spark, sf001, errors_dir=f"{tmp_dir}/errors")
    assert backtest.where("yhat IS NOT NULL").count() > 0
    errors = {r.isin: (r.n, r.mae, r.coverage) for r in spark.read.parquet(f"{tmp_dir}/errors").collect()}
    skill = forecasts.forecast_skill(spark, sf001, cutoffs=("2022-07-01", "2023-01-01")).where(F.col("cutoff") == "2022-07-01")
    assert {r.isin: (r.n, r.mae, r.coverage) for r in skill.collect()} == {k: pytest.approx(v) for k, v in errors.items()}
