from datetime import date

from pyspark.sql import functions as F

from kurswerk.functions import identifiers as ids
from kurswerk.functions import text as tx
from kurswerk.plans.prices import inflation_of


def _one(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_decimal_comma(spark):
    got = _one(spark, ["2,1", "+0,5", "-0,3", "...", "-", "1.234,5", "1d", "2,1\n"], tx.parse_decimal_comma("s"))
    assert got == [2.1, 0.5, -0.3, None, None, None, None, None]


def test_grouped_int(spark):
    assert _one(spark, ["1.234 Ergebnisse", "37 Ergebnisse", "keine", None], tx.parse_grouped_int("s")) == [
        1234, 37, None, None
    ]


def test_repair_encoding(spark):
    got = _one(spark, ["MÃ¼ller", "Müller", "5 €", "plain", None], tx.repair_encoding("s"))
    assert got == ["Müller", "Müller", "5 €", "plain", None]


def test_repair_encoding_lossy(spark):
    assert _one(spark, ["Müller MÃ¼ller"], tx.repair_encoding_lossy("s")) == ["Mller Müller"]


def test_collapse_whitespace_unicode(spark):
    got = _one(spark, ["  a  b c\x1fd\n", "x"], tx.collapse_whitespace("s"))
    assert got == ["a b c d", "x"]
    assert _one(spark, got, tx.collapse_whitespace("s")) == got


def test_split_name_currency(spark):
    df = spark.createDataFrame([("Alpha AG\n(EUR)",), ("Alpha AG",), (" B \n(€)\nParkett",), ("c\n(eur)",)], "s string")
    name, cur = tx.split_name_currency("s")
    rows = df.select(name, cur, tx.currency_code(cur)).collect()
    assert [tuple(r) for r in rows] == [
        ("Alpha AG", "(EUR)", "EUR"),
        ("Alpha AG", None, None),
        (" B ", "(€)", None),
        ("c", "(eur)", "eur"),
    ]


def test_month_start_and_rate(spark):
    df = spark.createDataFrame(
        [("2020", "MONAT03", "1,3"), ("2020", "MONAT13", "1,0"), ("2020", "JAHR", "2,0"), ("20x0", "MONAT01", "1,0")],
        "zeit string, month_code string, yoy_change_pct string",
    )
    rows = inflation_of(df).collect()
    assert [(r.date, round(r.inflation_rate, 12)) for r in rows] == [(date(2020, 3, 1), 0.013)]


def test_identifier_map_last_wins(spark):
    df = spark.createDataFrame([(["WKN 000001", "Symbol A B", "WKN 000002", "NoSpace"],)], "b array<string>")
    m = df.select(tx.last_wins_map(tx.split_label_value("b"))).first()[0]
    assert m == {"Symbol": "A B", "WKN": "000002"}


def test_isin_check_digit(spark):
    # US0378331005 and DE0007164600 are published example ISINs with valid check digits.
    got = _one(spark, ["US0378331005", "DE0007164600", "US0378331006", "us0378331005", "n/a", None], ids.isin_is_valid("s"))
    assert got == [True, True, False, False, False, False]


def test_snapshot_ids(spark):
    df = spark.createDataFrame([("/x/20240101T000000_xetra.csv/part-0000.csv",), ("/x/20240201T000000_xetra.csv",)], "p string")
    assert [r[0] for r in df.select(ids.snapshot_id_from_path("p")).collect()] == ["20240101T000000", "20240201T000000"]
    t = spark.createDataFrame([("20240105T063000",), ("bad",)], "s string").select(ids.snapshot_time("s")).collect()
    assert str(t[0][0]) == "2024-01-05 06:30:00" and t[1][0] is None


def test_absolute_link(spark):
    df = spark.createDataFrame([("/a/1",), ("",), (None,)], "h string")
    got = [r[0] for r in df.select(tx.absolute_link(F.lit("https://h"), F.col("h"))).collect()]
    assert got == ["https://h/a/1", "", None]


def test_inflation_needs_whole_month_codes(spark):
    rows = spark.createDataFrame([("2020", "MONAT02", "1,5"), ("2020", "MONAT03\n", "1,5"), ("2020\n", "MONAT04", "1,5")], "zeit string, month_code string, yoy_change_pct string")
    assert [(str(r.date), r.inflation_rate) for r in inflation_of(rows).collect()] == [("2020-02-01", 0.015)]
