"""The wide CSV of enriched instruments, with labels and values that a CSV file could spoil."""

from kurswerk.plans import exports, snapshots
from kurswerk.sources import files
from kurswerk.sources.tables import read_table


def test_every_label_gets_a_column(spark, tmp_dir):
    rows = [
        ("XX1", 'a "b"\n, c ', "EUR", " x ", {"WKN": "1", "wkn": "2", "": "3", "ISIN": "XX1"}, "http://a"),
        ("XX2", "", None, None, {"Symbol": ""}, None),
        ("XX3", "n", "EUR", "x", None, None),
    ]
    table = spark.createDataFrame(rows, "isin string, name string, currency string, stock_name string, identifiers map<string,string>, news_link string")
    columns = exports.write_wide_csv(table, f"{tmp_dir}/wide.csv")
    assert columns == ["ISIN", "STOCK", "CURRENCY", "stock_name", "Symbol", "WKN", "wkn", "news_link"]
    assert "STOCK" in spark.read.text(f"{tmp_dir}/wide.csv").collect()[0].value
    read = files.read_csv(spark, f"{tmp_dir}/wide.csv", ", ".join(f"c{i} string" for i in range(8)))
    assert {tuple(r) for r in read.collect()} == {
        ("XX1", 'a "b"\n, c ', "EUR", " x ", None, "1", "2", "http://a"),
        ("XX2", "", None, None, "", None, None, None),
        ("XX3", "n", "EUR", "x", None, None, None, None),
    }
    summary = {r.column_name: (r.position, r.filled, r.distinct_values) for r in exports.column_summary(read, columns).collect()}
    assert summary["CURRENCY"] == (2, 2, 1) and summary["Symbol"] == (4, 0, 0) and summary["wkn"] == (6, 1, 1)


def test_a_sample_leaves_the_whole_file(spark, sf001, tmp_dir):
    folder = f"{tmp_dir}/export"
    whole = {r.column_name: r.filled for r in exports.enriched_snapshot_export(spark, sf001, folder=folder).collect()}
    sample = {r.column_name: r.filled for r in exports.enriched_snapshot_export(spark, sf001, 2, folder=folder).collect()}
    latest = snapshots.latest_of(read_table(spark, sf001, "instrument_snapshots"))
    assert whole["ISIN"] == latest.count() and 2 <= sample["ISIN"] < whole["ISIN"]
    assert exports.enriched_snapshot_export(spark, sf001, folder=folder).where("column_name = 'ISIN'").first().filled == whole["ISIN"]
