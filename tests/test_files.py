import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurswerk.sources import files
from kurswerk.sources.tables import ARTICLE_STORE_SCHEMA

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("a", "b", "c")])


def test_csv_round_trip_keeps_fields(spark, tmp_dir):
    rows = [("  lead and trail  ", "", None), ('q"uote, comma', "multi\nline", "Müller MÃ¼ller €"), (None, "x", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tmp_dir, "out.csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_snapshot_files_by_pattern(spark, tmp_dir):
    df = spark.createDataFrame(
        [("20240101T000000", "A", "Alpha\n(EUR)"), ("20240201T000000", "B", ' "B" ')],
        "snapshot_id string, isin string, stock string",
    )
    files.write_snapshot_csvs(df, tmp_dir)
    files.write_snapshot_csv(df.limit(1), tmp_dir, "20240301T000000", "_xetra_finanzen.csv")
    back = files.read_snapshot_csvs(spark, tmp_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_row_index_is_dense(spark):
    df = spark.range(0, 500).select(F.format_string("k%04d", (F.col("id") * 7919) % 500).alias("k")).repartition(7)
    out = files.with_row_index(df, "k").orderBy("row_index").collect()
    assert [r.row_index for r in out] == list(range(500))
    assert [r.k for r in out] == sorted(r.k for r in out)


def test_json_store_append_and_missing(spark, tmp_dir):
    path = os.path.join(tmp_dir, "store")
    assert files.read_article_store(spark, path).count() == 0
    row = ("https://h/artikel/x", "XX1", None, "Head", "Tease ü", '<div id="news-container">\n "q"</div>')
    files.append_articles(spark.createDataFrame([row], ARTICLE_STORE_SCHEMA), path)
    files.append_articles(spark.createDataFrame([("https://h/artikel/y",) + row[1:]], ARTICLE_STORE_SCHEMA), path)
    back = files.read_article_store(spark, path)
    assert back.count() == 2 and tuple(back.where(F.col("link_article").endswith("x")).first()) == row


def test_saved_pages_charsets(spark, tmp_dir):
    pages = {"1.html": ("Grüße €", "cp1252"), "2.html": ("Grüße Ł", "utf-8"), "3.html": ("Łódź", "utf-8-sig")}
    for name, (text, enc) in pages.items():
        with open(os.path.join(tmp_dir, name), "wb") as fh:
            fh.write(text.encode(enc))
    got = files.read_saved_pages(spark, tmp_dir, {"%1.html": "windows-1252", "%3.html": "utf-8-sig"})
    assert {r.url: r.html for r in got.collect()} == {k: v[0] for k, v in pages.items()}


def test_many_small_saved_pages_share_a_task(spark, tmp_dir):
    for number in range(600):
        folder = os.path.join(tmp_dir, str(number % 3))
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{number}.html"), "w", encoding="utf-8") as out:
            out.write(f"<p>Größe {number}</p>\r\n")
    pages = files.read_saved_pages(spark, tmp_dir, subfolders=True)
    assert {(r.url, r.html) for r in pages.collect()} == {(f"{n}.html", f"<p>Größe {n}</p>\r\n") for n in range(600)}
    assert pages.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert files.read_saved_pages(spark, tmp_dir).count() == 0
