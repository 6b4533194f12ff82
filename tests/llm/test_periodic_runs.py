"""Periodic runs against a plain search of every period."""

import random

import pytest
from pyspark.sql import functions as F

from kurswerk.llm import periodic_runs


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts():
    # made-up texts of few different words, most of them ending in a repeated passage
    draw = random.Random(4)
    made = [None, "", " \n\t ", "a", "a " * 5000, "é x y " * 9, "a b " * 6 + "a c"]
    for _ in range(200):
        words = [draw.choice("abcdefghijklmno"[: draw.choice([1, 2, 3, 15])]) for _ in range(draw.randint(0, 60))]
        words += words[-draw.randint(1, 9) :] * draw.randint(0, 9) + words[:3]
        made.append(draw.choice([" ", "\n\t"]).join(words))
    return [*made, made[5]]


def test_runs_match_a_plain_search(spark, texts):
    rows = spark.createDataFrame([(t, "older") for t in texts], "text string, runs string").withColumn("copy", F.col("text"))
    got = periodic_runs.with_runs(rows).collect()
    assert len(got) == len(texts)
    for row in got:
        words = (row.copy or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words)
        assert [tuple(r) for r in sorted(row.runs, key=lambda r: (r.start, r.period))] == sorted(runs, key=lambda r: (r[0], r[2]))
        assert row.collapsed == collapsed(words, runs)


def test_summary_names_the_longest_run(spark):
    texts = ["x y z " + "a b c " * 5 + "q " + "m n " * 7, "no runs here", None]
    rows = {r.doc_id: r for r in periodic_runs.run_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (2, 3, 15, 3, 5000)
    assert rows[1].n_runs == 0 and rows[1].length is None and rows[2].collapsed_sha256.startswith("e3b0c442")


def test_no_rows(spark):
    assert periodic_runs.with_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
