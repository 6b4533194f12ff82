"""Removal of repeated passages against a plain search of all passages."""

import random
from collections import Counter

import numpy as np
import pytest

from kurswerk.llm import repeated_passages


def plain(texts, size=400):
    whole = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + size] for t in whole for i in range(len(t) - size + 1))
    results = []
    for text in whole:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                gone[i : i + size] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
        results.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))))
    return results


@pytest.fixture(scope="module")
def texts():
    # made-up letters; passages of 300 to 900 bytes are copied between and within texts, some with edits
    draw = random.Random(8)

    def letters(n):
        return "".join(draw.choice("abcdeé ") for _ in range(n))

    passages = [letters(draw.randint(250, 800)) for _ in range(12)]
    made = [letters(draw.randint(0, 700)) for _ in range(40)]
    for _ in range(70):
        parts = [letters(draw.randint(0, 60))]
        for passage in draw.choices(passages, k=draw.randint(1, 3)):
            start = draw.randint(0, 120)
            parts += [passage[start:], letters(draw.choice([0, 1, 50]))]
        made.append("".join(parts))
    base = letters(3000)
    made += [base, base, base[:1500] + "X" + base[1500:], base[700:], base + base[:1000], base[:399]]
    return [*made, None, "", "a" * 399, "a" * 400, "b" * 401, "ab" * 900, "\0" * 700, "é" * 200, "é" * 200]


@pytest.mark.parametrize("hot", [1 << 17, 20, 1])
def test_spans_match_a_plain_search(spark, texts, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT", hot)
    rows = spark.createDataFrame([(i, t, "older") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.spans]) for r in repeated_passages.without_repeats(rows).collect()}
    assert len(got) == len(texts)
    for i, expected in enumerate(plain(texts)):
        assert got[i] == expected, i


def test_merged_runs_are_sorted_and_share_what_they_say():
    draw = random.Random(2)
    for count in (0, 1, 2, 5, 9):
        runs = [sorted(bytes(draw.choice(b"ab") for _ in range(12)) for _ in range(draw.randint(0, 30))) for _ in range(count)]

        def same(a, b):
            return next((i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x != y), 12)

        shared = [[0] + [same(a, b) for a, b in zip(run, run[1:], strict=False)] for run in runs]
        order, common = repeated_passages.merge_runs(runs, shared)
        merged = [runs[run][at] for run, at in order]
        assert merged == sorted(s for run in runs for s in run)
        assert common[1:] == [same(a, b) for a, b in zip(merged, merged[1:], strict=False)]


def test_no_rows(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
