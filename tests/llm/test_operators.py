"""Corpus operators on small made-up tables with odd rows, against brute force, round trips and held-out labels."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kurswerk.llm import archives, encoding, language_id, language_model, near_duplicates, packing, quality_classifier
from kurswerk.llm import quality_rules, url_filter, vector_search
from kurswerk.llm.text_arrays import text_slices
from kurswerk.llm.token_ids import read_tokenizer

SCHEMA = "doc_id long, text string, lang string, score string"


def prose(seed, words, vocabulary="sol luna mar rio monte valle flor arbol piedra viento".split()):
    picker = random.Random(seed)
    return " ".join(picker.choice(vocabulary) + picker.choice(["", "es", "ito", "azo", "ar"]) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 200)
    texts = [base, base, base.replace("sol", "Sol", 1), base + " fin", prose(2, 200), None, "", " \n\t ", "a b c", "x" * 5000]
    texts += ["uno dos tres cuatro " * 30, "línea\nlínea\notra\n \nlínea", prose(3, 9000), "don't stop 12,5 € ÀÉ <|endoftext|>", "é" * 40]
    rows = [(i, t, "es", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None)], SCHEMA)


def test_rule_statistics_match_a_plain_count(documents):
    for row in quality_rules.with_statistics(documents.withColumn("copy", F.col("text"))).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.copy or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in (row.copy or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 400), (9, 1000), (50, 4000), (5, 100)]
    got = spark.createDataFrame(cases, "k int, n int").select(quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), (p,) in zip(cases, got, strict=True):
        exact = sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        assert p == (1.0 if k >= n * 0.02 else pytest.approx(exact, rel=1e-9))


def test_cutoffs_need_enough_proof(spark):
    many = [("a", 0.3, 1)] * 900 + [("a", 2.5, 0)] * 50
    few = [("b", 0.3, 1)] * 40 + [("b", 2.5, 0)] * 5
    rows = spark.createDataFrame(many + few, "stratum string, oddity double, quality int")
    assert dict(quality_rules.select_cutoffs(rows).collect()) == {"a": 2.0, "b": None}


def test_near_duplicates_match_brute_force(spark, documents):
    edited = prose(7, 400).split()
    more = [(100 + i, " ".join(edited[:i] + ["cambio"] + edited[i + 1 :]), "es", "") for i in range(0, 90, 3)]
    table = documents.union(spark.createDataFrame(more, SCHEMA))
    shingles = {}
    for i, text, *_ in table.where("doc_id IS NOT NULL").collect():
        words = (text or "").lower().split()
        shingles[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    parent = {i: i for i in shingles}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(sorted(shingles), 2):
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert dict(near_duplicates.near_duplicate_classes(table).collect()) == {i: root(i) for i in parent}


def test_texts_unlike_the_best_connected_one_join_their_class(spark):
    # made-up copies of one text, each with a few words of its own: some pairs are similar, others just not
    picker, base = random.Random(5), prose(21, 300).split()
    texts = []
    for i in range(150):
        words = list(base)
        for k in picker.sample(range(300), picker.randint(4, 9)):
            words[k] = f"{words[k]}{i}"
        texts.append(words)
    sets = [{tuple(w[k : k + 5]) for k in range(296)} for w in texts]
    near = {i: {k for k in range(150) if len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k])} for i in range(150)}
    true = {}
    for i in range(150):
        todo = [i]
        while todo:
            k = todo.pop()
            if k not in true:
                true[k] = i
                todo += near[k]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert 1 < len(set(true.values())) < 150
    assert dict(near_duplicates.near_duplicate_classes(table).collect()) == true


def test_pairs_that_differ_in_an_often_repeated_line_are_found(spark):
    texts = [f"{prose(50 + i, 64)} " + f"a b {name} c d e " * 60 for i in range(40) for name in ("ana", "eva")]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    assert all(len(a & b) >= 0.8 * len(a | b) for a, b in zip(sets[::2], sets[1::2], strict=True))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(near_duplicates.near_duplicate_classes(table).collect()) == {i: i - i % 2 for i in range(80)}


def test_one_document_of_each_class_stays(spark, documents):
    kept = near_duplicates.keep_one_of_each_class(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 0, 4, 5, 8, 9, 10, 11, 12, 13, 14]


def test_encoding_equals_the_tokenizer(documents):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    texts = documents.select(F.col("text").alias("copy"), "text")
    for row in encoding.encode(texts, read_tokenizer()).collect():
        ids = tokenizer.encode(row.copy or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_packing_places_each_token_once(documents):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    pieces = packing.pack(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).coalesce(1), read_tokenizer()).collect()
    texts = dict(documents.where("doc_id IS NOT NULL").select("doc_id", "text").collect())
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(bytes(p.ids), "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for number in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset):
            assert p.offset == at
            at += len(p.ids) // 4
        assert at <= packing.WINDOW and at & (at - 1) == 0


def test_language_of_held_out_texts(spark):
    words = {"aa": "kala muna tiro pelu".split(), "bb": "strop grild vench blask".split()}
    rows = [(i, prose(i, 30, words[k]), k, "") for i, k in enumerate(["aa", "bb"] * 40)]
    model = language_id.fit_languages(spark.createDataFrame(rows[:60], SCHEMA))
    odd = [(None, None), ("12 + 4", None), ("", None)]
    asked = spark.createDataFrame([(r[1], r[2]) for r in rows[60:]] + odd, "text string, lang string")
    for row in language_id.with_language(asked, model).collect():
        assert row.lang_pred == (row.lang or "und") and 0 <= row.score <= 1
    assert {r.lang_pred for r in language_id.with_language(asked, {}).collect()} == {"und"}
    assert language_id.fit_languages(spark.createDataFrame([], SCHEMA)) == {}


def test_frozen_language_statistics_are_probabilities():
    grams = language_id._grams(np.frombuffer(b"banana bandana", np.uint8), np.array([0, 14]))
    model = language_id.Model(grams.astype(np.int64), np.ones(14))
    others = 256 - (model.bits.shape[1] - 2)
    chance = np.exp2(-model.bits[:, :-1].astype(float))
    assert np.allclose(chance[:, :-1].sum(1) + others * chance[:, -1], 1, atol=1e-5)


def test_code_lengths_match_plain_escapes():
    learned, asked = b"abracadabra cadabra", b"abra cadz abracab" * 30
    padded = b" " * 4 + learned
    counts = Counter((padded[i - k : i], padded[i]) for i in range(4, len(padded)) for k in range(5))

    def chance(context, byte):
        """Method C: shorter contexts share what is left, without the bytes that longer ones have seen."""
        seen = {b: n for (c, b), n in counts.items() if c == context}
        shorter = (lambda b: chance(context[1:], b)) if context else (lambda b: 1 / 256)
        if not seen:
            return shorter(byte)
        if byte in seen:
            return seen[byte] / (sum(seen.values()) + len(seen))
        left = 1 - sum(shorter(b) for b in seen)
        return len(seen) / (sum(seen.values()) + len(seen)) * shorter(byte) / left

    grams = language_id._grams(np.frombuffer(learned, np.uint8), np.array([0, len(learned)]))
    model = language_id.Model(grams.astype(np.int64), np.ones(len(grams)))
    whole = b" " * 4 + asked
    bits = -sum(math.log2(chance(whole[i - 4 : i], whole[i])) for i in range(4, len(whole)))
    assert model.code_lengths(np.frombuffer(asked, np.uint8), np.array([0, len(asked)]))[0] == pytest.approx(bits, rel=1e-4)


def test_languages_leave_each_other_alone(spark):
    rows = [(i, prose(i, 40, f"w{i % 3} k{i % 3}x t{i % 3}".split()), f"l{i % 3}", "") for i in range(60)]
    some, more = (language_id.fit_languages(spark.createDataFrame([r for r in rows if r[2] in names], SCHEMA)) for names in (["l1"], ["l0", "l1", "l2"]))
    assert np.array_equal(some["l1"].bits, more["l1"].bits) and np.array_equal(some["l1"].move, more["l1"].move)


def test_regular_words_keep_their_own_ids(spark):
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    rows = spark.createDataFrame([(t, t) for t in texts], "text string, copy string").coalesce(1)
    for row in encoding.encode(rows, read_tokenizer()).collect():
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == tokenizer.encode(row.copy, add_special_tokens=False).ids


def test_classifier_on_held_out_texts(spark):
    noise = "$$$ ### !!!".split()
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60, noise), i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows[:150], "doc_id long, text string, quality int")
    model = quality_classifier.fit_classifier(labelled)
    asked = spark.createDataFrame([r[1:] for r in rows[150:]] + [(None, None), ("", None)], "text string, score int")
    scores = quality_classifier.with_quality(asked.withColumnRenamed("score", "quality"), model).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scores if r.quality is not None)
    assert len(scores) == 52 and all(0 <= r.score <= 1 for r in scores)
    empty = quality_classifier.fit_classifier(labelled.limit(0))
    assert quality_classifier.with_quality(asked.select("text"), empty).first().score == 0.5


def test_unigram_scores_match_a_plain_count(documents):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), "\n"]

    training = documents.where("doc_id % 3 <> 1")
    counts = Counter(t for r in training.collect() for t in tokens(r.text))
    total = sum(counts.values())
    for row in language_model.score_texts(documents.select("text", F.col("text").alias("copy")), training).collect():
        own = tokens(row.copy)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_pair_counts_match_a_plain_count(spark):
    texts = ["sol y luna", "Sol y mar", "sol y", None, prose(4, 300)]
    words = [[None, *(t or "").lower().split(), "\n"] for t in texts]
    true = Counter(pair for w in words for pair in pairwise(w))
    counts = language_model.count_ngrams(spark.createDataFrame([(t,) for t in texts], "text string")).where("pairs")
    assert sorted(r.n for r in counts.collect()) == sorted(true.values()) and 1 in true.values()


def test_ngrams_beyond_the_filter_are_looked_up(spark, documents):
    rows = documents.select("doc_id", "text").where("doc_id IS NOT NULL").distinct()
    whole = {r.doc_id: r.score for r in language_model.score_texts(rows, documents).collect()}
    for most in (1, 300):
        parts = language_model.score_texts(rows, documents, most_entries=most).collect()
        assert len(parts) == len(whole)
        for row in parts:  # a filter may take a few unseen n-grams for seen ones
            assert row.score == pytest.approx(whole[row.doc_id], rel=0.02)


def test_a_model_in_blocks_gives_the_same_counts(spark, documents, monkeypatch):
    rows = documents.select("doc_id", "text", F.lower("text").alias("copy"))
    rows = rows.union(rows.limit(5))
    training = documents.where("doc_id % 3 <> 1")
    exact = ["doc_id", "copy", "n_tokens", "n_known", "train_tokens", F.round("base_score", 6)]
    whole = language_model.score_texts(rows, training).select(*exact)
    monkeypatch.setattr(language_model, "_SLICE", 12)
    monkeypatch.setattr(language_model, "_BLOCK", 9)
    parts = language_model.score_texts(rows, training, most_entries=1).select(*exact)
    assert Counter(map(tuple, parts.collect())) == Counter(map(tuple, whole.collect()))


def test_a_model_in_blocks_takes_less_room_than_its_texts(spark):
    # made-up texts whose pairs are nearly all rare
    draw = random.Random(8)
    texts = [" ".join(f"{draw.randrange(2000):x}" for _ in range(1000)) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def held():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    before = held()
    assert language_model.score_texts(rows, rows, most_entries=1).count() == 200
    assert 0 < held() - before < sum(map(len, texts))


def test_probabilities_add_up_to_at_most_one(spark):
    # made-up texts with frequent and rare words
    draw = random.Random(6)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6))}" for _ in range(400)) for _ in range(250)]
    counts = language_model.count_ngrams(spark.createDataFrame([(t,) for t in texts], "text string"))
    model = language_model.build_filter(counts)
    part = next(text_slices(pa.array([" ".join(sorted({w for t in texts for w in t.split()}))])))
    words = np.unique(language_model.tokens_of(part)[0])
    ends = words[np.random.default_rng(1).choice(len(words), 200)]
    totals = [np.sum(10.0 ** model.log_probabilities(words, np.full(len(words), before))[0]) for before in ends]
    assert len(words) > 2000 and 0.5 < min(totals) and max(totals) <= 1


def test_seen_pairs_score_higher(spark):
    training = spark.createDataFrame([("alpha beta " * 50 + "gamma delta " * 50,)], "text string")
    rows = spark.createDataFrame([("alpha beta",), ("alpha delta",)], "text string").withColumn("copy", F.col("text"))
    score = {r.copy: r.score for r in language_model.score_texts(rows, training).collect()}
    assert score["alpha beta"] > score["alpha delta"]


def test_archives_round_trip(spark, tmp_dir):
    page, other = "<p>copy</p>" * 20, "<p>ü</p>\r\n\r\nWARC/1.1\r\n" * 9
    rows = [(5, "http://a/", page), (3, "http://b/ö x", page), (9, None, page), (1, "u", other), (2, "u", None), (4, "u", "short"), (6, "u", "short"), (None, "u", page), (7, "u", "")]
    folder = f"file://{tmp_dir}/archives"
    manifest = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, file_bytes=300)
    assert manifest.count() == len({r.file for r in manifest.collect()}) and not [f for f in os.listdir(f"{tmp_dir}/archives") if f.startswith(".p")]
    got = {r.page_id: r for r in archives.read_archives(manifest, folder).collect()}
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), got[page_id]
        refers_to = 3 if page_id in (5, 9) else None
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(payload), hashlib.sha256(payload).hexdigest(), refers_to)
        assert row.html == (None if refers_to else html or "")


def test_url_rules_and_links(spark):
    link = '<a href="http://bad.net/x">x</a>'
    rows = [(1, "http://Bad.NET/a", ""), (2, "http://friend.com/", link), (3, "http://calm.com/x?y", "<a href='/z'>"), (4, None, None), (5, "no host", ""), (6, "http://en.example.net/en/1", ""), (7, "http://net", "")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), url_filter.RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(1, 8)] == [
        ("bad.net", "/a", "net/", "block"),
        ("friend.com", "/", None, "block"),
        ("calm.com", "/x", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("en.example.net", "/en/1", "example.net/en/", "allow"),
        ("net", "", None, "allow"),
    ]


def test_links_to_blocked_hosts_without_pages_count(spark):
    links = ["http://Bad.net", "//bad.net/x?y", "https://example.com/de/1", "http://example.com/en/1", "http://example.net/en/1"]
    rows = [(i, f"http://site{i}.com/", f'<a href="{link}">x</a>') for i, link in enumerate(links)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), url_filter.RULES)
    assert {r.page_id: r.verdict for r in got.collect()} == dict(enumerate(["block", "block", "allow", "allow", "allow"]))
    alone = got.sparkSession.createDataFrame(rows[2:3], "page_id long, url string, html string")
    assert url_filter.judge_urls(alone, url_filter.RULES).first().verdict == "block"


def test_many_sites_that_link_to_a_blocked_host_are_judged_like_one(spark):
    rows = [(i, f"http://site{i}.com/", '<a href="http://bad.net/x">x</a>') for i in range(20)]
    rows += [(20, "http://other.com/", '<a href="http://bad.net/">x</a> <a href="http://fine.com/">x</a> <a href="http://good.com/">x</a>')]
    for chosen in (rows[:1], rows):
        got = url_filter.judge_urls(spark.createDataFrame(chosen, "page_id long, url string, html string"), url_filter.RULES)
        assert {r.page_id for r in got.collect() if r.verdict == "block"} == {r[0] for r in chosen} - {20}


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(600, 8)))]
    vectors += [(600 + i, vectors[0][1]) for i in range(60)] + [vectors[3], (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = {}
    for row in vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    good = dict(v for v in vectors if v[0] is not None and v[0] < 900)
    ids, matrix = np.array(list(good)), np.array(list(good.values()))
    hits = 0
    for query in (i for i in good if i % 20 == 0):
        scores = np.round(matrix @ np.array(good[query]), 9)
        true = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:20]
        assert len(got[query]) == 20
        hits += len(set(true) & set(got[query]))
    assert hits >= 0.9 * 20 * len(got) and len(got) == 33


@pytest.mark.parametrize("step", [near_duplicates.near_duplicate_classes, lambda d: packing.pack(d, read_tokenizer()), lambda d: language_model.score_texts(d, d)])
def test_empty_tables(spark, step):
    assert step(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_gives_counts_back_and_grows(spark):
    texts = [" ".join(f"w{i}" for i in range(n) for _ in range(1 + i % 9)) for n in (400, 40_000)]
    for text in texts:
        counts = language_model.count_ngrams(spark.createDataFrame([(text,), (None,)], "text string"))
        model = language_model.build_filter(counts)
        rows = counts.collect()
        found = model.level(np.array([r.key for r in rows], np.int64).astype(np.uint64))
        true = np.array([r.level for r in rows])
        assert model.least == 1 and (found >= true).all() and (found == true).mean() > 0.95
        entries = sum(r.level for r in rows)
        assert entries <= len(model.data) <= entries + 256 * 129  # a byte each, and a little room per segment


def test_older_result_columns_are_replaced(spark):
    rows = spark.createDataFrame([(i, f"{prose(i, 60)}", "aa", 1) for i in range(4)], "doc_id long, text string, lang string, quality int")
    older = {c: F.lit("older") for c in ("n_words", "kept", "score", "lang_pred", "ids", "decoded", "n_tokens")}
    old = rows.withColumns(older)
    judged = quality_rules.judge(old.withColumn("stratum", F.col("lang")), rows.select("doc_id", "quality"))
    assert {r.n_words for r in judged.collect()} == {60}
    named = language_id.with_language(old, language_id.fit_languages(rows))
    assert {(r.lang_pred, r.n_words) for r in named.collect()} == {("aa", "older")}
    assert all(r.score < 0 and r.n_tokens == 61 for r in language_model.score_texts(old, rows).collect())
    assert all(0 <= r.score <= 1 for r in quality_classifier.with_quality(old, quality_classifier.fit_classifier(rows)).collect())
    assert all(isinstance(r.ids, (bytes, bytearray)) for r in encoding.encode(old, read_tokenizer()).collect())
