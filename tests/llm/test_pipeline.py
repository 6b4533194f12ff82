"""The whole corpus pipeline on a small made-up folder against its stages worked out by hand."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from kurswerk.llm.token_ids import read_tokenizer


def test_pipeline_keeps_one_of_each_sound_document(spark, tmp_dir):
    # made-up prose, and made-up junk that the labels call bad
    draw = random.Random(12)
    words = ["".join(draw.choices("abdeghilmnoprstu", k=draw.randint(3, 9))) for _ in range(900)]
    good = {i: " ".join(draw.choices(words, k=120)) for i in range(120)}
    junk = {i: " ".join(draw.choices(["$$$", "###", "win", "cash", "now!!"], k=4) + draw.choices(words[:40], k=90)) for i in range(200, 320)}
    texts = good | junk | {400: good[0], 401: good[1] + " " + words[0], 402: "too short", 403: None, 404: "again and again " * 60}
    rows = [(i, t, "xx", "src", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_dir}/documents.parquet")
    labels = [(i, 1, 0) for i in good] + [(i, 0, 0) for i in junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, tmp_dir).collect()
    # short and repeating texts fail the rules, junk the classifier, and the copies are near duplicates
    assert {p.doc_id for p in pieces} == set(good)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for i in list(good)[:20]:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(bytes(p.ids), "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(good[i], add_special_tokens=False).ids, 1]
