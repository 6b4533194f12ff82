"""Quality classifier: support vectors over n-grams scaled by naive Bayes ratios.

A text is the set of its byte trigrams and word pairs, hashed to ``FEATURES``
cells. On labelled texts each cell gets the log ratio of how often good and bad
texts hold it; a linear model with hinge loss is then fitted to the indicators
scaled by these ratios, by dual coordinate descent, and its margins are turned
into probabilities on texts it has not seen.

The model is fitted on about ``SAMPLE_PER_CLASS`` labelled texts of each class,
picked evenly by a hash of their id; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.llm.text_arrays import RangeHash, find_words, mix, sums_by_run, text_slices
from kurswerk.session import ship_package
from kurswerk.sources.tables import read_table

FEATURES = 1 << 20
SAMPLE_PER_CLASS = 3000
_TOP = np.uint64(44)  # keeps the 20 high bits of a hash


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature cells of each text, in order of text, and where each text's cells begin."""
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(offsets))
    wide = data.astype(np.uint64)
    inside = row[2:] == row[:-2] if len(data) > 2 else np.zeros(0, bool)
    trigrams = (wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:])[inside] if len(data) > 2 else wide[:0]
    words = find_words(data, offsets)
    hashes = RangeHash(data).of(words.start, words.end)
    same = words.row[1:] == words.row[:-1]
    pairs = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])[same]
    keys = np.concatenate(
        [
            row[2:][inside] << np.uint64(20) | mix(trigrams) >> _TOP,
            words.row[1:][same].astype(np.uint64) << np.uint64(20) | pairs >> _TOP,
        ]
    )
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(rows + 1, dtype=np.uint64) << np.uint64(20))
    return (keys & np.uint64(FEATURES - 1)).astype(np.int64), first


class Model:
    """Weights per cell, bias, and the line that turns margins into log odds."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float, shift: float):
        self.weights, self.bias, self.slope, self.shift = weights, bias, slope, shift

    def scores(self, cells: np.ndarray, first: np.ndarray) -> np.ndarray:
        margin = sums_by_run(self.weights[cells].astype(np.float64), first) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500)))


def _descend(texts: list[np.ndarray], sign: np.ndarray, ratio: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss: each step solves for one text's multiplier exactly."""
    weights, bias = np.zeros(FEATURES), 0.0
    alpha = np.zeros(len(texts))
    norms = np.array([np.dot(ratio[t], ratio[t]) + 1 for t in texts])
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(texts)):
            scaled = ratio[texts[i]]
            slack = sign[i] * (np.dot(weights[texts[i]], scaled) + bias) - 1
            new = min(max(alpha[i] - slack / norms[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[texts[i]] += step * scaled
                bias += step
                alpha[i] = new
    return weights, bias


def _fit_odds(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log odds over the margin, by Newton's method with softened targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margin / (np.abs(margin).mean() or 1), np.ones(len(margin))])
    line = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        curve = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(curve, x @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    return float(max(line[0], 1e-3) / (np.abs(margin).mean() or 1)), float(line[1])


def fit(texts: list[np.ndarray], good: np.ndarray, cost: float = 0.1, passes: int = 8) -> Model:
    """Fit on texts given as arrays of distinct cells. With one class only, its smoothed share is every score."""
    if len(texts) < 10 or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(FEATURES, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    aside = np.arange(len(texts)) % 5 == 4
    known = [t for t, a in zip(texts, aside, strict=True) if not a]
    kept = good[~aside]

    def shares(wanted: bool) -> np.ndarray:
        held = [t for t, g in zip(known, kept, strict=True) if g == wanted]
        counts = np.bincount(np.concatenate([*held, np.zeros(0, np.int64)]), minlength=FEATURES) + 1.0
        return counts / (len(held) + 2)

    ratio = np.log(shares(True) / shares(False))
    weights, bias = _descend(known, np.where(kept, 1.0, -1.0), ratio, cost, passes)
    weights *= ratio
    margin = np.array([weights[t].sum() + bias for t, a in zip(texts, aside, strict=True) if a])
    return Model(weights.astype(np.float32), bias, *_fit_odds(margin, good[aside]))


def _cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            cells, first = text_features(part.data, part.offsets)
            found = [cells[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            marks = batch.column(0).slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays([marks, pa.array(found, pa.binary())], ["quality", "cells"])


def fit_classifier(labelled: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on rows of ``doc_id``, ``text`` and ``quality`` (1 good, 0 bad; others are ignored)."""
    ship_package(labelled.sparkSession)
    known = labelled.where("quality IN (0, 1) AND text IS NOT NULL")
    sizes = dict(known.groupBy("quality").count().collect())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    shares = {q: min(1.0, sample_per_class / n) for q, n in sizes.items()}
    picked = F.lit(False)
    for quality, share in sorted(shares.items()):
        picked |= (F.col("quality") == quality) & (place < share)
    rows = known.where(picked).select(F.col("quality").cast("int"), "text").mapInArrow(_cells_of, "quality int, cells binary")
    rows = sorted((bytes(r.cells), r.quality) for r in rows.collect())
    texts = [np.frombuffer(cells, np.int32).astype(np.int64) for cells, _ in rows]
    order = np.random.default_rng(3).permutation(len(texts))
    model = fit([texts[i] for i in order], np.array([rows[i][1] == 1 for i in order], bool))
    if len(shares) == 2:  # the sample holds more of the rarer class than the documents do
        model.shift += float(np.log(shares[0] / shares[1]))
    return model


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    return np.concatenate([*(model.scores(*text_features(p.data, p.offsets)) for p in text_slices(texts)), np.zeros(0)])


def with_quality(rows: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely good) to rows; ``text`` itself is left out.

    Null and empty texts hold no n-gram and get the score of the bias alone. An older
    column ``score`` is replaced. A worker holds about 100 bytes for each byte of its
    longest text.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    others = [c for c in rows.columns if c not in (text, "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(_scores(batch.column(0), shared.value))], [*others, "score"])

    ordered = rows.select(text, *others)
    schema = rows.select(*others, F.lit(0.0).alias("score")).schema
    return ordered.mapInArrow(score, schema)


def labelled_texts(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """Documents with their label; of several labels of one document the best counts."""
    marks = labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("_quality"))
    marks = marks if usable is None else marks.where(usable)
    joined = documents.join(marks, F.col("doc_id") == F.col("_id"))
    return joined.select("doc_id", "text", F.col("_quality").alias("quality"))


def fold(key: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; two of three folds of the labels are learned from, the third is held out."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = fit_classifier(labelled_texts(documents, labels, fold("_id", 3) != 1))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    scored = with_quality(documents.select("doc_id", held_out, "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``documents`` that are more likely good than bad, with all their columns.

    The classifier learns from all labels of the folder's own ``documents``, as an
    earlier filter may have removed the bad examples from the rows given here.
    """
    model = fit_classifier(labelled_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
    shared = spark.sparkContext.broadcast(model)
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), shared.value) >= 0.5))

    return documents.mapInArrow(keep, documents.schema)
