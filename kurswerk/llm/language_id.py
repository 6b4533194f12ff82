"""Language identification by prediction by partial matching.

For each language, byte counts after contexts of up to ``ORDER`` bytes give a
probability for every next byte. A byte not seen after a context is reached by an
escape to the next shorter one, with the bytes already ruled out left out there
(escape method C), down to a uniform choice. The language whose frozen statistics
give a text the shortest exact code length wins.

As the statistics are frozen, the probabilities of all contexts are worked out
once, and following the longest known context is a walk through a table. Many
pieces of text walk at once, so a pass over a text costs two lookups a byte.

Each language has a table of its own, with its most frequent contexts if there are more
than ``TABLE_CELLS`` allows, so languages don't affect each other's code lengths. Counts come
from about ``SAMPLE_PER_LANGUAGE`` texts of each language, picked evenly by a hash of
their id; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.llm.text_arrays import text_slices
from kurswerk.session import ship_package
from kurswerk.sources.tables import read_table

ORDER = 4
SAMPLE_PER_LANGUAGE = 600
TABLE_CELLS = 1 << 21  # bound of each language's table: its contexts x bytes
UNDETERMINED = "und"
_PIECE = 256


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte with the ``ORDER`` bytes before it as one number; spaces stand before each text."""
    lengths = np.diff(offsets)
    padded = np.full(len(data) + ORDER * len(lengths), 32, np.uint64)
    place = np.arange(len(data)) + ORDER * (np.repeat(np.arange(len(lengths)), lengths) + 1)
    padded[place] = data
    gram = padded[place]
    for k in range(1, ORDER + 1):
        gram = gram | padded[place - k] << np.uint64(8 * k)
    return gram


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).to_numpy(zero_copy_only=False)
        for part in text_slices(batch.column(1)):
            grams = _grams(part.data, part.offsets)
            owner = np.repeat(languages[part.first : part.last], np.diff(part.offsets))
            for language in set(languages[part.first : part.last]):
                found, counts = np.unique(grams[owner == language], return_counts=True)
                names = pa.array([language] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(found.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


class Model:
    """Code lengths and moves for each known context of a language."""

    def __init__(self, gram: np.ndarray, count: np.ndarray):
        used = np.unique(gram & 255)
        self.symbol = np.full(256, len(used), np.int64)  # the last symbol stands for all other bytes
        self.symbol[used] = np.arange(len(used))
        symbols = len(used) + 1
        contexts = self._contexts(gram >> 8, count, max(1, TABLE_CELLS // symbols))
        states = sum(map(len, contexts))
        self.bits = np.zeros((states, symbols + 1), np.float32)  # one more symbol: past the end, costs nothing
        self.move = np.zeros((states, symbols + 1), np.int32)
        others = 256 - len(used)
        chance = np.full((1, symbols), 1 / 256)
        chance[:, -1] = others / 256
        first = 0
        for k, known in enumerate(contexts):
            mask = (1 << 8 * k) - 1
            at = np.searchsorted(known, gram >> 8 & mask)
            held = (at < len(known)) & (known[np.minimum(at, len(known) - 1)] == (gram >> 8 & mask))
            counts = np.zeros((len(known), symbols))
            np.add.at(counts, (at[held], self.symbol[gram[held] & 255]), count[held])
            shorter = chance[np.searchsorted(contexts[k - 1], known & (mask >> 8))] if k else chance
            chance = self._blend(counts, shorter)
            code = -np.log2(np.maximum(chance, 1e-30))
            code[:, -1] += np.log2(max(others, 1))
            self.bits[first : first + len(known), :symbols] = code
            first += len(known)
        self._link(contexts, used)
        self.start = self._state(contexts, np.array([int.from_bytes(b" " * ORDER, "big")]))[0]

    @staticmethod
    def _contexts(context: np.ndarray, count: np.ndarray, most: int) -> list[np.ndarray]:
        """Known contexts by length, the most frequent ones if they exceed the bound; shorter ones come first."""
        levels = []
        for k in range(ORDER + 1):
            found, place = np.unique(context & ((1 << 8 * k) - 1), return_inverse=True)
            levels.append((found, np.bincount(place, count)))
        sizes = np.sort(np.concatenate([n for _, n in levels]))[::-1]
        least = sizes[most] + 1 if len(sizes) > most else 0
        return [found[(n >= least) | (k == 0)] for k, (found, n) in enumerate(levels)]

    @staticmethod
    def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Escape method C with exclusion: what a context has not seen is left to the shorter one."""
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        rest = np.where(counts > 0, 0, shorter)
        left = rest.sum(1, keepdims=True)
        escape = np.where(left > 0, kinds, 0)
        passed = rest / np.where(left > 0, left, 1)
        return np.where(total > 0, (counts + escape * passed) / np.maximum(total + escape, 1), shorter)

    def _state(self, contexts: list[np.ndarray], text: np.ndarray) -> np.ndarray:
        """The number of the longest known context that each text ends with."""
        found, first = np.zeros(len(text), np.int64), 0
        for k, known in enumerate(contexts):
            tail = text & ((1 << 8 * k) - 1)
            at = np.minimum(np.searchsorted(known, tail), len(known) - 1) if len(known) else np.zeros(len(text), int)
            found = np.where(known[at] == tail, first + at, found) if len(known) else found
            first += len(known)
        return found

    def _link(self, contexts: list[np.ndarray], used: np.ndarray) -> None:
        # a short context can't grow into a long one that starts with other bytes: only its own bytes are known
        first = 0
        for k, known in enumerate(contexts):
            for s, byte in enumerate(used):
                text = (known << 8 | int(byte)) & ((1 << 8 * ORDER) - 1)
                self.move[first : first + len(known), s] = self._state(contexts[: k + 2], text)
            first += len(known)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that the language needs for each text. Texts are cut into pieces that walk side by side;
        each piece first walks the bytes before it, which restores its context."""
        lengths = np.diff(offsets)
        pieces = -(-lengths // _PIECE)
        row = np.repeat(np.arange(len(lengths)), pieces)
        number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = offsets[row] + number * _PIECE
        end = np.minimum(start + _PIECE, offsets[row + 1])
        symbols = np.append(self.symbol[data], self.bits.shape[1] - 1)
        state = np.full(len(row), self.start, np.int64)
        inner = np.flatnonzero(number)
        for k in range(ORDER, 0, -1):
            state[inner] = self.move[state[inner], symbols[start[inner] - k]]
        total = np.zeros(len(row))
        for k in range(int((end - start).max()) if len(row) else 0):
            seen = symbols[np.where(start + k < end, start + k, len(data))]
            total += self.bits[state, seen]
            state = self.move[state, seen]
        return np.bincount(row, total, minlength=len(lengths))


def fit_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, Model]:
    """A model per language from rows of ``doc_id``, ``lang`` and ``text``; rows without text or language are ignored."""
    ship_package(labelled.sparkSession)
    known = labelled.where("lang IS NOT NULL AND length(text) > 0")
    # one number per language reaches the driver, so the sample is taken in the scan and no text is shuffled
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    picked = F.lit(False)
    for language, size in sorted(known.groupBy("lang").count().collect()):
        picked |= (F.col("lang") == language) & (place < sample_per_language / size)
    sample = known.where(picked)
    counts = sample.select("lang", F.lower("text").alias("text")).mapInArrow(_count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().sort_by("lang")
    names = counts["lang"].combine_chunks().dictionary_encode()
    languages, first = names.dictionary.to_pylist(), np.searchsorted(names.indices.to_numpy(), np.arange(len(names.dictionary) + 1))
    gram, n = counts["gram"].to_numpy(), counts["n"].to_numpy()
    return {name: Model(gram[a:b], n[a:b]) for name, a, b in zip(languages, first[:-1], first[1:], strict=True)}


def with_language(rows: DataFrame, models: dict[str, Model], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to rows; ``text`` itself is left out.

    The score is the language's probability given the text, all languages being as
    likely before. Null texts and texts without a letter are ``und`` with score 0, as
    is every text if no language is known. Ties go to the first language by name. Older
    columns of these names are replaced.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(models)
    others = [c for c in rows.columns if c not in (text, "lang_pred", "score")]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = [], []
            for part in text_slices(batch.column(0)):
                bits = np.stack([m.code_lengths(part.data, part.offsets) for m in known.values()], 1)
                best = bits.argmin(1)
                names.append(np.array(list(known), object)[best])
                scores.append(1 / np.exp2(-(bits - bits.min(1, keepdims=True))).sum(1))
            readable = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            names = np.where(readable, np.concatenate([*names, np.zeros(0, object)]), UNDETERMINED)
            scores = np.where(readable, np.concatenate([*scores, np.zeros(0)]), 0.0)
            columns = [*batch.columns[2:], pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*others, "lang_pred", "score"])

    if not models:
        return rows.select(*others, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    schema = rows.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.select(F.lower(text).alias("_text"), readable.alias("_readable"), *others).mapInArrow(identify, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is never learned from."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    models = fit_languages(documents.where(~held_out))
    return with_language(documents.select("doc_id", held_out.alias("held_out"), "text"), models)
