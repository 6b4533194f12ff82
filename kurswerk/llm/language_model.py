"""Language model scores from a log-frequency Bloom filter of n-gram counts.

Words and word pairs are counted over all training texts. A count is quantised to
its logarithm, and an n-gram enters the filter once for every level up to its own,
so probing one level after the other until a miss gives the count back. The filter
grows with the n-grams, a byte for each entry, and goes to every worker. The
probability of a token mixes that of its pair with the smoothed share of the token
itself.

A filter also finds a few n-grams that never occurred. Over a large vocabulary such false
hits would add up to more than a whole, so a pair can raise a token's share only by a factor
that grows as hits by chance get rarer, level by level. With counts of pairs rounded
down and those of what they follow rounded up, the probabilities after any token stay within 1.

A worker must be able to hold the filter. If a corpus may need more than ``MOST_ENTRIES``,
the filter is dealt into blocks by key that never come together. Texts are then scored in slices
of a few MB: each asks every block once for its distinct words and pairs. So scores rest
on all n-grams at every size, and what is moved grows with the texts.

Beside it every text gets an exact unigram score. Counts of the most frequent
tokens go to every worker; rarer tokens are looked up by a join. Blocks hold the exact counts of
their words, so slices get these with the same question.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurswerk.llm.text_arrays import ASCII_LOWER, RangeHash, TextSlice, find_words, mix, sums_by_run, text_slices
from kurswerk.session import materialize, ship_package
from kurswerk.sources.tables import read_table

MOST_ENTRIES = 1 << 27
PROBES = 5
LOG_BASE = 1.5
FREQUENT_TOKENS = 1 << 19
PAIR_WEIGHT, PAIR_DOUBT = 0.4, 200.0
FALSE_SHARE = 0.25  # what false hits of pairs may add up to
FALSE_HITS = (1 - np.exp(-PROBES / 8)) ** PROBES  # with a byte for each entry
_SEGMENTS = 256
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_FLUSH = 1 << 21
_SLICE, _BLOCK = 23, 25  # a slice has about 2**23 bytes of text; a block has the n-grams of at most 2**25
_RESULT_TYPES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
_RESULTS = [field.split()[0] for field in _RESULT_TYPES.split(", ")]
_MODEL = "block long, pairs boolean, held binary, counts binary, grams long, n long"
_MODEL_FIELDS = pa.schema({"block": pa.int64(), "pairs": pa.bool_(), "held": pa.binary(), "counts": pa.binary(), "grams": pa.int64(), "n": pa.int64()})


def tokens_of(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, lower case, with an end after each text; the token before each; where texts begin."""
    data = ASCII_LOWER[part.data]
    words = find_words(data, part.offsets)
    tokens = np.insert(RangeHash(data).of(words.start, words.end), words.first[1:], _END)
    first = words.first + np.arange(len(words.first))
    before = np.concatenate([[_START], tokens[:-1]])
    before[first[:-1]] = _START
    return tokens, before, first


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def levels(count: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(count) / np.log(LOG_BASE) + 1e-9).astype(np.int64)


# the least and the largest count of each level
_LEAST = np.concatenate([[0.0], np.ceil(LOG_BASE ** np.arange(100.0) - 1e-9)])
_MOST = np.concatenate([[0.0], np.ceil(LOG_BASE ** np.arange(1, 101.0) - 1e-9) - 1])
# by what factor a pair of each level can raise a token's share, and what all shares are divided by for that
_RISE = np.concatenate([[0.0], FALSE_SHARE / np.maximum(2 * FALSE_HITS, 1e-15) ** np.arange(1, 101.0).clip(max=9)])
_ROOM = 1 + 2 * (FALSE_SHARE + FALSE_HITS)


def _spots(keys: np.ndarray, level: np.ndarray, width: int, start: np.ndarray | int = 0) -> Iterator[np.ndarray]:
    """The filter bits of keys at a level, one array per probe, in segments of ``width`` bits from ``start``."""
    h = mix(keys ^ mix(level.astype(np.uint64)))
    step = h >> np.uint64(32) | np.uint64(1)
    for k in range(PROBES):
        yield np.uint64(start) + (((h + np.uint64(k) * step) & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32))


def _set_bits(keys: np.ndarray, level: np.ndarray, width: int) -> bytes:
    """A segment of the filter that holds each key at every level up to its own."""
    each = 1 + np.arange(level.sum()) - np.repeat(np.cumsum(level) - level, level)
    bits = np.zeros(width, bool)
    for spot in _spots(np.repeat(keys, level), each, width):
        bits[spot.astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _held_levels(data: np.ndarray, keys: np.ndarray, width: int, start: np.ndarray) -> np.ndarray:
    """Levels of counts: probe one after the other until a miss."""
    found, live, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
    while len(live) and level <= 100:
        held = np.ones(len(live), bool)
        for spot in _spots(keys[live], np.array([level]), width, start[live]):
            held &= (data[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        live = live[held]
        found[live] = level
        level += 1
    return found


def log_chances(own: np.ndarray, context: np.ndarray, pair_level: np.ndarray, space: float) -> np.ndarray:
    """log10 probabilities of tokens from their own counts, those of the tokens before them and the levels of the pairs."""
    share = (own + 0.5) / space
    weight = PAIR_WEIGHT * context / (context + PAIR_DOUBT)
    follows = np.minimum(_LEAST[pair_level] / np.maximum(context, 1), _RISE[pair_level] * share) / _ROOM
    return np.log10(weight * follows + (1 - weight) * share)


class Filter:
    least = 1  # the lowest level that it holds

    def __init__(self, segments: dict[int, bytes], width: int, total: int, distinct: int, frequent: tuple[np.ndarray, np.ndarray]):
        self.width, empty = width, bytes(width // 8)
        self.data = np.frombuffer(b"".join(segments.get(i, empty) for i in range(_SEGMENTS)), np.uint8)
        self.total, self.space = total, total + 0.5 * (distinct + 1)
        self.keys, self.counts = frequent

    def level(self, keys: np.ndarray) -> np.ndarray:
        return _held_levels(self.data, keys, self.width, (keys >> np.uint64(56)) * np.uint64(self.width))

    def exact(self, keys: np.ndarray) -> np.ndarray:
        """Exact counts of frequent tokens, -1 for others."""
        return _look_up(keys, self.keys, self.counts, -1)

    def log_probabilities(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability after the one before it, and the token's exact count or -1."""
        distinct, place = np.unique(np.concatenate([tokens, before]), return_inverse=True)
        distinct[distinct == _START] = _END  # as many texts begin as end
        exact, level = self.exact(distinct), self.level(distinct)
        own = np.where(exact >= 0, exact, _LEAST[level])[place[: len(tokens)]]
        context = np.where(exact >= 0, exact, _MOST[level])[place[len(tokens) :]]
        return log_chances(own, context, self.level(pair_keys(before, tokens)), self.space), exact[place[: len(tokens)]]


def _look_up(keys: np.ndarray, known: np.ndarray, counts: np.ndarray, missing: int) -> np.ndarray:
    if not len(known):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, counts[at], missing)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress numbers by bytes of equal weight, as their high bytes are mostly 0."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.uint64).ravel()


def _unpack_all(column: pa.ChunkedArray, steps: bool = False) -> list[np.ndarray]:
    """The numbers of each row; ``steps`` between sorted keys are added up."""
    return [np.cumsum(x, dtype=np.uint64) if steps else x for x in map(_unpack, column.to_pylist())]


def _counted(keys: list[np.ndarray], pairs: bool, shift: int) -> pa.RecordBatch:
    """Distinct keys with counts, as one row per block of the key space."""
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    block = (found >> np.uint64(shift)).astype(np.int64)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(block)]])
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    columns = [
        pa.array(block[cuts[:-1]]),
        pa.array([pairs] * len(spans)),
        pa.array([_pack(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
        pa.array([_pack(counts[a:b]) for a, b in spans], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["block", "pairs", "keys", "counts"])


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of one block and the sums of their counts."""
    found, place = np.unique(np.concatenate(_unpack_all(table["keys"], steps=True)), return_inverse=True)
    return found, np.bincount(place, np.concatenate(_unpack_all(table["counts"]))).astype(np.int64)


def _merge(table: pa.Table) -> pa.Table:
    found, sums = _summed(table)
    columns = [found.astype(np.int64), sums, levels(sums), np.full(len(found), table["pairs"][0].as_py())]
    return pa.table([*map(pa.array, columns)], ["key", "n", "level", "pairs"])


def text_size(texts: DataFrame, text: str = "text") -> int:
    """Bytes of all texts and three for each, which is no less than the entries of their filter."""
    return texts.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(3).cast("long"))).first()[0] or 0


def _shift(size: int) -> int:
    """How far keys are shifted to get their block."""
    return 64 - max(4, (size >> _BLOCK).bit_length())


def _block_counts(documents: DataFrame, shift: int, kept_bits: int) -> DataFrame:
    """Packed ``keys`` and ``counts`` of the words and pairs of ``text`` by ``block``; blocks repeat and must be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, held = [], [], 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                tokens, before, _ = tokens_of(part)
                words.append(tokens)
                pairs.append(pair_keys(before, tokens) & np.uint64(kept_bits))
                held += len(tokens)
                if held > _FLUSH:
                    yield _counted(words, False, shift)
                    yield _counted(pairs, True, shift)
                    words, pairs, held = [], [], 0
        if held:
            yield _counted(words, False, shift)
            yield _counted(pairs, True, shift)

    return documents.select("text").mapInArrow(count, "block long, pairs boolean, keys binary, counts binary")


def count_ngrams(documents: DataFrame) -> DataFrame:
    """``key``, count ``n`` and its ``level`` for all words and pairs of ``text``."""
    blocks = _block_counts(documents, _shift(text_size(documents)), 2**64 - 1)
    return blocks.groupBy("block", "pairs").applyInArrow(_merge, "key long, n long, level long, pairs boolean")


def _segment(table: pa.Table) -> pa.Table:
    keys = table["key"].to_numpy().astype(np.uint64)
    bits = _set_bits(keys, table["level"].to_numpy(), table["width"][0].as_py())
    return pa.table([pa.array([int(keys[0] >> np.uint64(56))]), pa.array([bits], pa.binary())], ["segment", "bits"])


def build_filter(counts: DataFrame) -> Filter:
    """Gather the filter and the most frequent tokens."""
    steps = counts.groupBy("pairs", "level").agg(F.count("*").alias("grams"), F.sum("n").alias("n")).collect()
    words = [r for r in steps if not r.pairs]
    frequent = 1
    for level in range(max([1, *(r.level for r in steps)]), 0, -1):
        if sum(r.grams for r in words if r.level >= level) > FREQUENT_TOKENS:
            frequent = max(frequent, level + 1)
    width = 8 * (sum(r.grams * r.level for r in steps) // _SEGMENTS + 128)
    sized = counts.withColumn("width", F.lit(width).cast("long"))
    segments = sized.groupBy(F.shiftrightunsigned("key", 56).alias("at")).applyInArrow(_segment, "segment long, bits binary")
    top = counts.where(~F.col("pairs") & (F.col("level") >= frequent)).select("key", "n").toArrow()
    keys, numbers = top["key"].to_numpy().astype(np.uint64), top["n"].to_numpy()
    order = np.argsort(keys)
    found = {r.segment: bytes(r.bits) for r in segments.collect()}
    return Filter(found, width, sum(r.n for r in words), sum(r.grams for r in words), (keys[order], numbers[order]))


def _model_block(table: pa.Table) -> pa.Table:
    """One block of a dealt model: a filter of its pairs, or its words with their counts."""
    found, sums = _summed(table)
    block, pairs = table["block"][0].as_py(), table["pairs"][0].as_py()
    level = levels(sums)
    held = _set_bits(found, level, 8 * (int(level.sum()) + 128)) if pairs else _pack(np.diff(found, prepend=np.uint64(0)))
    row = {"block": block, "pairs": pairs, "held": held, "counts": None if pairs else _pack(sums), "grams": len(found), "n": int(sums.sum())}
    return pa.Table.from_pylist([row], _MODEL_FIELDS)


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """What one block knows of the keys of each slice: levels of pairs or counts of words, in the order asked."""
    keys = _unpack_all(asked["keys"], steps=True)
    sought = np.concatenate([np.zeros(0, np.uint64), *keys])
    if not (len(sought) and model.num_rows):
        found = np.zeros(len(sought), np.int64)
    elif model["pairs"][0].as_py():
        bits = np.frombuffer(model["held"][0].as_py(), np.uint8)
        found = _held_levels(bits, sought, 8 * len(bits), np.zeros(len(sought), np.uint64))
    else:
        found = _look_up(sought, _unpack_all(model["held"], steps=True)[0], _unpack_all(model["counts"])[0].astype(np.int64), 0)
    ends = np.cumsum([0, *map(len, keys)])
    packed = pa.array([_pack(found[a:b]) for a, b in pairwise(ends)], pa.binary())
    return asked.select(["slice", "block", "pairs"]).append_column("found", packed)


def _slice_tokens(texts: pa.ChunkedArray, kept_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, those before them, the keys of both as pairs, and where texts begin."""
    tokens, before, first = zip(*(tokens_of(part) for part in text_slices(texts)), strict=True)
    tokens, before = np.concatenate(tokens), np.concatenate(before)
    first = np.cumsum(np.concatenate([[0], *map(np.diff, first)]))
    return tokens, before, pair_keys(before, tokens) & np.uint64(kept_bits), first


def dealt_scores(rows: DataFrame, training: DataFrame, text: str, size: int) -> DataFrame:
    """The results of ``score_texts`` with a model in blocks, none of which meets another, for ``size`` bytes to learn from."""
    shift = _shift(size)
    kept_bits = 2**64 - 2 ** (shift - 32)  # 32 bits tell the pairs of a block apart far better than its filter does
    counted = _block_counts(training, shift, kept_bits).groupBy("block", "pairs")
    model = materialize(counted.applyInArrow(_model_block, _MODEL), "model")
    total, distinct = model.where("NOT pairs").agg(F.sum("n"), F.sum("grams")).first()
    space = total + 0.5 * (distinct + 1)
    others = [c for c in rows.columns if c != text]
    # equal rows share a slice whatever order they come in, so a slice can be read twice
    spread = F.xxhash64(*(c for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind))
    dealt = rows.withColumn("_slice", F.pmod(spread, F.lit((text_size(rows, text) >> _SLICE) + 1)))

    def ask(table: pa.Table) -> pa.Table:
        tokens, _, pairs, _ = _slice_tokens(table[text], kept_bits)
        keys = pa.Table.from_batches([_counted([tokens], False, shift), _counted([pairs], True, shift)]).drop_columns("counts")
        return keys.add_column(0, "slice", pa.array(np.full(len(keys), table["_slice"][0].as_py())))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, before, pairs, first = _slice_tokens(table[text], kept_bits)
        answers = answers.sort_by("block")  # so all keys are in order
        known = [answers.filter(pc.equal(answers["pairs"], kind))["found"] for kind in (False, True)]
        counts, level = (np.concatenate(_unpack_all(found)).astype(np.int64) for found in known)
        words = np.unique(tokens)
        own = counts[np.searchsorted(words, tokens)]
        context = counts[np.searchsorted(words, np.where(before == _START, _END, before))]  # as many texts begin as end
        chances = log_chances(own, context, level[np.unique(pairs, return_inverse=True)[1]], space)
        n = np.diff(first)
        base = sums_by_run(np.log10(own + 0.5), first) - n * np.log10(space)
        results = [n, sums_by_run((own > 0).astype(np.int64), first), np.full(len(n), total), base, sums_by_run(chances, first)]
        return pa.table([*(table[c] for c in others), *map(pa.array, results)], [*others, *_RESULTS])

    asked = dealt.groupBy("_slice").applyInArrow(ask, "slice long, block long, pairs boolean, keys binary")
    answers = asked.groupBy("block", "pairs").cogroup(model.groupBy("block", "pairs"))
    answers = answers.applyInArrow(_answer, "slice long, block long, pairs boolean, found binary")
    schema = T.StructType([*rows.select(*others).schema, *T.StructType.fromDDL(_RESULT_TYPES)])
    return materialize(dealt.groupBy("_slice").cogroup(answers.groupBy("slice")).applyInArrow(score, schema), "scores")


def score_texts(rows: DataFrame, training: DataFrame, text: str = "text", most_entries: int = MOST_ENTRIES) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to rows; ``text`` is left out.

    ``training`` holds the texts to learn from in ``text``. Null texts are empty and
    have one token, the end. Repeated rows count and are scored each on their own. Older
    columns of these names are replaced. Every worker gets the whole filter if it surely has
    no more than ``most_entries``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    others = [c for c in rows.columns if c not in (text, *_RESULTS)]
    size = text_size(training)
    if size > most_entries:
        return dealt_scores(rows.select(text, *others), training, text, size)
    counts = materialize(count_ngrams(training), "ngrams")
    model = build_filter(counts)
    shared = spark.sparkContext.broadcast(model)
    names = [*others, "row", "n_tokens", "known", "sum", "score", "rare"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, known = TaskContext.get().partitionId() << 36, shared.value
        for batch in batches:
            for part in text_slices(batch.column(0)):
                tokens, before, first = tokens_of(part)
                chances, exact = known.log_probabilities(tokens, before)
                seen = exact > 0
                n = part.last - part.first
                ends = np.concatenate([[0], np.cumsum(~seen)])[first].astype(np.int32)
                columns = [
                    np.arange(row, row + n),
                    np.diff(first),
                    sums_by_run(seen.astype(np.int64), first),
                    sums_by_run(np.where(seen, np.log10(np.maximum(exact, 0) + 0.5), 0.0), first),
                    sums_by_run(chances, first),
                ]
                rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[~seen].astype(np.int64)))
                row += n
                yield pa.RecordBatch.from_arrays([*[c.slice(part.first, n) for c in batch.columns[1:]], *map(pa.array, columns), rare], names)

    numbers = T.StructType.fromDDL("row long, n_tokens long, known long, sum double, score double, rare array<long>")
    schema = T.StructType([*rows.select(*others).schema, *numbers])
    scored = materialize(rows.select(text, *others).mapInArrow(score, schema), "scores")
    words = counts.where("NOT pairs").select("key", "n")
    found = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = found.groupBy(F.col("row").alias("_row")).agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_sum"), F.count("n").alias("_known"))
    return scored.drop("rare").join(rare, F.col("row") == F.col("_row"), "left").select(
        *others,
        "n_tokens",
        (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("sum") + F.coalesce("_sum", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(model.space))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the documents is never learned from."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(documents.select("doc_id", held_out.alias("held_out"), "text"), documents.where(~held_out))
