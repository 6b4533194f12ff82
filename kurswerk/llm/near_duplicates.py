"""Near duplicates by MinHash signatures of word shingles.

A text is its set of five-word shingles (lower case); how often one occurs does not
matter. Every shingle sends out arrivals of a Poisson process, each to a random
register; a register keeps the shingle that came first. A shingle stops once its
next arrival is later than all registers of its text. Two signatures agree in a
register with a probability that is the Jaccard similarity of the two sets, the
same that is verified in the end.

Registers are banded. Texts that share a band are not paired with each other, but
with the bucket's best connected text, which is what holds a group of copies
together; those that its signature rules out choose again among themselves, for
``ROUNDS`` rounds. A pair above the limit shares about eight of the 25 bands, so it
meets in many buckets. What is left is verified exactly: the Jaccard similarity of
the two shingle sets must reach ``SIMILARITY``. Classes are connected components.

A text may be similar to members of a class but not to the one it was paired with.
So texts outside their bucket's largest class are then compared exactly with all
others there, block by block; only links found leave a block, not pairs.

Equal texts are merged first, so a group of copies of any size is one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.llm.components import connected_components
from kurswerk.llm.text_arrays import ASCII_LOWER, RangeHash, TextSlice, find_words, mix, sums_by_run, text_slices
from kurswerk.session import materialize, ship_package
from kurswerk.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
REGISTERS = BANDS * BAND_ROWS
ROUNDS = 3
# an estimate from 125 registers is this far off for one pair in a hundred million
MARGIN = 0.2
BLOCK = 1024
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles_of(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles with their row, and two hashes of each row's whole sequence of words.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    data = ASCII_LOWER[part.data]
    words = find_words(data, part.offsets)
    hashes = RangeHash(data).of(words.start, words.end)
    place = (np.arange(len(hashes)) - words.first[words.row]).astype(np.uint64)
    whole = [sums_by_run(mix(hashes ^ mix(place * np.uint64(2) + np.uint64(k))), words.first) for k in (0, 1)]
    counts = np.diff(words.first)
    left = counts[words.row] - place.astype(np.int64)
    begins = np.flatnonzero((left >= SHINGLE_WORDS) | (place == 0))
    rolled = np.zeros(len(begins), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = left[begins] > k
        rolled = mix(rolled * _STEP + np.where(inside, hashes[np.where(inside, begins + k, 0)], np.uint64(0)))
    return rolled, words.row[begins], whole[0], whole[1]


def signatures(shingle: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """MinHash signatures of the sets of shingles, one line of registers per row; rows without shingles stay 0."""
    order = np.argsort(mix(shingle ^ mix(row.astype(np.uint64))), kind="stable")
    same = np.zeros(len(order), bool)
    same[1:] = (shingle[order[1:]] == shingle[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    first = order[~same]
    shingle, row = shingle[first], row[first]
    arrival = np.full(rows * REGISTERS, np.inf)
    kept = np.zeros(rows * REGISTERS, np.uint64)
    at, turn = np.zeros(len(shingle)), 0
    while len(shingle):
        turn += 1
        draw = mix(shingle + np.uint64(turn * int(_STEP) % (1 << 64)))
        at = at - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        register = row * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(arrival, register, at)
        won = arrival[register] == at
        kept[register[won]] = shingle[won]
        latest = arrival.reshape(rows, REGISTERS).max(1)
        live = at < latest[row]
        shingle, row, at = shingle[live], row[live], at[live]
    return kept.reshape(rows, REGISTERS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            rows = part.last - part.first
            shingle, row, *whole = shingles_of(part)
            signed = signatures(shingle, row, rows)
            bands = np.arange(BANDS, dtype=np.uint64) * np.ones((rows, 1), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands * _STEP + signed[:, k::BAND_ROWS])
            flat = pa.array(bands.astype(np.int64).ravel())
            empty = np.bincount(row, minlength=rows) == 0
            lists = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * BANDS), flat)
            short = pa.array([s.tobytes() for s in signed.astype(np.uint8)], pa.binary())
            columns = [batch.column(0).slice(part.first, rows), *[pa.array(w.astype(np.int64)) for w in whole]]
            columns += [pa.array(empty), lists, short]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "k1", "k2", "empty", "bands", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            rows = part.last - part.first
            shingle, row, *_ = shingles_of(part)
            keys = np.unique(row.astype(np.uint64) << np.uint64(32) | shingle >> np.uint64(32))
            first = np.searchsorted(keys, np.arange(rows + 1, dtype=np.uint64) << np.uint64(32)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(first), pa.array(keys.astype(np.uint32).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, rows), sets], ["id", "shingles"])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose signatures agree in too few registers to be similar."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8) for i in (3, 4))
        agree = (left == right).reshape(-1, REGISTERS).mean(1)
        near = pa.array(agree >= SIMILARITY - MARGIN)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], near], ["bucket", "pivot", "id", "near"])


def shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and distinct ``shingles`` of the documents that ``ids`` names, repeated or not, in its only column."""
    needed = ids.toDF("doc_id").distinct()
    # one plan for every size: a broadcast that only small inputs allow would hide what this join moves
    texts = documents.join(needed.hint("merge"), "doc_id", "left_semi").select("doc_id", "text")
    sets = texts.mapInArrow(_sets, "id long, shingles array<int>")
    return materialize(sets.where("size(shingles) > 0"), "shingles")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell (first three columns) at a time, from sorted rows."""
    held, current = [], None
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], 1)
        cuts = [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(keys)] if len(keys) else []
        for first, last in pairwise(cuts):
            if held and tuple(keys[first]) != current:
                yield pa.Table.from_batches(held)
                held = []
            current = tuple(keys[first])
            held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)


def _links_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link from each guest of a cell to every other class that has a similar member there."""
    for cell in _cells(batches):
        guest = cell["guest"].to_numpy() == 1
        ids, classes, sets = cell["id"].to_numpy(), cell["class_id"].to_numpy(), cell["shingles"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        first = np.concatenate([[0], np.cumsum(sizes)])
        found, place = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        held, left, right = np.zeros(len(found), bool), [], []
        for i in np.flatnonzero(guest):
            own = place[first[i] : first[i + 1]]
            held[own] = True
            common = np.add.reduceat(held[place], first[:-1], dtype=np.int64)
            held[own] = False
            near = np.flatnonzero((common >= SIMILARITY * (sizes + sizes[i] - common)) & (classes != classes[i]))
            near = near[np.unique(classes[near], return_index=True)[1]]
            left += [ids[i]] * len(near)
            right += ids[near].tolist()
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def straggler_links(members: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """Further links ``a``, ``b`` for texts outside the largest class (``classes``: ``id``, ``class_id``) of a bucket.

    A bucket of two texts has been compared already. Others are cut into cells of at
    most about ``BLOCK`` members and as many stragglers, whatever a bucket's size.
    """
    placed = members.select("bucket", "id").join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    sizes = placed.groupBy("bucket", "class_id").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("n", "class_id")).alias("most"), F.sum("n").alias("n"))
    mixed = mixed.where("n > 2 AND n > most.n").select(
        "bucket",
        F.col("most.class_id").alias("largest"),
        F.ceil(F.col("n") / BLOCK).alias("blocks"),
        F.ceil((F.col("n") - F.col("most.n")) / BLOCK).alias("crowds"),
    )
    known = materialize(placed.join(mixed, "bucket"), "mixed-buckets")
    known = known.join(shingle_sets(documents, known.select("id")), "id")
    own = F.xxhash64("id")
    every_block, every_crowd = (F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1)) for c in ("blocks", "crowds"))
    columns = ["id", "class_id", "shingles"]
    hosts = known.select("bucket", F.pmod(own, "blocks").alias("block"), every_crowd.alias("crowd"), *columns, F.lit(0).alias("guest"))
    guests = known.where("class_id <> largest").select(
        "bucket", every_block.alias("block"), F.pmod(own, "crowds").alias("crowd"), *columns, F.lit(1).alias("guest")
    )
    cells = hosts.union(guests).repartition("bucket", "block", "crowd").sortWithinPartitions("bucket", "block", "crowd")
    return cells.mapInArrow(_links_in_cells, "a long, b long").distinct()


def shared_bands(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of all buckets with more than one text, and their signatures with the number of their ``links``."""
    entries = texts.select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(entries.join(shared, "bucket"), "buckets")
    links = members.groupBy("id").agg(F.sum("n").alias("links"))
    signed = texts.select("id", "signature").join(links, "id")
    return members, materialize(signed, "signatures")


def candidate_pairs(members: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of a bucket's best connected text and those whose signatures allow the similarity."""
    open_members, pairs = members.select("bucket", "id"), []
    for _ in range(ROUNDS):
        known = open_members.join(signed, "id")
        best = known.groupBy("bucket").agg(F.max(F.struct("links", -F.col("id"), "signature")).alias("best"), F.count("*").alias("n"))
        best = best.where("n > 1").select("bucket", (-F.col("best.col2")).alias("pivot"), F.col("best.signature").alias("other"))
        tried = known.join(best, "bucket").where("id <> pivot").select("bucket", "pivot", "id", "signature", "other")
        tried = materialize(tried.mapInArrow(_agreement, "bucket long, pivot long, id long, near boolean"), "pairs")
        pairs.append(tried.where("near").select(F.least("pivot", "id").alias("a"), F.greatest("pivot", "id").alias("b")))
        open_members = tried.where("NOT near").select("bucket", "id")
    found = pairs[0]
    for more in pairs[1:]:
        found = found.union(more)
    return materialize(found.distinct(), "pairs")


def verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of at least ``SIMILARITY``."""
    sets = shingle_sets(documents, pairs.select("a").union(pairs.select("b")))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    common = F.size(F.array_intersect("left", "right"))
    enough = common >= SIMILARITY * (F.size("left") + F.size("right") - common)
    return pairs.join(right, "b").join(left, "a").where(enough).select("a", "b")


def merged_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after joining those that ``links`` connect; a text without a class is one of its own."""
    for end in ("a", "b"):
        own = classes.select(F.col("id").alias(end), "class_id")
        links = links.join(own, end, "left").withColumn(end, F.coalesce("class_id", end)).drop("class_id")
    merged = materialize(connected_components(links), "merged-classes")
    old = classes.join(merged.select(F.col("id").alias("class_id"), F.col("class_id").alias("to")), "class_id", "left")
    old = old.select("id", F.coalesce("to", "class_id").alias("class_id"))
    return old.union(merged.join(classes, "id", "left_anti").select("id", "class_id"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per ``doc_id`` with its ``class_id``, the smallest id of its group of near duplicates.

    Texts without words, null ones included, equal each other and form one class.
    Rows that share an id are one document, linked to what any of them is linked to.
    Rows without an id can't be named and are left out.
    """
    ship_package(documents.sparkSession)
    named = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, k1 long, k2 long, empty boolean, bands array<long>, signature binary"
    sketches = materialize(named.mapInArrow(_sketch, schema), "sketches")
    first = sketches.groupBy("k1", "k2").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    first = materialize(first, "texts")
    copies = sketches.select("k1", "k2", "doc_id").join(first.where("n > 1"), ["k1", "k2"]).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    texts = sketches.where("NOT empty").join(first, ["k1", "k2"]).where("doc_id = id").select("id", "bands", "signature")
    members, signed = shared_bands(texts)
    links = verified(candidate_pairs(members, signed), named)
    classes = connected_components(copies.union(links))
    classes = merged_classes(classes, straggler_links(members, classes, named))
    ids = sketches.select("doc_id").distinct()
    joined = ids.join(classes, F.col("doc_id") == F.col("id"), "left")
    return joined.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def keep_one_of_each_class(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The row with the smallest id of every class, with all its columns; of repeated rows one stays.

    Rows without an id belong to no class and stay.
    """
    first = near_duplicate_classes(documents).where("doc_id = class_id").select(F.col("doc_id").alias("kept_id"))
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"))
    kept = rows.join(first, F.col("id") == F.col("kept_id"), "left_semi").dropDuplicates(["id"])
    return kept.union(rows.where("id IS NULL")).select("document.*")
