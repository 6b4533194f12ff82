"""Removal of passages that stand elsewhere as well, by a distributed merge sort of suffixes.

A passage is any string of ``PASSAGE`` bytes. Not every suffix has to be sorted for
that: each passage names one anchor inside it, the place of its 8 bytes with the
smallest hash, so equal passages name anchors at equal distance. Suffixes are sorted
from anchors only, and only those whose beginning occurs twice.

Tasks sort their suffixes and send them as runs in which each suffix leaves out what it
has in common with the one before (front coding), dealt out by their beginnings. Runs are merged
by a loser tree that keeps for every candidate how much it shares with the last winner: two
candidates are compared only behind that, and known prefixes never again. The merged
order gives how far neighbours agree after their anchor; together with the text before the
anchors it tells which passages are equal.

A beginning that occurs more than ``HOT`` times would fill a task. Passages around it are
told apart by their hashes instead, which Spark groups like any other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.llm.text_arrays import RangeHash, TextSlice, gather, mix, text_slices
from kurswerk.session import materialize, ship_package
from kurswerk.sources.tables import read_table

PASSAGE = 400
REACH = 256  # an anchor is less than this far from the start of its passages
BEGINNING = PASSAGE - REACH + 1  # what all passages of an anchor hold after it
HOT = 1 << 17
COMMON = 1000
_RUN = 1 << 15
_BUCKET = 1 << 15
_KEY = ["k1", "k2"]


class Anchors(NamedTuple):
    """Places in a slice of texts, and the first and last start of the passages that name them."""

    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    row: np.ndarray


def find_anchors(part: TextSlice) -> Anchors:
    data, offsets = part.data, part.offsets
    counts = np.maximum(np.diff(offsets) - PASSAGE + 1, 0)
    start = np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    if not len(start):
        return Anchors(*[np.zeros(0, np.int64)] * 4)
    grams = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    ranks = mix(grams.copy()) >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.full(-(-len(ranks) // REACH) * REACH, np.iinfo(np.uint64).max)
    blocks[: len(ranks)] = ranks
    blocks = blocks.reshape(-1, REACH)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    place = (np.minimum(after[start], before[start + REACH - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    low, high = start[first], start[np.append(first[1:], len(start)) - 1]
    return Anchors(place[first], low, high, np.searchsorted(offsets, low, "right") - 1)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(2)):
            found = find_anchors(part)
            hashes = RangeHash(part.data).of(found.place, found.place + BEGINNING).astype(np.int64)
            rows = pa.array(found.row + part.first)
            places = pa.array((found.place - part.offsets[found.row]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), places, pa.array(hashes)], [*_KEY, "place", "beginning"])


class Run:
    """Suffixes of one task with the text before their anchors and the documents that hold them."""

    def __init__(self) -> None:
        self.parts: list[list[np.ndarray]] = []
        self.held = 0

    def add(self, data: np.ndarray, anchors: Anchors, beginning: np.ndarray, whole: np.ndarray, owners: np.ndarray) -> None:
        """Add anchors; those with equal surroundings (``whole``) share one suffix."""
        _, first, member = np.unique(whole, return_index=True, return_inverse=True)
        place, low, high = anchors.place[first], anchors.low[first], anchors.high[first]
        right, left = (np.zeros((len(first), width), np.uint8) for width in (PASSAGE, REACH - 1))
        for matrix, size, start, step in ((right, high + PASSAGE - place, place, 1), (left, place - low, place - 1, -1)):
            inside = np.arange(matrix.shape[1]) < size[:, None]
            matrix[inside] = data[(start[:, None] + step * np.arange(matrix.shape[1]))[inside]]
        self.parts.append([right, left, beginning[first], np.stack([place - high, place - low], 1), member + self.held, owners])
        self.held += len(first)

    def send(self, shift: int) -> Iterator[pa.RecordBatch]:
        """One sorted, front-coded run for each bucket."""
        if not self.held:
            return
        right, left, beginning, reach, member, owners = (np.concatenate(column) for column in zip(*self.parts, strict=True))
        bucket = (beginning.astype(np.uint64) >> np.uint64(shift)).astype(np.int64)
        order = np.lexsort((_as_strings(right), bucket))
        right, left, reach, bucket = right[order], left[order], reach[order], bucket[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        member = place[member]
        by_member = np.argsort(member, kind="stable")
        member, owners = member[by_member], owners[by_member]
        begins = np.append(True, bucket[1:] != bucket[:-1])
        shared = np.append(0, common_prefix(right[:-1], right[1:]))
        shared[begins] = 0
        cuts = [*np.flatnonzero(begins), len(bucket)]
        columns: list[list] = [[] for _ in range(7)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = slice(*np.searchsorted(member, [a, b]))
            rest = right[a:b][np.arange(PASSAGE) >= shared[a:b, None]]
            values = [shared[a:b].astype("<i2"), rest, left[a:b], reach[a:b].astype("<i2"), (member[own] - a).astype("<i4"), owners[own].astype("<i8")]
            for column, value in zip(columns, [int(bucket[a]), *(v.tobytes() for v in values)], strict=True):
                column.append(value)
        names = ["bucket", "shared", "rest", "left", "reach", "member", "owners"]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)


_RUNS = "bucket long, shared binary, rest binary, left binary, reach binary, member binary, owners binary"


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def common_prefix(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many columns each line of two matrices has in common from the left."""
    differ = one != two
    return np.where(differ.any(1), differ.argmax(1), one.shape[1])


def merge_runs(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of strings of one length; ``shared`` is what each has in common with the one before.

    Returns run and place of each string in order, and what it shares with its
    predecessor in the merged order.
    """
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[bytes | None] = [run[0] if run else None for run in runs] + [None] * (leaves - len(runs))
    known, place, losers = [0] * leaves, [0] * leaves, [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser. Who shares more with the last winner is smaller; only a draw needs a look at the strings."""
        one, two = heads[a], heads[b]
        if one is None or two is None:
            return (b, a) if one is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        at = known[a]
        one, two = one[at:], two[at:]
        if one == two:
            known[b] = at + len(one)
            return a, b
        same = len(one) - ((int.from_bytes(one) ^ int.from_bytes(two)).bit_length() + 7) // 8
        winner, loser = (a, b) if one < two else (b, a)
        known[loser] = at + same
        return winner, loser

    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    order, common = [], []
    while heads[winner] is not None:
        order.append((winner, place[winner]))
        common.append(known[winner])
        place[winner] = at = place[winner] + 1
        if at < len(runs[winner]):
            heads[winner], known[winner] = runs[winner][at], shared[winner][at]
        else:
            heads[winner] = None
        node = (leaves + winner) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return order, common


def _decoded(shared: list[int], rest: bytes) -> list[bytes]:
    """The strings of a front-coded run."""
    strings, last, at = [], b"", 0
    for same in shared:
        last = last[:same] + rest[at : at + PASSAGE - same]
        at += PASSAGE - same
        strings.append(last)
    return strings


def equal_passages(common: np.ndarray, left: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """For suffixes in order, which of their passages occur at another one, by distance from the anchor.

    Passages at a distance are equal if the suffixes agree for the rest of the passage
    and the texts before the anchors over the distance.
    """
    found = np.zeros((len(left), REACH), bool)
    order = np.argsort(_as_strings(left), kind="stable")
    before = np.append(0, common_prefix(left[order[:-1]], left[order[1:]]))
    same_left = np.empty(len(left), np.int64)
    for distance in range(REACH):
        able = np.flatnonzero((reach[:, 0] <= distance) & (reach[:, 1] >= distance))
        same_left[order] = np.cumsum(before < distance)
        keys = (np.cumsum(common < PASSAGE - distance) * (len(left) + 1) + same_left)[able]
        by_key = np.argsort(keys)
        twins = np.flatnonzero(keys[by_key[1:]] == keys[by_key[:-1]])
        found[able[by_key[twins]], distance] = found[able[by_key[twins + 1]], distance] = True
    return found


def _spans_in(table: pa.Table) -> pa.Table:
    """Merge the runs of one bucket and return the stretches of documents that its equal passages cover."""
    columns = {c: table[c].to_pylist() for c in table.column_names[1:]}
    shared = [np.frombuffer(s, "<i2") for s in columns["shared"]]
    firsts = np.concatenate([[0], np.cumsum([len(s) for s in shared])])
    lists = [s.tolist() for s in shared]
    order, common = merge_runs([_decoded(s, r) for s, r in zip(lists, columns["rest"], strict=True)], lists)
    sorted_place = np.array([firsts[run] + at for run, at in order])
    left = np.frombuffer(b"".join(columns["left"]), np.uint8).reshape(-1, REACH - 1)[sorted_place]
    reach = np.frombuffer(b"".join(columns["reach"]), "<i2").reshape(-1, 2)[sorted_place]
    place = np.empty(len(order), np.int64)
    place[sorted_place] = np.arange(len(order))
    member = np.concatenate([np.frombuffer(m, "<i4") + f for m, f in zip(columns["member"], firsts[:-1], strict=True)])
    member = place[member]
    owners = np.frombuffer(b"".join(columns["owners"]), "<i8").reshape(-1, 3)
    found, common = np.zeros((len(order), REACH + 2), bool), np.array(common)
    # suffixes with different beginnings have no passage in common
    cuts = np.append(np.flatnonzero(common < BEGINNING), len(common))
    start = 0
    while start < len(common):
        end = max(int(cuts[np.searchsorted(cuts, start + _RUN, "right") - 1]), int(cuts[np.searchsorted(cuts, start, "right")]))
        found[start:end, 1:-1] = equal_passages(common[start:end], left[start:end], reach[start:end])
        start = end
    several = np.bincount(member, minlength=len(order)) > 1
    distance = np.arange(REACH)
    found[several, 1:-1] = (distance >= reach[several, :1]) & (distance <= reach[several, 1:])
    turns = np.diff(found.astype(np.int8), axis=1)
    holder, near = np.nonzero(turns == 1)
    far = np.nonzero(turns == -1)[1] - 1
    first = np.searchsorted(holder, np.arange(len(order) + 1))
    count = np.diff(first)[member]
    at = gather(np.arange(len(holder)), first[member], count)
    k1, k2, anchor = np.repeat(owners, count, axis=0).T
    return pa.table({"k1": k1, "k2": k2, "start": anchor - far[at], "end": anchor - near[at] + PASSAGE})


def repeated_rows(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs more than once, with the number ``n`` of such rows.

    The most common keys, fewer than ``COMMON`` of them, go to every task, so none of them fills one.
    """
    counts = materialize(rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"), "repeated-keys")
    common = F.broadcast(counts.where(F.col("n") > rows.count() / COMMON))
    rest = rows.join(common, key, "left_anti").join(counts.hint("merge"), key)
    return rows.join(common, key).unionByName(rest)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``k1``, ``k2`` and ``spans`` (``start`` and ``end`` in bytes) of texts with repeated passages.

    ``texts`` has ``text`` and its key ``k1``, ``k2``, equal for equal texts. Spans may overlap.
    """
    anchors = materialize(texts.mapInArrow(_beginnings, "k1 long, k2 long, place int, beginning long"), "anchors")
    places = repeated_rows(anchors, "beginning").groupBy(*_KEY).agg(
        F.collect_set(F.when(F.col("n") <= HOT, F.col("place"))).alias("places"), F.collect_set(F.when(F.col("n") > HOT, F.col("place"))).alias("hot")
    )
    places = materialize(places, "repeated-anchors")
    total, hot = places.agg(F.sum(F.size("places")), F.sum(F.size("hot"))).first()
    shift = 64 - max(1, ((total or 0) // _BUCKET).bit_length())
    chosen = texts.join(places.hint("merge"), _KEY)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = Run()
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in (0, 1)], 1)
            for part, anchors in _chosen_anchors(batch):
                hashes = RangeHash(part.data)
                beginning = hashes.of(anchors.place, anchors.place + BEGINNING)
                whole = hashes.of(anchors.low, anchors.high + PASSAGE) + mix((anchors.place - anchors.low).astype(np.uint64))
                owners = np.column_stack([keys[part.first + anchors.row], anchors.place - part.offsets[anchors.row]])
                run.add(part.data, anchors, beginning, whole, owners)
                if run.held > _RUN:
                    yield from run.send(shift)
                    run = Run()
        yield from run.send(shift)

    runs = chosen.select(*_KEY, "text", "places").where("size(places) > 0").mapInArrow(send, _RUNS)
    spans = runs.groupBy("bucket").applyInArrow(_spans_in, "k1 long, k2 long, start long, end long")
    if hot:
        spans = spans.union(hot_spans(chosen.select(*_KEY, "text", F.col("hot").alias("places")).where("size(places) > 0")))
    return spans.groupBy(*_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _chosen_anchors(batch: pa.RecordBatch) -> Iterator[tuple[TextSlice, Anchors]]:
    """The anchors of texts (third column) at the places that the fourth column lists."""
    for part in text_slices(batch.column(2)):
        lists = batch.column(3).slice(part.first, part.last - part.first)
        wanted = np.repeat(part.offsets[:-1], lists.value_lengths().to_numpy()) + lists.flatten().to_numpy()
        anchors = find_anchors(part)
        held = np.isin(anchors.place, wanted)
        yield part, Anchors(*(a[held] for a in anchors))


def hot_spans(chosen: DataFrame) -> DataFrame:
    """The passages around the given anchors that occur more than once, found by their hashes."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, anchors in _chosen_anchors(batch):
                count = anchors.high - anchors.low + 1
                start = gather(np.arange(len(part.data)), anchors.low, count)
                row = np.repeat(anchors.row, count)
                hashes = RangeHash(part.data).of(start, start + PASSAGE).astype(np.int64)
                keys = [batch.column(i).take(pa.array(row + part.first)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(start - part.offsets[row]), pa.array(hashes)], [*_KEY, "start", "passage"])

    found = materialize(chosen.mapInArrow(passages, "k1 long, k2 long, start long, passage long"), "hot-passages")
    return repeated_rows(found, "passage").select(*_KEY, "start", (F.col("start") + PASSAGE).alias("end"))


def without_repeats(rows: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``kept``, its bytes without repeated passages, and the ``spans`` cut out.

    A byte is cut if a passage that covers it also starts anywhere else, in another text or
    the same; what repeats is judged on the texts as given, so no copy stays. Spans are in
    order and apart. A cut may fall inside a character, hence ``kept`` is binary. Null texts are
    empty. Older columns ``kept`` and ``spans`` are replaced.
    """
    ship_package(rows.sparkSession)
    others = [c for c in rows.columns if c not in (text, "kept", "spans")]
    whole = F.coalesce(text, F.lit(""))
    # rows without passages need no search; two hashes with different seeds name a text
    keyed = rows.select(F.struct(*others).alias("row"), whole.alias("text"), F.xxhash64(whole).alias("k1"), F.xxhash64(F.lit(1), whole).alias("k2"))
    spans = materialize(repeated_spans(keyed.where(F.octet_length("text") >= PASSAGE).select(*_KEY, "text")), "repeated-spans")
    found = keyed.join(spans.hint("merge"), _KEY, "left").select("text", "spans", "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, gone = [], []
            for data, covered in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                merged: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in covered or []):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                gone.append([{"start": a, "end": b} for a, b in merged])
            columns = [batch.column(2), pa.array(kept, pa.binary()), pa.array(gone, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "kept", "spans"])

    types = F.lit(b"").alias("kept"), F.lit(None).cast("array<struct<start:long,end:long>>").alias("spans")
    return found.mapInArrow(cut, keyed.select("row", *types).schema).select("row.*", "kept", "spans")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    cut = without_repeats(documents.select("doc_id", size.alias("n_bytes"), "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
