"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both encodings of a text are laid over its bytes. Where a token of each ends at the
same byte, the text is cut; tokens between two cuts form a group, and all pairs of a
group are linked. Counted over all documents, the links show for every token its usual
counterparts in the other vocabulary.

A slice of documents is worked on as Arrow columns: token lists are flattened with the
number of their document, running sums of token sizes give the ends, which name document
and place at once, and hash joins on these ends and on the groups they bound find cuts and
links. Each task counts the documents per pair of ids; Spark adds up the counts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.llm.text_arrays import TextSlice, sums_by_run, text_slices
from kurswerk.session import materialize, ship_package
from kurswerk.sources.tables import read_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# counts of this many pairs at most go to every worker, 17 bytes each; rarer pairs are joined
FREQUENT_PAIRS = 1 << 20
WIDE_GROUP = 64
KNOWN_PIECES = 1 << 18
_PAIRS_HELD = 1 << 20
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_TOKENIZERS: dict[int, Tokenizers] = {}


class Definitions(NamedTuple):
    byte_level: str
    pieces: bytes


def read_tokenizers(folder: str | None = None) -> Definitions:
    """The definitions of both tokenizers, by default from the folder that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as one, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as two:
        return Definitions(one.read(), two.read())


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class Tokenizers:
    """Both tokenizers of a worker, with the bytes of their tokens."""

    def __init__(self, definitions: Definitions):
        import sentencepiece
        import tiktoken

        letters = byte_letters()
        model = json.loads(definitions.byte_level)
        special = {token["content"] for token in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=definitions.pieces)
        tokens = dict(zip(ranks.values(), ranks.keys(), strict=True))
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        second = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.tokens = [pa.array(t, pa.large_binary()) for t in ([tokens.get(i, b"") for i in range(max(tokens) + 1)], second)]
        self.sizes = [pc.binary_length(t).cast(pa.int32()) for t in self.tokens]
        most = max(map(len, self.tokens))
        self.names = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], pa.large_string())
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.lists = [pa.array([], pa.list_(pa.int32()))] * 2
        self.sound = pa.array([], pa.bool_())

    def _learn(self, pieces: pa.Array) -> None:
        """Encode pieces of text not met before; ``sound`` are those whose tokens give back their bytes."""
        texts = [p.decode() for p in pieces.to_pylist()]
        found = [list(map(self.first.encode_ordinary, texts)), self.second.encode([t[1:] for t in texts], num_threads=1)]
        if " " in texts:  # a text's last space; the second tokenizer puts none before an empty text
            found[1][texts.index(" ")] = [self.second.piece_to_id("▁")]
        lists = [pa.array(ids, pa.list_(pa.int32())) for ids in found]
        sound = pa.array(np.ones(len(texts), bool))
        for tokens, ids in zip(self.tokens, lists, strict=True):
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), pa.scalar(b"", pa.large_binary()))
            sound = pc.and_(sound, pc.equal(joined, pieces))
        self.known = pa.concat_arrays([self.known, pieces])
        self.lists = [pa.concat_arrays([old, new]) for old, new in zip(self.lists, lists, strict=True)]
        self.sound = pa.concat_arrays([self.sound, sound])

    def encode(self, part: TextSlice) -> list[pa.ListArray]:
        """The ids of each text in both vocabularies; none for empty texts and those that a tokenizer changes.

        Neither vocabulary has a token that goes on after a printable ASCII character
        and a space, so texts are cut there and each distinct piece is encoded once.
        """
        first = part.offsets[:-1] + np.arange(len(part.offsets) - 1)  # a space is put before each text
        data = np.insert(part.data, part.offsets[:-1], 32)
        cuts = np.zeros(len(data), bool)
        cuts[1:] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
        cuts[first] = True
        start = np.flatnonzero(cuts)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.append(start, len(data))), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        self._learn(pieces.dictionary.filter(pc.invert(pc.is_in(pieces.dictionary, value_set=self.known))))
        place = pc.index_in(pieces.dictionary, value_set=self.known).take(pieces.indices).to_numpy()
        broken = (~self.sound.to_numpy(zero_copy_only=False)[place]).astype(np.int64)
        piece_of = np.append(np.searchsorted(start, first), len(start))
        usable = (np.diff(part.offsets) > 0) & (sums_by_run(broken, piece_of) == 0)
        kept = np.repeat(usable, np.diff(piece_of))
        chosen, counts = pa.array(place[kept]), np.where(usable, np.diff(piece_of), 0)
        last = np.concatenate([[0], np.cumsum(counts)])
        result = []
        for ids in self.lists:
            taken = ids.take(chosen)
            result.append(pa.ListArray.from_arrays(taken.offsets.take(pa.array(last)), taken.values))
        return result


def _tokenizers(definitions: Definitions) -> Tokenizers:
    """The tokenizers of this worker process, kept from task to task."""
    key = hash(definitions)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = Tokenizers(definitions)
    return _TOKENIZERS[key]


def _weighed(group: np.ndarray, token: np.ndarray, wide: np.ndarray) -> pa.Table:
    """Tokens per group with how often they occur there; only wide groups are worth counting."""
    narrow = ~wide[group]
    tokens = pa.table({"group": group[narrow], "id": token[narrow], "times": np.ones(int(narrow.sum()), np.int32)})
    if narrow.all():
        return tokens
    counted = pa.table({"group": group[~narrow], "id": token[~narrow]}).group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")])
    return pa.concat_tables([tokens, counted.rename_columns(["group", "id", "times"]).cast(tokens.schema)])


def align(lists: list[pa.ListArray], tokenizers: Tokenizers) -> list[pa.Array]:
    """Number of tokens, groups and links of each document, its groups as text, and its distinct links with their number."""
    documents = len(lists[0])
    owners = [pc.list_parent_indices(ids).to_numpy() for ids in lists]
    tokens = [pc.list_flatten(ids) for ids in lists]
    ends = [pc.cumulative_sum(pc.take(size, ids)) for size, ids in zip(tokenizers.sizes, tokens, strict=True)]
    sides = [pa.table({"end": end}) for end in ends]
    # document by document both encodings have the same bytes, so an end names its document as well
    cuts = np.sort(sides[0].join(sides[1], "end", join_type="inner", use_threads=False)["end"].to_numpy())
    groups = [np.searchsorted(cuts, end.to_numpy()).astype(np.int32) for end in ends]
    sizes = [np.bincount(g, minlength=len(cuts)) for g in groups]
    owner = np.zeros(len(cuts), np.int64)
    owner[groups[0]] = owners[0]
    links = sizes[0] * sizes[1]
    numbers = [*(np.bincount(o, minlength=documents) for o in owners), np.bincount(owner, minlength=documents)]
    numbers.append(np.bincount(owner, links, minlength=documents).astype(np.int64))

    ids = [t.to_numpy() for t in tokens]
    wide = links > WIDE_GROUP
    left, right = (_weighed(g, i, wide) for g, i in zip(groups, ids, strict=True))
    linked = left.join(right, "group", join_type="inner", right_suffix="_2", use_threads=False)
    pair = linked["id"].to_numpy().astype(np.int64) << 16 | linked["id_2"].to_numpy()
    linked = pa.table({"link": owner[linked["group"].to_numpy()] << 32 | pair, "times": pc.multiply(linked["times"].cast(pa.int64()), linked["times_2"])})
    linked = linked.group_by("link", use_threads=False).aggregate([("times", "sum")]).sort_by("link")
    link = linked["link"].to_numpy()
    first = pa.array(np.searchsorted(link >> 32, np.arange(documents + 1)), pa.int32())
    pairs = pa.ListArray.from_arrays(first, pa.array((link & 0xFFFFFFFF).astype(np.int64)))
    times = pa.ListArray.from_arrays(first, linked["times_sum"].combine_chunks())
    return [*map(pa.array, numbers), _group_texts(ids, groups, owners, documents, tokenizers), pairs, times]


def _group_texts(ids: list[np.ndarray], groups: list[np.ndarray], owners: list[np.ndarray], documents: int, tokenizers: Tokenizers) -> pa.Array:
    """The groups of each document as ``a1,a2|b1;a3|b2``, in order."""
    side = np.concatenate([groups[0] * 2, groups[1] * 2 + 1])
    order = np.argsort(side, kind="stable")
    side = side[order]
    last = np.append(side[1:] != side[:-1], True)[: len(side)]
    mark = np.where(last, 1 + side % 2, 0)
    names = tokenizers.names.take(pa.array(mark * tokenizers.most + np.concatenate(ids)[order]))
    ends = np.frombuffer(names.buffers()[1], np.int64)[: len(names) + 1] if len(names) else np.zeros(1, np.int64)
    letters = names.buffers()[2].to_pybytes() if len(names) else b""
    cuts = ends[np.searchsorted(np.concatenate(owners)[order], np.arange(documents + 1))].tolist()
    return pa.array([letters[a : max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()).cast(pa.string())


RESULTS = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]


def with_alignment(rows: DataFrame, definitions: Definitions, text: str = "text") -> DataFrame:
    """Replace ``text`` by the number of its tokens in both vocabularies, of groups and links, and the ``groups``.

    ``pairs`` lists its distinct links, the first id times 65536 plus the second, and
    ``times`` how often each occurs. Null and empty texts, and those whose tokens don't
    give back a space and the text, have no tokens. Older columns of these names are
    replaced.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definitions)
    others = [c for c in rows.columns if c != text and c not in RESULTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)  # Spark already runs a task per core
        tokenizers = _tokenizers(shared.value)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                kept = [c.slice(part.first, part.last - part.first) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*kept, *align(tokenizers.encode(part), tokenizers)], [*others, *RESULTS])

    types = dict.fromkeys(RESULTS[:4], "long") | {"groups": "string", "pairs": "array<long>", "times": "array<long>"}
    schema = rows.select(*others, *(F.lit(None).cast(t).alias(c) for c, t in types.items())).schema
    return rows.select(text, *others).mapInArrow(run, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, the number ``n`` of rows that link it, and whether that is the ``best`` of its first id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for batch in batches:
            pairs = pc.list_flatten(batch.column(0))
            more = pa.table({"pair": pairs, "n": pa.array(np.ones(len(pairs), np.int64))})
            held = pa.concat_tables([held, more]).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
            if len(held) > _PAIRS_HELD:
                yield from held.combine_chunks().to_batches()
                held = held.slice(0, 0)
        yield from held.combine_chunks().to_batches()

    parts = aligned.select("pairs").mapInArrow(count, "pair long, n long")
    counts = materialize(parts.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    own = F.shiftright("pair", 16)
    most = counts.groupBy(own.alias("first")).agg(F.max("n").alias("most"))
    return materialize(counts.join(most, own == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")


def frequent_pairs(counts: DataFrame, bound: int = FREQUENT_PAIRS) -> tuple[pa.Table, int]:
    """The counts of at most ``bound`` of the most frequent pairs, in order of pair, and the least count among them."""
    level = F.floor(F.log2("n")).cast("int")
    least, held = 62, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > bound:
            break
        least = row.level
    return counts.where(level >= least).toArrow().sort_by("pair"), 1 << least


def with_link_counts(aligned: DataFrame, counts: DataFrame, bound: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best``, the links that are the best of their first id, and ``count_sum``,
    the counts of all links added up."""
    spark = aligned.sparkSession
    table, least = frequent_pairs(counts, bound)
    shared = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])
    others = [c for c in aligned.columns if c not in ("pairs", "times")]
    names = [*others, "row", "n_best", "count_sum", "rare"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, (known, counted, best) = TaskContext.get().partitionId() << 36, shared.value
        for batch in batches:
            pairs, times = (pc.list_flatten(batch.column(i)).to_numpy() for i in (0, 1))
            owner = pc.list_parent_indices(batch.column(0)).to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            held = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            first = np.searchsorted(owner, np.arange(len(batch) + 1))
            sums = [np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)]
            sums[0][held] = times[held] * best[at[held]]
            sums[1][held] = times[held] * counted[at[held]]
            rare = pa.StructArray.from_arrays([pa.array(pairs[~held]), pa.array(times[~held])], ["pair", "times"])
            ends = pa.array(np.concatenate([[0], np.cumsum(~held)])[first], pa.int32())
            columns = [pa.array(np.arange(row, row + len(batch))), *(pa.array(sums_by_run(s, first)) for s in sums)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *columns, pa.ListArray.from_arrays(ends, rare)], names)
            row += len(batch)

    types = {"row": "long", "n_best": "long", "count_sum": "long", "rare": "array<struct<pair:long,times:long>>"}
    schema = aligned.select(*others, *(F.lit(None).cast(t).alias(c) for c, t in types.items())).schema
    scored = aligned.select("pairs", "times", *others).mapInArrow(look_up, schema)
    if least == 1:  # then every pair was known
        return scored.drop("row", "rare")
    scored = materialize(scored, "link-counts")
    rest = scored.select("row", F.inline("rare")).join(counts.where(F.col("n") < least), "pair")
    rest = rest.groupBy(F.col("row").alias("_row")).agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum")
    )
    joined = scored.join(rest, F.col("row") == F.col("_row"), "left")
    more = {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
    return joined.withColumns(more).select(*others, "n_best", "count_sum")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of every document in two vocabularies, with a digest of its groups."""
    aligned = with_alignment(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    scored = with_link_counts(aligned, count_pairs(aligned))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
