"""Packing of documents into training windows by the sum-of-squares rule.

Each task packs the documents of its partition as they come. Whole windows are cut
off a long document; the rest goes to an open window of some fill level, or to a
new one, whichever leaves the smallest sum of squared counts of open windows over
all levels. That keeps the levels mixed, so a fitting window is nearly always
there and few windows stay open. What is open at the end of a partition is cut
anew into full windows, and the last tokens into windows of powers of two, which
need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.llm.text_arrays import text_slices
from kurswerk.llm.token_ids import WordTable, read_tokenizer, table_of
from kurswerk.session import ship_package
from kurswerk.sources.tables import read_table

WINDOW = 2048
END_ID = 1
_SCHEMA = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"
Piece = tuple[int | None, int, int, np.ndarray]  # document, start in it, its tokens, ids


class Packer:
    """Open windows by fill level; finished ones are handed out with their pieces."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]
        self.count = np.zeros(window + 1, np.int64)  # the count of full windows stays 0

    def best_level(self, size: int) -> int:
        """The level to put a piece on: 0 opens a window. Ties go to the fullest window."""
        levels = self.count[: self.window - size + 1]
        change = 2 * (self.count[size : self.window + 1] - levels) + 2
        change[-1] -= 1  # a full window is closed and no longer counted
        change[1:][levels[1:] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.count[size] + 1
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, len(ids), ids[start : start + self.window])]
        size = len(ids) - whole
        if not size:
            return
        level = self.best_level(size)
        pieces = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        pieces.append((doc_id, whole, len(ids), ids[whole:].copy()))
        if level + size == self.window:
            yield pieces
        else:
            self.open[level + size].append(pieces)
            self.count[level + size] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Cut what is open into full windows, and the rest into windows of powers of two."""
        pieces = [p for level in reversed(self.open) for window in level for p in window][::-1]
        left = sum(len(p[3]) for p in pieces)
        while left:
            size = room = self.window if left >= self.window else 1 << left.bit_length() - 1
            window = []
            while room:
                doc_id, start, total, ids = pieces.pop()
                window.append((doc_id, start, total, ids[:room]))
                if len(ids) > room:
                    pieces.append((doc_id, start + room, total, ids[room:]))
                room -= len(window[-1][3])
            yield window
            left -= size


def _rows(windows: list[list[Piece]], number: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(6)]
    for i, window in enumerate(windows, number):
        offset = 0
        for doc_id, start, total, ids in window:
            for column, value in zip(columns, (doc_id, start, total, i, offset, ids.astype("<u4").tobytes()), strict=True):
                column.append(value)
            offset += len(ids)
    types = [pa.int64()] * 5 + [pa.binary()]
    names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack(documents: DataFrame, definition: str, window: int = WINDOW) -> DataFrame:
    """Pieces of ``documents`` (``doc_id``, ``text``; others are left out) with their place in a sequence.

    Each document is its token ids and ``END_ID``, so an empty or null text has one
    token. ``ids`` holds little-endian unsigned 32-bit integers. Every row is packed,
    repeated ones and those without an id as well.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, packer = table_of(WordTable, shared.value), Packer(window)
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            names = batch.column(0).to_pylist()
            for part in text_slices(batch.column(1)):
                ids, first = table.texts(part)
                ids = np.insert(ids, first[1:], END_ID)
                first = first + np.arange(len(first))
                done = []
                for i, doc_id in enumerate(names[part.first : part.last]):
                    done += packer.add(doc_id, ids[first[i] : first[i + 1]])
                yield _rows(done, number)
                number += len(done)
        yield _rows(list(packer.finish()), number)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), read_tokenizer())
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pack_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of ``documents``, with their token ids."""
    return pack(documents, read_tokenizer())
