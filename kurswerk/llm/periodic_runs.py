"""Passages in which the same words come round again and again, found in a run-length grammar.

The words of a slice of texts are compressed level by level: blocks of one symbol
become a symbol, then pairs of neighbours do, with equal strings always getting equal
symbols (recompression). How far two positions agree is then read off the grammar:
up to longer and longer symbols while they are equal, and down again at the first
difference.

A run of period q is at least 2q long, so it covers a multiple q*k of its period and
repeats the word there q words later. All such places, for all periods, are at most
n log n; each one whose words agree is extended both ways to the exact run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurswerk.llm.text_arrays import TextSlice, Words, find_words, gather, mix, text_slices
from kurswerk.session import ship_package

LEAST_WORDS = 12
_BATCH = 1 << 20  # candidates extended at a time


class Level(NamedTuple):
    """Symbols and the symbol of the next level that each belongs to, which spans ``begin`` to ``end``."""

    symbol: np.ndarray
    parent: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    blocks: bool


def _joined(symbol: np.ndarray, begin: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    """Join symbols from each ``begin`` to the next: equal symbols, or else one or two different ones."""
    size = np.diff(np.append(begin, len(symbol)))
    parent = np.repeat(np.arange(len(begin)), size)
    second = size if blocks else np.where(size == 2, symbol[np.minimum(begin + 1, len(symbol) - 1)] + 1, 0)
    names = pd.factorize(symbol[begin] * (int(second.max()) + 1) + second)[0]
    return Level(symbol, parent, begin, begin + size - 1, blocks), names


class Grammar:
    """The levels of a sequence of numbers, which must leave out none from 0 to the largest."""

    def __init__(self, sequence: np.ndarray):
        self.levels: list[Level] = []
        symbol, turn = sequence.astype(np.int64), 0
        while symbol.max() + 1 < len(symbol):
            turn += 1
            begin = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]]))
            if len(begin) < len(symbol):
                level, symbol = _joined(symbol, begin, True)
                self.levels.append(level)
            # of neighbours on different sides, those in the more frequent order become pairs
            side = (mix(symbol.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(np.int8)
            order = side[1:] - side[:-1]
            second = np.flatnonzero(order == (1 if (order > 0).sum() >= (order < 0).sum() else -1)) + 1
            if len(second):
                level, symbol = _joined(symbol, np.delete(np.arange(len(symbol)), second), False)
                self.levels.append(level)
        none = np.full(len(symbol), -1)
        self.levels.append(Level(symbol, none, none, none, False))

    def extend(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from ``left`` and ``right`` on, onwards (``step`` 1) or backwards (-1).

        The sequence must hold a difference before either end is reached.
        """
        at, todo, waiting = np.stack([left, right]), np.arange(len(left)), []
        for number, level in enumerate(self.levels):
            edge, rising, stopped = level.begin if step > 0 else level.end, [], []
            top = number == len(self.levels) - 1
            while len(todo):
                same = level.symbol[at[0, todo]] == level.symbol[at[1, todo]]
                stopped.append(todo[~same])
                todo = todo[same]
                if top:
                    at[:, todo] += step
                    continue
                rises = (edge[level.parent[at[:, todo]]] == at[:, todo]).all(0)
                rising.append(todo[rises])
                todo = todo[~rises]
                self._pass(level, at, todo, step)
            waiting.append(np.concatenate([*stopped, todo]))
            todo = np.concatenate([*rising, todo])
            at[:, todo] = level.parent[at[:, todo]]
        down = waiting.pop()
        for level in reversed(self.levels[:-1]):
            at[:, down] = (level.begin if step > 0 else level.end)[at[:, down]]
            todo = down
            while len(todo):
                todo = todo[level.symbol[at[0, todo]] == level.symbol[at[1, todo]]]
                self._pass(level, at, todo, step)
            down = np.concatenate([down, waiting.pop()])
        return np.abs(at[0] - left)

    @staticmethod
    def _pass(level: Level, at: np.ndarray, todo: np.ndarray, step: int) -> None:
        """Move past equal symbols; in a block, past as many as both sides have left."""
        move = 1
        if level.blocks:
            move = np.abs((level.end if step > 0 else level.begin)[level.parent[at[:, todo]]] - at[:, todo]).min(0) + 1
        at[:, todo] += step * move


def word_numbers(part: TextSlice, words: Words) -> np.ndarray:
    """Equal numbers for equal words."""
    size = words.end - words.start
    letters = pa.py_buffer(gather(part.data, words.start, size))
    ends = pa.py_buffer(np.concatenate([[0], np.cumsum(size)]))
    column = pa.Array.from_buffers(pa.large_binary(), len(size), [None, ends, letters])
    return column.dictionary_encode().indices.to_numpy()


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def find_runs(numbers: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> Runs:
    """All runs in order of start and period. Text ``i`` has the words ``first[i]`` to ``first[i + 1]``.

    A run repeats its smallest period at least twice, has ``least`` words or more and
    can't be extended.
    """
    texts = len(first) - 1
    # a mark of its own before each text and one at the end keep texts apart
    place = first + np.arange(texts + 1)
    sequence = np.empty(len(numbers) + texts + 1, np.int64)
    marks = np.zeros(len(sequence), bool)
    marks[place] = True
    sequence[~marks] = numbers
    sequence[marks] = (int(numbers.max()) + 1 if len(numbers) else 0) + np.arange(texts + 1)
    text = np.cumsum(marks)
    grammar = Grammar(sequence)
    found = []

    def extend(places: list[np.ndarray], periods: list[int]) -> None:
        at, period = np.concatenate(places), np.repeat(periods, [len(p) for p in places])
        start = at - grammar.extend(at - 1, at + period - 1, -1)
        end = at + period + grammar.extend(at, at + period, 1)
        whole = end - start >= np.maximum(least, 2 * period)
        found.append(np.unique(np.stack([start, end, period], 1)[whole], axis=0))

    places, periods, held = [], [], 0
    for period in range(1, int(np.diff(first).max(initial=0)) // 2 + 1):
        at = np.flatnonzero(sequence[:-period:period] == sequence[period::period]) * period
        at = at[text[at] == text[at + period]]
        if len(at):
            places.append(at)
            periods.append(period)
            held += len(at)
        if held > _BATCH:
            extend(places, periods)
            places, periods, held = [], [], 0
    if held:
        extend(places, periods)
    runs = np.unique(np.concatenate([*found, np.zeros((0, 3), np.int64)]), axis=0)
    # the same stretch is also found with multiples of its period
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[: len(runs)]]
    start, end, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    return Runs(start - text[start], end - text[start], period)


def _collapsed(part: TextSlice, words: Words, runs: Runs) -> pa.Array:
    """The texts with single spaces, and each run cut down to its first period."""
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.end, -1)
    kept = np.cumsum(change)[:-1] == 0
    size = (words.end - words.start)[kept] + 1
    letters = gather(np.append(part.data, np.uint8(32)), words.start[kept], size)
    ends = np.cumsum(size)
    letters[ends - 1] = 32
    last = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(kept)])[words.first]].tolist()
    letters = letters.tobytes()
    return pa.array([letters[a : max(a, b - 1)] for a, b in zip(last[:-1], last[1:], strict=True)], pa.binary()).cast(pa.string())


def with_runs(rows: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its ``runs`` (``start``, ``length`` and ``period`` in words) and the ``collapsed`` text.

    Runs are in order of start and period. The collapsed text keeps only the first
    period of each run. Null texts are empty; they and texts of white space have no
    runs and collapse to nothing. Older columns ``runs`` and ``collapsed`` are replaced.
    A text is worked on whole, in about 50 bytes of memory for each of its own.
    """
    ship_package(rows.sparkSession)
    others = [c for c in rows.columns if c not in (text, "runs", "collapsed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words = find_words(part.data, part.offsets)
                runs = find_runs(word_numbers(part, words), words.first)
                row = words.row[runs.start]
                fields = [runs.start - words.first[row], runs.end - runs.start, runs.period]
                fields = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
                ends = np.searchsorted(row, np.arange(part.last - part.first + 1)).astype(np.int32)
                kept = [c.slice(part.first, part.last - part.first) for c in batch.columns[1:]]
                columns = [*kept, pa.ListArray.from_arrays(pa.array(ends), fields), _collapsed(part, words, runs)]
                yield pa.RecordBatch.from_arrays(columns, [*others, "runs", "collapsed"])

    runs = F.lit(None).cast("array<struct<start:long,length:long,period:long>>")
    schema = rows.select(*others, runs.alias("runs"), F.lit(None).cast("string").alias("collapsed")).schema
    return rows.select(text, *others).mapInArrow(run, schema)


def run_summary(rows: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the shorter period; a text
    without runs has nulls.
    """
    found = with_runs(rows.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.withColumns({"longest": longest, "lines": F.array_join(lines, "")})
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
