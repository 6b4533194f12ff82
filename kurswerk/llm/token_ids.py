"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

A tokenizer that drops white space encodes words independently, so its ids for a
text are those of its words, one after the other. ``WordTable`` keeps the ids of
words it has met, ``ChunkTable`` those of longer chunks that texts share.
"""

from __future__ import annotations

import os

import numpy as np

from kurswerk.llm.text_arrays import RangeHash, TextSlice, Words, find_words, gather

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_WORDS = 1 << 20
MAX_CHUNK_IDS = 1 << 23
CHUNK_BYTES = 512
_WINDOW = 16
_TABLES: dict[tuple[type, int], WordTable | ChunkTable] = {}


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition; by default the file in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class Runs:
    """Runs of ids found by a 64-bit key; emptied when ``most`` ids or keys are exceeded."""

    def __init__(self, most: int):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start, self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The run of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.place[at], -1)

    def add(self, keys: np.ndarray, length: np.ndarray, ids: np.ndarray) -> None:
        """Add runs for new keys, which must be sorted."""
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.place = np.insert(self.place, at, len(self.start) + np.arange(len(keys)))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids])

    def full(self) -> bool:
        return max(len(self.ids) // 4, len(self.keys)) > self.most


class WordTable:
    """Ids of words, from the tokenizer for words not met before."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = Runs(MAX_WORDS)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given words in order, and how many each has."""
        if self.known.full():
            self.known.clear()
        distinct, first, back = np.unique(key, return_index=True, return_inverse=True)
        run = self.known.find(distinct)
        new = np.flatnonzero(run < 0)
        if len(new):
            text = data.tobytes()
            words = [text[a:b].decode("utf-8", "replace") for a, b in zip(start[first[new]], end[first[new]], strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for one in found for i in one), np.uint32, int(lengths.sum()))
            run[new] = len(self.known.start) + np.arange(len(new))
            self.known.add(distinct[new], lengths, ids)
        run = run[back]
        length = self.known.length[run]
        return gather(self.known.ids, self.known.start[run], length), length

    def texts(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice, and where each text's ids begin."""
        words = find_words(part.data, part.offsets)
        ids, length = self.encode(part.data, words.start, words.end, RangeHash(part.data).of(words.start, words.end))
        return ids, np.concatenate([[0], np.cumsum(length)])[words.first]


class ChunkTable:
    """Ids of content-defined chunks.

    A text is cut wherever the rolling hash of the last bytes has a given pattern, so
    texts that share a passage share its chunks. A cut may fall inside a word, and
    then the ids of its two sides don't join up: the encoding is repaired outwards
    to the next white space, from where on it agrees with that of the whole text.
    """

    def __init__(self, definition: str):
        self.words = WordTable(definition)
        self.known = Runs(MAX_CHUNK_IDS // 4)

    @staticmethod
    def _chunks(part: TextSlice, words: Words, hashes: RangeHash) -> np.ndarray:
        """The first word of each run of words that lie in one chunk; a word across a cut is a run of its own."""
        rolling = hashes.windows(_WINDOW)
        cuts = np.flatnonzero(rolling < np.uint64((1 << 64) // CHUNK_BYTES)) + _WINDOW
        before = np.searchsorted(cuts, words.start, "right")
        across = np.searchsorted(cuts, words.end, "left") > before
        new = np.ones(len(words.start), bool)
        new[1:] = (before[1:] != before[:-1]) | across[1:] | across[:-1] | (words.row[1:] != words.row[:-1])
        return np.flatnonzero(new)

    def texts(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice, and where each text's ids begin."""
        if self.known.full():
            self.known.clear()
        words = find_words(part.data, part.offsets)
        hashes = RangeHash(part.data)
        first = self._chunks(part, words, hashes)
        count = np.diff(np.append(first, len(words.start)))
        keys = hashes.of(words.start[first], words.end[first + count - 1]) if len(first) else np.zeros(0, np.uint64)
        distinct, where, back = np.unique(keys, return_index=True, return_inverse=True)
        run = self.known.find(distinct)
        new = np.flatnonzero(run < 0)
        if len(new):
            sizes = count[where[new]]
            chosen = gather(np.arange(len(words.start)), first[where[new]], sizes)
            start, end = words.start[chosen], words.end[chosen]
            ids, length = self.words.encode(part.data, start, end, hashes.of(start, end))
            run[new] = len(self.known.start) + np.arange(len(new))
            self.known.add(distinct[new], np.add.reduceat(length, np.cumsum(sizes) - sizes), ids)
        run = run[back]
        length = self.known.length[run]
        ids = gather(self.known.ids, self.known.start[run], length)
        return ids, np.concatenate([[0], np.cumsum(length)])[np.searchsorted(first, words.first)]


def table_of(kind: type, definition: str) -> WordTable | ChunkTable:
    """The table of this worker process, kept from task to task."""
    key = (kind, hash(definition))
    if key not in _TABLES:
        _TABLES[key] = kind(definition)
    return _TABLES[key]
