"""Byte-pair encoding of words by contiguous rank arrays.

A word is a row of parts and of the merge ranks of adjacent parts. The lowest
rank is found by a scan, the boundary there is deleted, and the ranks on both
sides of it are looked up again, until no adjacent parts merge. Words of equal
length are worked on together as the rows of one array, each different word
once.

Each merge moves the rest of the row, so this suits short words. Longer ones,
such as text written without spaces, keep their parts in a linked list and the
ranks in a heap instead.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.llm.word_sets import parts_of

NO_MERGE = np.int32(2**31 - 1)
MAX_CACHED = 800_000
LONG_WORD = 256  # bytes
CELLS = 1 << 22  # of the arrays worked on at a time


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """Encodes and decodes as a tokenizer definition (JSON text) says: lower-cased
    words, digits and marks, with a suffix at the end of each."""

    def __init__(self, definition: str):
        made = json.loads(definition)
        model, letters = made["model"], byte_letters()
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: token for token, i in vocabulary.items()} | {t["id"]: t["content"] for t in made["added_tokens"]}
        self.added = {t["content"]: t["id"] for t in made["added_tokens"]}
        self._added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")" if self.added else r"(?!)")
        self._separators = re.compile("[\x1c-\x1f]")
        self._words = regex.compile(next(p["pattern"]["Regex"] for p in made["pre_tokenizer"]["pretokenizers"]
                                         if p["type"] == "Split"))
        self._inner = np.array([vocabulary[c] for c in letters], np.int64)
        self._last = np.array([vocabulary[c + suffix] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._ranks]
        self._known: dict[str, bytes] = {}
        self._rank_of_pair: dict[int, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], NO_MERGE)

    def _merge(self, parts: np.ndarray) -> list[np.ndarray]:
        """Merge the rows of an array of equally many parts each."""
        n, width = parts.shape
        ranks = np.full((n, width), NO_MERGE, np.int32)
        ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        rows, done = np.arange(n), [np.empty(0, np.int64)] * n
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            for i in np.flatnonzero(lowest == NO_MERGE):
                done[rows[i]] = parts[i].copy()
            go = lowest != NO_MERGE
            rows, parts, ranks, at, lowest = rows[go], parts[go], ranks[go], at[go], lowest[go]
            if not len(rows):
                break
            line, width = np.arange(len(rows)), parts.shape[1] - 1
            parts[line, at] = self._merged[lowest]
            column = np.arange(width)
            stay = column + (column > at[:, None])  # all but the part after the merge
            parts = np.take_along_axis(parts, stay, axis=1)
            ranks = np.take_along_axis(ranks, stay, axis=1)
            ranks[line, at] = NO_MERGE
            right = at < width - 1
            ranks[line[right], at[right]] = self._rank(parts[line[right], at[right]], parts[line[right], at[right] + 1])
            left = at > 0
            ranks[line[left], at[left] - 1] = self._rank(parts[line[left], at[left] - 1], parts[line[left], at[left]])
        return done

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one row of many parts."""
        if not self._rank_of_pair:
            self._rank_of_pair = dict(zip(self._keys.tolist(), self._ranks.tolist()))
        rank_of, end = self._rank_of_pair, len(parts)
        ranks = self._rank(parts[:-1], parts[1:])
        ids, current = parts.tolist(), [*ranks.tolist(), NO_MERGE]
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        waiting = [(current[i], i) for i in np.flatnonzero(ranks != NO_MERGE).tolist()]
        heapq.heapify(waiting)
        while waiting:
            rank, at = heapq.heappop(waiting)
            if current[at] != rank:  # a neighbour has changed since
                continue
            gone = after[at]
            ids[at], ids[gone], current[gone] = int(self._merged[rank]), None, NO_MERGE
            after[at] = after[gone]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    current[left] = rank_of.get(ids[left] << 32 | ids[right], NO_MERGE) if right < end else NO_MERGE
                    if current[left] != NO_MERGE:
                        heapq.heappush(waiting, (current[left], left))
        return np.array([i for i in ids if i is not None], np.int64)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of single words."""
        raw = [word.encode() for word in words]
        lengths = np.array([len(b) for b in raw], np.int64)
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        for length in np.unique(lengths[lengths > 0]):
            members = np.flatnonzero(lengths == length)
            for low in range(0, len(members), max(1, CELLS // int(length))):
                some = members[low:low + max(1, CELLS // int(length))]
                data = np.frombuffer(b"".join(raw[i] for i in some), np.uint8).reshape(len(some), length)
                parts = self._inner[data]
                parts[:, -1] = self._last[data[:, -1]]
                for i, ids in zip(some, map(self._merge_long, parts) if length > LONG_WORD else self._merge(parts)):
                    found[i] = ids
        return found

    def _pieces(self, word: str) -> list[str]:
        # Sigma is lowered without regard to its place in the word.
        return self._words.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())

    def _learn(self, words: list[str]) -> None:
        """Encode words, as parted by white space, that are not known yet."""
        split = [self._pieces(word) for word in words]
        pieces = list({piece for pieces in split for piece in pieces})
        made = dict(zip(pieces, (ids.astype(np.uint32).tobytes() for ids in self.encode_words(pieces))))
        self._known.update(zip(words, (b"".join(map(made.__getitem__, pieces)) for pieces in split)))

    def _split(self, text: str) -> list[str]:
        """Words of a text; a special token that it spells out is a word."""
        if self._separators.search(text):  # these part words for Python, but not here
            return [w for part in self._added.split(text) for w in ([part] if part in self.added else self._pieces(part))]
        if self._added.search(text):
            return [w for part in self._added.split(text) for w in ([part] if part in self.added else part.split())]
        return text.split()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as uint32; null and empty texts have none."""
        if len(self._known) > MAX_CACHED or not self._known:
            self._known = {t: np.array([i], np.uint32).tobytes() for t, i in self.added.items()}
        split = [self._split(text or "") for text in texts]
        self._learn(list({word for words in split for word in words}.difference(self._known)))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.uint32) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The tokens of some ids, parted by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


def with_token_ids(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` without text, with ``ids`` (array<int>) of each whole text.

    Null and empty texts have an empty array.
    """
    return with_columns_of_ids(docs, definition, "ids array<int>", _as_list)


def _as_list(bpe: WordBpe, found: list[np.ndarray]) -> list[pa.Array]:
    ends = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
    flat = np.concatenate([*found, np.empty(0, np.uint32)]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]


def with_columns_of_ids(docs: DataFrame, definition: str, schema: str, columns) -> DataFrame:
    """``docs`` without text, with the columns of ``schema`` that ``columns``
    makes of the tokenizer and the ids of some texts."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    own = [c for c in docs.columns if c != "text"]
    inner = docs.select(F.struct(*own).alias("own"), "text")
    names = [part.split()[0] for part in schema.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for batch in batches:
            at = 0
            for texts in parts_of(batch.column(1).to_pylist(), 4_000_000):
                made = columns(bpe, bpe.encode(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *made], ["own", *names])
                at += len(texts)

    kind = inner.schema["own"].dataType.simpleString()
    return inner.mapInArrow(encode, f"own {kind}, {schema}").select("own.*", *names)
