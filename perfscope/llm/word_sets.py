"""Texts as sets of hashed word n-grams, and a rarity table of fixed size.

A word is a run of characters other than ASCII white space; A-Z are
lower-cased. Hashes have 64 bits, so two different n-grams of a compared pair
are confused about once in 10^19 cases.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

MAX_CACHED_WORDS = 400_000
BUCKET_BITS = 20
BLOCK = 1 << 15
PIECE = 1 << 17  # bytes hashed at once


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = _WordHashes()


def parts_of(texts: list[str | None], size: int) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about ``size`` characters, to bound memory."""
    low = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield texts[low:i + 1]
            low, total = i + 1, 0
    if low < len(texts):
        yield texts[low:]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_IN_WORD = np.array([not bytes([c]).isspace() for c in range(256)])
_CODES = np.random.default_rng(64).integers(1, 1 << 64, 256, np.uint64)[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, PIECE), _powers(_INVERSE, PIECE)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word of the text, in order, and where the words start.

    A word's hash is that of a polynomial in an odd number, taken from running
    sums over the whole text, so that no word is handled on its own.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes, low = np.empty(len(starts), np.uint64), 0
    while low < len(starts):
        first = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, first + PIECE, side="right")))
        part = data[first:ends[high - 1]]
        up, down = (_UP, _DOWN) if len(part) <= PIECE else (_powers(b, len(part)) for b in (_BASE, _INVERSE))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * up[:len(part)], out=sums[1:])
        at = starts[low:high] - first
        hashes[low:high] = _mix(_mix((sums[ends[low:high] - first] - sums[at]) * down[at]))
        low = high
    return hashes, starts


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of the text, in order."""
    return hashed_words((text or "").encode())[0]


def hashes_of(words: list[bytes]) -> np.ndarray:
    """Hashes of words that are split already, by a table of known words."""
    return np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. Sorting takes a small part of
    the time of ``np.unique``, which builds a hash table of integers first."""
    ordered = np.sort(values)
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


def shingles(text: str | None, k: int) -> np.ndarray:
    """Hashes of the distinct ``k``-word shingles as signed 64-bit integers.

    A text of fewer than ``k`` words is one shingle; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return np.empty(0, np.int64)
    width = min(k, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mix(total + words[i:len(words) - width + 1 + i])
    return distinct(total).view(np.int64)


def parities(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set (tokens from one start to the next) whether it has an even or
    odd number of tokens of each of 64 classes. Two sets differ in at least as
    many tokens as bits."""
    return np.bitwise_xor.reduceat(np.uint64(1) << (tokens.view(np.uint64) & np.uint64(63)), starts).view(np.int64)


def upper_parities(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The same of the tokens whose next bit is set. With both, sets are told apart
    by 128 classes: those of long sets are all mixed in 64."""
    tokens = tokens.view(np.uint64)
    return np.bitwise_xor.reduceat((tokens >> np.uint64(6) & np.uint64(1)) << (tokens & np.uint64(63)), starts).view(np.int64)


def set_hash(tokens: np.ndarray) -> int:
    """Order-free identity of a sorted token set."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def buckets(tokens: np.ndarray) -> np.ndarray:
    return (tokens.view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def summed_tables(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                  join: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add) -> np.ndarray:
    """The sum over all tasks of a table of 2^20 numbers that ``count`` makes of
    a task's rows (or what else ``join`` makes of two tables).

    The tasks' compressed blocks are summed by block, and the driver receives
    only the sums: 8 MB at any corpus size.
    """
    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count(batches)
        yield _blocks({i: total[i * BLOCK:(i + 1) * BLOCK] for i in range(len(total) // BLOCK)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(zlib.decompress(counts), np.uint64)
                totals[block] = join(totals[block], part) if block in totals else part
        yield _blocks(totals)

    schema, n = "block long, counts binary", (1 << BUCKET_BITS) // BLOCK
    sums = rows.mapInArrow(one, schema).repartition(n, "block").mapInArrow(add, schema).collect()
    table = np.zeros(1 << BUCKET_BITS, np.uint64)
    for row in sums:
        table[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(zlib.decompress(row.counts), np.uint64)
    return table


def bucket_counts(texts: DataFrame, tokens_of: Callable[[str | None], np.ndarray]) -> np.ndarray:
    """How many tokens of all texts fall into each hash bucket.

    ``texts`` has one text column; ``tokens_of`` gives a text's token hashes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(1 << BUCKET_BITS, np.uint64)
        for batch in batches:
            found = [buckets(tokens_of(text)) for text in batch.column(0).to_pylist()]
            if found:
                total += np.bincount(np.concatenate(found), minlength=len(total)).astype(np.uint64)
        return total

    return summed_tables(texts, count)


class KeyFilter:
    """Which of 2^26 classes of 64-bit keys occur. It lets every key pass that is
    in the table it was made of, and few others while those are under some twenty
    million; beyond that it only saves less."""

    def __init__(self, keys: DataFrame):
        self.bits = summed_tables(keys, self._mark, np.bitwise_or)

    @staticmethod
    def _place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        return (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), (keys & np.uint64(63)).astype(np.uint64)

    @classmethod
    def _mark(cls, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bits = np.zeros(1 << BUCKET_BITS, np.uint64)
        for batch in batches:
            at, bit = cls._place(batch.column(0).to_numpy())
            np.bitwise_or.at(bits, at, np.uint64(1) << bit)
        return bits

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at, bit = self._place(keys)
        return (self.bits[at] >> bit & 1).astype(bool)


def _blocks(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(parts), pa.int64()),
         pa.array([zlib.compress(p.tobytes(), 1) for p in parts.values()], pa.binary())], ["block", "counts"])


def rarest_first(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The tokens by bucket count, then by value: one order for all texts."""
    return tokens[np.lexsort((tokens, counts[buckets(tokens)]))]
