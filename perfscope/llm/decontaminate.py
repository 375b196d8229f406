"""Finding benchmark passages in documents.

Each item gets 64-bit SimHash fingerprints of windows of about its own length;
every window of those lengths of every document gets one too. A fingerprint
within ``RADIUS`` bits of an item's agrees with it in one of four 16-bit blocks
up to two bits, so four small tables find all of them. The windows around each
one found are then compared with the item by the similarity of their weighted
word shingles.

Of 9,355 passages with one or two places altered and a similarity of 0.8 or
more, none had a fingerprint further away than the radius; seven bits would have
missed 54.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.llm.tables import saved
from perfscope.llm.word_sets import hashes_of, parts_of

RADIUS = 11  # three bits a block, less one
SHINGLE = 5
ITEMS_PER_PASS = 10_000
CHARACTERS = 500_000  # searched at once; the word counters of more do not fit in a processor's cache
MAX_WINDOW = 200  # words; byte counters hold up to 255
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 48 or 58 <= c < 97 or 123 <= c < 128 else c
                 for c in range(256))
# A byte's bits, each in a byte of its own.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
_HIGH = np.uint64(0x8080808080808080)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").encode().translate(_LETTERS).split()


def window_lengths(shortest: int, longest: int) -> list[int]:
    """Lengths in steps of a fifth, so an item exceeds its window by less."""
    lengths = [max(1, min(shortest, MAX_WINDOW))]
    while (following := max(lengths[-1] + 1, lengths[-1] * 6 // 5)) <= min(longest, MAX_WINDOW):
        lengths.append(following)
    return lengths


def running_bits(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the set bits of word hashes: 64 byte counters in eight
    numbers. Differences of two rows are exact for up to 255 words."""
    spread = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)].T
    return np.concatenate([np.zeros((8, 1), np.uint64), np.cumsum(spread, axis=1, dtype=np.uint64)], axis=1)


def fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every window of ``length`` words: the bits that more than
    half of its words have set. Bit j of byte i of a hash becomes bit i of byte j,
    which leaves distances as they are."""
    n = sums.shape[1] - length
    if n <= 0:
        return np.empty(0, np.uint64)
    prints = np.zeros(n, np.uint64)
    # Raised by this, a counter sets its high bit when it exceeds half the length.
    lift = np.uint64(int.from_bytes(bytes([127 - length // 2] * 8), "little"))
    for lane in range(8):
        counted = sums[lane, length:] - sums[lane, :-length]
        counted += lift
        counted &= _HIGH
        counted >>= np.uint64(7 - lane)
        prints |= counted
    return prints


def shingle_places(hashes: np.ndarray) -> np.ndarray:
    """A number of 20 bits for each run of ``SHINGLE`` words."""
    n = max(0, len(hashes) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[i:i + n]
    return (total >> np.uint64(44)).astype(np.int64)


class ItemIndex:
    """The fingerprints of benchmark items by window length, and their shingles."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item, words_of(text)) for item, text in items]
        self.items = [(item, weighted_shingles(words), len(words)) for item, words in split if words]
        words = [w for _, w in split if w]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.shingled = np.zeros(1 << 20, bool)
        self.tables: dict[int, tuple] = {}
        lengths = window_lengths(min(map(len, words), default=1), max(map(len, words), default=1))
        owned: dict[int, list[tuple[int, int, int]]] = {}
        for i, item in enumerate(words):
            length = max(n for n in lengths if n <= len(item))
            hashes = hashes_of(item)
            self.shingled[shingle_places(hashes)] = True
            prints = fingerprints(running_bits(hashes), length)
            for offset in {0, len(item) - length}:
                owned.setdefault(length, []).append((int(prints[offset]), i, offset))
        for length, rows in owned.items():
            prints, owners, offsets = (np.array(c, t) for c, t in zip(zip(*rows), (np.uint64, np.int64, np.int64)))
            self.tables[length] = (prints, owners, offsets, [_near_blocks(prints, b) for b in range(4)])

    def near(self, prints: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, fingerprint row) pairs at most RADIUS bits apart."""
        known, _, _, blocks = self.tables[length]
        found = [np.empty((2, 0), np.int64)]
        for b, (starts, sizes, rows) in enumerate(blocks):
            value = prints.view(np.uint16)[b::4]
            window = np.flatnonzero((sizes > 0).take(value))
            left, at = sizes[value[window]], starts[value[window]]
            while len(window):  # one candidate of each window at a time
                row = rows[at]
                close = np.flatnonzero(np.bitwise_count(prints[window] ^ known[row]) <= RADIUS)
                if len(close):
                    found.append(np.stack([window[close], row[close]]))
                more = np.flatnonzero(left > 1)
                window, left, at = window[more], left[more] - 1, at[more] + 1
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pairs[0], pairs[1]


def _near_blocks(prints: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each 16-bit value the fingerprints whose block is it up to two bits:
    where they start, how many there are, and all of them in that order."""
    own = prints.view(np.uint16)[block::4].astype(np.int64)
    changes = sorted({1 << i | 1 << j for i in range(16) for j in range(16)} | {0})
    values = np.concatenate([own ^ change for change in changes])
    rows = np.tile(np.arange(len(prints), dtype=np.int32), len(changes))
    sizes = np.bincount(values, minlength=1 << 16).astype(np.int32)
    return np.cumsum(sizes, dtype=np.int32) - sizes, sizes, rows[np.argsort(values, kind="stable")]


def weighted_shingles(words: list[bytes]) -> dict[tuple, int]:
    """Word shingles with their weight: letters times occurrences."""
    found: dict[tuple, int] = {}
    for i in range(max(1, len(words) - SHINGLE + 1)):
        shingle = tuple(words[i:i + SHINGLE])
        found[shingle] = found.get(shingle, 0) + sum(map(len, shingle))
    return found


def similarity(x: dict[tuple, int], y: dict[tuple, int]) -> float:
    """Weighted Jaccard similarity: sums of smaller over sums of larger weights."""
    shared = sum(min(weight, y[s]) for s, weight in x.items() if s in y)
    total = sum(x.values()) + sum(y.values()) - shared
    return shared / total if total else 0.0


def best_window(words: list[bytes], low: int, high: int, size: int, item: dict[tuple, int]) -> tuple[float, int]:
    """The largest similarity to the item of windows of ``size`` words that start
    from ``low`` to ``high``, and the first such start. One shingle comes and one
    goes from each window to the next. Sizes below a shingle's match whole."""
    if size < SHINGLE:
        return max(((similarity(weighted_shingles(words[i:i + size]), item), i) for i in range(low, high + 1)),
                   key=lambda hit: (hit[0], -hit[1]))
    best, whole, total, shared = (0.0, low), sum(item.values()), 0, 0
    held: dict[tuple, int] = {}
    for i in range(low, high + size - SHINGLE + 1):
        if i + SHINGLE <= len(words):
            shingle = tuple(words[i:i + SHINGLE])
            weight = sum(map(len, shingle))
            total += weight
            if shingle in item:
                held[shingle] = held.get(shingle, 0) + weight
                shared += weight if held[shingle] <= item[shingle] else 0
        start = i - size + SHINGLE
        if start >= low:
            if (found := shared / (total + whole - shared)) > best[0]:
                best = found, start
            shingle = tuple(words[start:start + SHINGLE])
            weight = sum(map(len, shingle))
            total -= weight
            if shingle in item:
                shared -= weight if held[shingle] <= item[shingle] else 0
                held[shingle] -= weight
    return best


def spans(starts: set[int], reach: int) -> Iterator[tuple[int, int]]:
    """The ranges within ``reach`` of some starts, those that meet as one."""
    low = high = None
    for start in sorted(starts):
        if high is not None and start - reach <= high + 1:
            high = start + reach
            continue
        if high is not None:
            yield low, high
        low, high = max(0, start - reach), start + reach
    if high is not None:
        yield low, high


def passages(texts: list[str | None], index: ItemIndex, threshold: float) -> list[list[dict]]:
    """For each text the items it holds, with their best match."""
    split = [words_of(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in split])
    hashes = hashes_of([w for words in split for w in words])
    sums = running_bits(hashes)
    first = np.concatenate([[0], np.cumsum([len(w) for w in split])])
    # How many shingles of any item start before each word: most windows with a near
    # fingerprint have none around them, and are left out before they are compared.
    shared = np.concatenate([[0], np.cumsum(index.shingled[shingle_places(hashes)])])
    starts: dict[tuple[int, int], set[int]] = {}
    for length, (_, owners, offsets, _) in index.tables.items():
        prints = fingerprints(sums, length)
        windows, rows = index.near(prints, length)
        sizes = index.sizes[owners[rows]]
        reach = ((1 - threshold) * sizes).astype(np.int64) + offsets[rows]
        low, high = (np.clip(at, 0, len(shared) - 1) for at in (windows - reach, windows + reach + sizes))
        within = (owner[windows] == owner[windows + length - 1]) & ((shared[high] > shared[low]) | (sizes < SHINGLE))
        for window, row in zip(windows[within].tolist(), rows[within].tolist()):
            doc = int(owner[window])
            start = max(0, window - int(first[doc]) - int(offsets[row]))
            starts.setdefault((doc, int(owners[row])), set()).add(start)
    best: list[dict[int, dict]] = [{} for _ in texts]
    for (doc, i), near in starts.items():
        item, shingled, size = index.items[i]
        for low, high in spans(near, int((1 - threshold) * size)):
            around = split[doc][low:high + size]
            if size >= SHINGLE and shingled.keys().isdisjoint(zip(*(around[k:] for k in range(SHINGLE)))):
                continue
            found, start = best_window(split[doc], low, high, size, shingled)
            if found >= threshold and found > best[doc].get(item, {"similarity": 0.0})["similarity"]:
                best[doc][item] = {"item_id": item, "similarity": found, "first_word": start, "n_words": size}
    return [sorted(x.values(), key=lambda hit: hit["item_id"]) for x in best]


HIT = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                          ("first_word", pa.int32()), ("n_words", pa.int32())]))


def with_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that each text holds. It takes
    the place of a column of that name.

    Words are compared in lower case and without ASCII punctuation. A leak is a
    window of the item's length whose five-word shingles, weighted by letters,
    have a similarity of ``threshold`` or more with the item's. Whole texts are
    read. ``leaks`` is empty for null and empty texts; items without words match
    nothing. A benchmark of more than 10,000 items is searched in several
    passes, each written before the next, so that a task never holds more than that.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    passes = -(-items.count() // ITEMS_PER_PASS)
    names = [c for c in docs.columns if c != "leaks"]
    out = docs.select(F.struct(*names).alias("row"), F.expr(
        "cast(array() as array<struct<item_id:bigint,similarity:double,first_word:int,n_words:int>>)").alias("leaks"))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        index = spark.sparkContext.broadcast(ItemIndex([(r.item_id, r.text) for r in part]))
        out = out.mapInArrow(_search(index, threshold), out.schema)
        if i + 1 < passes:
            out = saved(out, "leaks")
    return out.select("row.*", "leaks")


def _search(index, threshold: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field("text").to_pylist()
            found = [hits for part in parts_of(texts, CHARACTERS) for hits in passages(part, index.value, threshold)]
            known = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([a + b for a, b in zip(known, found)], HIT)], ["row", "leaks"])
    return search
