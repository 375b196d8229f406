"""Near-duplicate documents by circulant MinHash.

A MinHash signature takes one random permutation for each of its coordinates.
The circulant form (Li and Li, "C-MinHash", 2022) makes all of them from two: the
first scatters the shingles of a text over a circle, the second, shifted by one
place for each coordinate, ranks them. Coordinate k is the least rank at shift k,
so that a shingle's ranks at all shifts are one slice of an array.

Texts that agree in all rows of a band are candidates, unless one bit of each
coordinate, or the parities of their shingles in 512 classes, show that they are
not alike. Every candidate is confirmed
on the whole shingle sets, and links chain to groups.

With 26 bands of 5 rows, a pair of exactly 80% similarity stays unseen about
three times in 100,000, one of 90% less than once in 10^9. The bits of a pair at
the threshold rule it out once in some three million times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from math import sqrt

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfscope.llm.set_links import components, list_array
from perfscope.llm.tables import saved
from perfscope.llm.word_sets import KeyFilter, set_hash, shingles

COORDINATES = 512
BANDS, ROWS = 26, 5  # of the first coordinates
CLASSES = 512
PLACES = 1 << 20  # on the circle
AT_ONCE = 1 << 13  # shingles ranked at once
ROUNDS = 2  # of comparisons with one set of a band
SLICE = 1000  # members of a band that one key brings together with all others


@lru_cache(maxsize=1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the slices of ranks from each place on."""
    rng = np.random.default_rng(2022)
    scatter, ranks = (rng.permutation(PLACES).astype(np.int32) for _ in range(2))
    return scatter, sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES - 1]]), COORDINATES)


def signature(tokens: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set of 64-bit hashes."""
    scatter, slices = permutations()
    places = scatter[tokens.view(np.uint64) >> np.uint64(44)]
    least = np.full(COORDINATES, PLACES, np.int32)
    for low in range(0, len(places), AT_ONCE):
        np.minimum(least, slices[places[low:low + AT_ONCE]].min(axis=0), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    rows = signatures[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
    for i in range(ROWS):
        keys = (keys ^ rows[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def class_parities(tokens: np.ndarray) -> np.ndarray:
    """Whether a set has an odd number of tokens in each of 512 classes, as bits.
    Two sets differ in at least as many tokens as bits."""
    return np.packbits(np.bincount(tokens & (CLASSES - 1), minlength=CLASSES) & 1).view(np.int64)


def _described(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text, k) for text in batch.column(2).to_pylist()]
        full = [i for i, s in enumerate(sets) if len(s)]
        signatures = np.array([signature(sets[i]) for i in full], np.int32).reshape(-1, COORDINATES)
        keys, bits = iter(band_keys(signatures)), iter(np.packbits(signatures & 1, axis=1).view(np.int64))
        made = {"node": pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
                "size": pa.array([len(s) for s in sets], pa.int32()),
                "bands": list_array([next(keys) if len(s) else s for s in sets]),
                "bits": list_array([next(bits) if len(s) else s for s in sets]),
                "parity": list_array([class_parities(s) for s in sets])}
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made.values()], ["doc_id", "unit", *made])


def _differing_bits(field: str, n: int) -> Column:
    return reduce(Column.__add__, [F.bit_count(F.get(f"x.{field}", F.lit(i)).bitwiseXOR(F.get(f"y.{field}", F.lit(i))))
                                   for i in range(n // 64)])


def _possible(percent: int) -> Column:
    """Whether the sets x and y can be alike enough by their sizes, parities and
    signature bits. A signature bit differs for half of the coordinates that do;
    five standard deviations are allowed."""
    together = F.col("x.size") + F.col("y.size")
    differ = (100 - percent) / 200
    limit = COORDINATES * differ + 5 * sqrt(COORDINATES * differ * (1 - differ))
    return ((100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
            & ((100 + percent) * _differing_bits("parity", CLASSES) <= (100 - percent) * together)
            & (_differing_bits("bits", COORDINATES) <= limit))


def _token_sets(nodes: DataFrame, records: DataFrame, units: DataFrame, k: int) -> DataFrame:
    """``node`` and ``tokens`` of the given sets, made again from their texts."""
    wanted = saved(records.select("node", "unit").join(nodes, "node"), "candidate-sets")
    probable = units.sparkSession.sparkContext.broadcast(KeyFilter(wanted.select("unit")))  # 8 MB at any input size

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(probable.value(batch.column(0).to_numpy())))
            yield pa.RecordBatch.from_arrays(
                [chosen.column(0), list_array([shingles(text, k) for text in chosen.column(1).to_pylist()])], ["unit", "tokens"])

    return saved(units.mapInArrow(make, "unit long, tokens array<long>").dropDuplicates(["unit"])
                 .join(wanted, "unit").select("node", "tokens"), "token-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of x and y whose whole sets reach the similarity, as (a, b)."""
    shared = F.size(F.array_intersect("s", "t"))
    return (pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
            .join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("s")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("t")), "b")
            .where(100 * shared >= percent * (F.size("s") + F.size("t") - shared)).select("a", "b"))


def linked_sets(records: DataFrame, units: DataFrame, k: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of the sets that links join, other than roots.

    The sets of a band are first compared with one of them, another in each band
    and round, so that a group of copies costs a few comparisons for each member
    even where not all of them are alike. Bands that still hold different groups
    after that are compared pair by pair, large ones in slices.
    """
    members = records.select(F.explode("bands").alias("band"), "node")
    repeated = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = saved(members.join(repeated, "band").join(records.select("node", F.struct("node", "size", "parity", "bits").alias("x")), "node")
                   .select("band", "x"), "bands")
    sets = _token_sets(shared.select("x.node").distinct(), records, units, k)
    groups, mixed = None, shared.withColumn("root", F.col("x.node"))
    for turn in range(ROUNDS):
        place = F.xxhash64("band", "x.node", F.lit(turn))
        heads = mixed.groupBy("band").agg(F.min_by(F.struct("x", "root"), place).alias("head"))
        stars = (mixed.join(heads.select("band", F.col("head.x").alias("y"), F.col("head.root").alias("y_root")), "band")
                 .where((F.col("root") != F.col("y_root")) & _possible(percent)))
        links = _confirmed(stars, sets, percent)
        if groups is not None:
            links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("root").alias("b")))
        groups = components(links)
        known = (shared.withColumn("node", F.col("x.node")).join(groups, "node", "left")
                 .select("band", "x", F.coalesce("root", "node").alias("root")))
        still = (known.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
                 .where("low <> high").select("band", F.ceil(F.col("n") / SLICE).alias("slices")))
        mixed = saved(known.join(still, "band"), "mixed-bands")

    one = mixed.select("band", "x", "root", F.pmod(F.xxhash64("x.node"), "slices").alias("slice"))
    all_slices = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice")
    other = mixed.select("band", F.col("x").alias("y"), F.col("root").alias("y_root"), all_slices)
    rest = one.join(other, ["band", "slice"]).where((F.col("x.node") > F.col("y.node")) & (F.col("root") != F.col("y_root"))
                                                    & _possible(percent))
    more = _confirmed(rest, sets, percent)
    return components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``k``-word shingles are alike.

    Two documents link when the Jaccard similarity of their sets is ``percent``
    hundredths or more; links chain. Needs ``doc_id`` and ``text``; further
    columns play no part. A text of fewer than ``k`` words is one shingle; one
    without words, or null, has none and links with nothing.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach, its own included) and ``kept``, true for the document that
    stands for its group. Equal rows are rows of one group, each returned; a
    null id is never the smallest, and ``kept`` is false for it unless it links
    with nothing else.
    """
    units = docs.select("doc_id", F.xxhash64("text").alias("unit"), "text")
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    described = saved(units.mapInArrow(partial(_described, k=k), f"doc_id {id_kind}, unit long, node long, size int, "
                                       "bands array<long>, bits array<long>, parity array<long>"), "signatures")
    records = saved(described.where("size > 0").drop("doc_id").dropDuplicates(["node"]), "distinct-signatures")
    groups = linked_sets(records, units.select("unit", "text"), k, percent)
    placed = saved(described.select("doc_id", "size", "node").join(groups, "node", "left")
                   .withColumn("root", F.coalesce("root", "node")), "grouped")
    firsts = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return placed.join(firsts, "root", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("first", "doc_id"), F.col("first").isNull()).alias("kept"))
