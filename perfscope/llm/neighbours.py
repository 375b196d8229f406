"""Nearest vectors by collision counting.

Each of ``PROJECTIONS`` random directions sorts the vectors of a block by their
projection. Around the query's own projection a window opens in every sorted
array. A vector inside many windows collides often and is probably near: beyond
a threshold of collisions its true distance is computed. The windows widen
(virtual rehashing) until the nearest found are closer than anything that is
still likely to be missing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 40
COLLISIONS = 0.6  # share of the windows that a vector must lie in
MISS = 1.0  # standard deviations between the expected collisions and the threshold
GROWTH = 1.3
BLOCK = 16_384
QUERIES_PER_PASS = 20_000


def unit_rows(vectors: list[list[float]]) -> np.ndarray:
    rows = np.array(vectors, np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sure_distance(width: float) -> float:
    """The distance up to which vectors almost surely have enough collisions
    when each window reaches ``width`` to both sides."""
    low, high = 0.0, 100.0 * width
    for _ in range(40):
        middle = (low + high) / 2
        p = math.erf(width / max(middle, 1e-12) / math.sqrt(2))
        sure = PROJECTIONS * p - MISS * math.sqrt(PROJECTIONS * p * (1 - p)) >= COLLISIONS * PROJECTIONS
        low, high = (middle, high) if sure else (low, middle)
    return low


_WIDTHS = [0.25 * GROWTH ** i for i in range(10)]
_SURE = [sure_distance(w) for w in _WIDTHS]


class CollisionIndex:
    """Sorted projections of one block of unit vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.directions = np.random.default_rng(11).normal(size=(rows.shape[1], PROJECTIONS))
        projected = rows @ self.directions
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.sort(projected, axis=0).T.copy()

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[list[tuple[int, float]]]:
        """For each query the ``k`` nearest vectors other than the one with its
        own id, as (id, cosine)."""
        at = queries @ self.directions
        sides = [[np.stack([np.searchsorted(s, a + sign * width) for s, a in zip(self.sorted, at.T)], axis=1)
                  for sign in (-1, 1)] for width in _WIDTHS]
        return [self._one(query, int(i), k, [(left[q], right[q]) for left, right in sides])
                for q, (query, i) in enumerate(zip(queries, own))]

    def _one(self, query: np.ndarray, own: int, k: int, windows: list) -> list[tuple[int, float]]:
        counts = np.zeros(len(self.ids), np.int64)
        unchecked = self.ids != own
        low = high = windows[0][0]
        found: list[tuple[float, int]] = []
        for (left, right), sure in zip([*windows, (None, None)], [*_SURE, math.inf]):
            if left is None:  # the widest windows still leave some: look at those as well
                near = np.flatnonzero(unchecked)
            else:
                fresh = [part for o, a, b, c, d in zip(self.order, left, low, high, right) for part in (o[a:b], o[c:d])]
                counts += np.bincount(np.concatenate(fresh), minlength=len(counts))
                low, high = left, right
                near = np.flatnonzero((counts >= COLLISIONS * PROJECTIONS) & unchecked)
            unchecked[near] = False
            cosines = (self.rows[near] * query).sum(axis=1)  # in one order for all rows, so that equal vectors tie
            if len(near) > 4 * k:  # all that may be among the best, ties included
                best = cosines >= np.partition(cosines, -k)[-k]
                near, cosines = near[best], cosines[best]
            found = sorted(found + list(zip((-cosines).tolist(), self.ids[near].tolist())))[:k]
            if len(found) == k and math.sqrt(max(0.0, 2 + 2 * found[-1][0])) <= sure:
                break
        return [(i, -s) for s, i in found]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each of ``queries``.

    Both have ``vec_id`` long and ``embedding`` array of numbers. A query's own
    id is never its neighbour. Null, empty and all-zero vectors and those with null
    or non-finite parts take no part. Only vectors of equal length are compared.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the cosine
    in double precision); ties go to the smaller id.

    Every vector is indexed, in blocks; queries are searched in passes of at
    most 20,000, so that what a task holds does not grow with the input.
    """
    spark = vectors.sparkSession
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    as_double = F.col("embedding").cast("array<double>").alias("embedding")
    rows = vectors.where(usable).select("vec_id", as_double)
    asked = queries.where(usable).select("vec_id", as_double)
    passes = -(-asked.count() // QUERIES_PER_PASS)
    found = None
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).distinct().toPandas()
        if len(part):
            shared = spark.sparkContext.broadcast({
                length: (same["vec_id"].to_numpy(), unit_rows(same["embedding"].tolist()))
                for length, same in part.groupby(part["embedding"].map(len))})
            more = rows.mapInArrow(_search(shared, k), "query_id long, vec_id long, score double")
            found = more if found is None else found.unionByName(more)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def answers() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            lengths = pc.list_value_length(table.column("embedding"))
            for length in pc.unique(lengths).to_pylist():
                if length in shared.value:
                    yield answer(table.filter(pc.equal(lengths, length)), *shared.value[length])

        def answer(table: pa.Table, ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
            parts = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            index = CollisionIndex(table.column("vec_id").to_numpy(), parts / np.linalg.norm(parts, axis=1, keepdims=True))
            hits = [(int(q), i, s) for low in range(0, len(ids), 1000) for q, row in zip(
                ids[low:low + 1000], index.nearest(queries[low:low + 1000], ids[low:low + 1000], k)) for i, s in row]
            q, i, s = zip(*hits) if hits else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(i, pa.int64()), pa.array(s, pa.float64())],
                                              ["query_id", "vec_id", "score"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                yield from answers()
                held.clear()
        if sum(b.num_rows for b in held):
            yield from answers()
    return search
