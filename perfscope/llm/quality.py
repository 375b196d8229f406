"""Document quality from preference pairs (Bradley-Terry model).

Each document has a score w.x of simple text statistics x. Of a pair, the
document of higher quality wins with probability sigmoid(w.(x - y)); w is
learned by logistic loss on the feature differences of labelled pairs. Many
examples are dealt into parts that learn side by side, and w is the mean of
theirs. A cut at a quantile of all training scores then parts good from poor
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.llm.tables import PassingTables
from perfscope.llm.word_sets import BUCKET_BITS, summed_tables

PART = 20_000  # examples, at least, that learn together
PAIRS = 200_000
CUT_SCORE = 0.3
N_FEATURES = 13
# Classes of bytes: upper, lower, digit, white space, other ASCII, beyond ASCII.
_CLASS = np.array([3 if c in b" \t\n\r\x0b\x0c" else 0 if 65 <= c <= 90 else 1 if 97 <= c <= 122 else
                   2 if 48 <= c <= 57 else 4 if c < 128 else 5 for c in range(256)], np.uint8)


def features(text: str | None) -> list[float]:
    """Statistics of a whole text; all 0 for null and empty texts."""
    text = text or ""
    raw = text.encode()
    words = text.split()
    if not words:
        return [0.0] * N_FEATURES
    upper, lower, digit, space, mark, _ = (np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=6)
                                           / len(raw)).tolist()
    n = len(words)
    different = len(set(words))
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    bare = sum(not w[0].isalnum() and not w[-1].isalnum() for w in words) / n
    doubled = sum(w[-1] == w[-2:-1] and not w[-1].isalnum() for w in words) / n
    length = len(text) / n
    return [upper, upper / (upper + lower + 1e-9), digit, space, mark, different / n, np.log(different) / np.log(n + 1.0),
            repeats, repeats ** 0.5, bare, doubled, np.log(length), mark ** 0.5]


def weights(x: np.ndarray, good: np.ndarray, steps: int = 400, seed: int = 7) -> np.ndarray:
    """Fit w on scaled features and 0/1 labels. Every example is in some pair."""
    rng = np.random.default_rng(seed)
    winners, losers = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
    w = np.zeros(x.shape[1])
    if len(winners) and len(losers):
        pairs = max(PAIRS, len(x))
        differences = x[rng.permutation(np.resize(winners, pairs))] - x[rng.permutation(np.resize(losers, pairs))]
        speed = np.zeros_like(w)
        for _ in range(steps):
            miss = 1 / (1 + np.exp(np.clip(differences @ w, -50, 50)))
            speed = 0.9 * speed + (miss @ differences) / pairs - 1e-3 * w
            w += 0.3 * speed
    return w


def widest_step(counts: np.ndarray, share: float) -> float:
    """The middle of the widest step between values near the quantile ``share``, so
    that a cut does not split a dense group. ``counts`` has how many values fall
    into each of many equal ranges; the result is a place among these."""
    held = np.flatnonzero(counts)
    if not len(held):
        return len(counts) / 2
    upto = np.cumsum(counts[held].astype(np.int64))
    n = int(upto[-1])
    at = share * (n - 1)
    low, high = max(0, at - 0.02 * n), min(n - 1, at + 0.02 * n + 1)
    near = held[np.searchsorted(upto, int(low), side="right"):np.searchsorted(upto, int(high), side="right") + 1]
    step = int(np.argmax(np.diff(near))) if len(near) > 1 else 0
    return float(near[step:step + 2].mean()) + 0.5


def _scaled(model: dict, rows: np.ndarray) -> np.ndarray:
    return np.clip((rows - model["mean"]) / model["scale"], -6, 6)


def score(model: dict, rows: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1; the cut lies at ``CUT_SCORE``."""
    raw = _scaled(model, rows) @ model["w"] - model["cut"]
    return 1 / (1 + np.exp(-np.clip(raw + np.log(CUT_SCORE / (1 - CUT_SCORE)), -50, 50)))


def learn_quality(docs: DataFrame, labels: DataFrame, part: int = PART) -> dict[str, np.ndarray | float]:
    """Fit the model on all texts of ``docs`` (doc_id, text) that ``labels``
    (doc_id, quality) covers.

    Only the statistics of texts are joined with the labels. The driver receives
    sums, 13 weights for each ``part`` examples and a table of fixed size.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("long").alias("quality"))
    passing = PassingTables(docs.sparkSession, "quality")
    examples = passing.saved(docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, x array<double>")
                             .join(known, "doc_id"), "examples")
    each = [F.get("x", i) for i in range(N_FEATURES)]
    n, poor, *sums = examples.agg(F.count("*"), F.count_if(F.col("quality") == 0), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    sums = np.array([v or 0.0 for v in sums])
    model = {"mean": sums[:N_FEATURES], "scale": sums[N_FEATURES:] + 1e-6, "w": np.zeros(N_FEATURES), "cut": 0.0}

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        good = rows["quality"].to_numpy()
        w = weights(_scaled(model, np.array(rows["x"].to_pylist())), good)
        return pa.table({"w": pa.array([w], pa.list_(pa.float64())), "both": [bool((good == 0).any() and (good == 1).any())]})

    parts = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n // part)))
    found = [r.w for r in examples.groupBy(parts).applyInArrow(fit, "w array<double>, both boolean").where("both").collect()]
    if found:
        model["w"] = np.mean(found, axis=0)
    top = 6 * float(np.abs(model["w"]).sum()) + 1e-9  # no score is beyond
    ranges = 1 << BUCKET_BITS

    def spread(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(ranges, np.uint64)
        for batch in batches:
            scores = _scaled(model, np.array(batch.column(0).to_pylist()).reshape(-1, N_FEATURES)) @ model["w"]
            at = np.clip((scores + top) / (2 * top) * ranges, 0, ranges - 1).astype(np.int64)
            np.add.at(total, at, np.uint64(1))
        return total

    place = widest_step(summed_tables(examples.select("x"), spread), poor / max(1, n))
    passing.delete()
    return {**model, "cut": place / ranges * 2 * top - top}


def with_quality(docs: DataFrame, model: dict[str, np.ndarray | float]) -> DataFrame:
    """``docs`` without text, with ``score`` (0 to 1, higher is better), which takes
    the place of a column of that name.

    Null and empty texts get the score of all-zero statistics.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "score")]
    inner = docs.select(F.struct(F.lit(0).alias("_"), *own).alias("own"), "text")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(text) for text in batch.column(1).to_pylist()]).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(model, x))], ["own", "score"])

    kind = inner.schema["own"].dataType.simpleString()
    return inner.mapInArrow(rate, f"own {kind}, score double").select(
        *[F.col(f"own.`{c}`") for c in docs.columns if c not in ("text", "score")], "score")
