"""Toxic documents by non-negative positive-unlabelled learning.

Only confirmed toxic documents are labelled; everything else is unlabelled and
may be toxic too. With the share p of toxic documents, the risk of a classifier
g on clean documents is what it costs on unlabelled text less p times what it
costs on toxic text, and never below zero:

    p E_toxic[l(g)] + max(0, E_unlabelled[l(-g)] - p E_toxic[l(-g)])

The classifiers are linear in the presence of word parts that are commoner in
toxic documents, each trained on its own part of the unlabelled sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.llm.tables import saved
from perfscope.llm.word_sets import BUCKET_BITS, summed_tables

MAX_TOXIC = 20_000
MAX_UNLABELLED = 60_000
CLASSIFIERS = 3
PARTS = 256
MAX_CACHED = 400_000
_LETTERS = re.compile(r"[^\W\d_]+")


def word_parts(word: str) -> list[int]:
    """Hash buckets of the letters of a word and of their beginnings of four to
    seven letters."""
    word, hashed, found = word.lower(), xxhash.xxh3_64_intdigest, []
    for letters in (word,) if word.isalpha() else _LETTERS.findall(word):
        found.append(hashed("=" + letters) >> (64 - BUCKET_BITS))
        for n in range(4, min(8, len(letters) + 1)):
            found.append(hashed("^" + letters[:n]) >> (64 - BUCKET_BITS))
    return found


def count_parts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Word parts by bucket, each different word of a text counted once."""
    total, words = np.zeros(1 << BUCKET_BITS, np.uint64), Counter()

    def add() -> None:
        parts = [word_parts(word) for word in words]
        at = np.array([b for found in parts for b in found], np.int64)
        np.add.at(total, at, np.repeat(np.array(list(words.values()), np.uint64), [len(found) for found in parts]))
        words.clear()

    for batch in batches:
        for text in batch.column(0).to_pylist():
            words.update(set((text or "").split()))
            if len(words) > MAX_CACHED:
                add()
    add()
    return total


class _Cache(dict):
    """Values by word, made on demand and forgotten when there are too many."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, word: str):
        if len(self) >= MAX_CACHED:
            self.clear()
        value = self[word] = self.make(word)
        return value


class PartPresence:
    """Maps a text to which of some chosen word parts (hash buckets) it has."""

    def __init__(self, chosen: np.ndarray):
        self.place = {int(b): i for i, b in enumerate(chosen)}
        self._known = None

    def __getstate__(self):
        return {"place": self.place, "_known": None}

    def _of_word(self, word: str) -> tuple[int, ...]:
        found = (self.place.get(bucket) for bucket in word_parts(word))
        return tuple(i for i in found if i is not None)

    def __call__(self, text: str | None) -> list[int]:
        if self._known is None:
            self._known = _Cache(self._of_word)
        known = self._known
        return sorted({i for found in set(map(known.__getitem__, (text or "").split())) for i in found})


def choose_parts(toxic: np.ndarray, everywhere: np.ndarray, n_toxic: int, n: int) -> np.ndarray:
    """Buckets commoner in toxic documents than everywhere, the surest first."""
    rate, usual = toxic / max(1, n_toxic), (everywhere + 1.0) / (n + 2.0)
    gain = toxic * np.log(np.maximum(rate, 1e-12) / usual)
    order = np.argsort(-gain, kind="stable")[:PARTS]
    return order[(toxic[order] >= 3) & (rate[order] > 3 * usual[order])]


def train(toxic: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray], prior: float,
          steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Weights (the last is the bias) that minimise the non-negative risk with
    logistic loss. Both samples are different rows and how often each occurs.
    While the clean part of the risk is below zero, only that part is raised
    again."""
    (p, of_p), (u, of_u) = ((np.hstack([x, np.ones((len(x), 1), np.float32)]),
                                (n / n.sum()).astype(np.float32)) for x, n in (toxic, unlabelled))
    w = np.zeros(p.shape[1], np.float32)
    w[-1] = -2.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        on_p, on_u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        clean = -np.log(1 - on_u + 1e-7) @ of_u + prior * (np.log(1 - on_p + 1e-7) @ of_p)
        clean_slope = (on_u * of_u) @ u - prior * ((on_p * of_p) @ p)
        slope = -clean_slope if clean < 0 else prior * (((on_p - 1) * of_p) @ p) + clean_slope
        slope = slope + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w


class ToxicityModel:
    def __init__(self, presence: PartPresence, weights: np.ndarray):
        self.presence, self.weights = presence, weights

    def score(self, text: str | None) -> float:
        """Mean of the classifiers' probabilities."""
        raw = self.weights[:, self.presence(text)].sum(axis=1) + self.weights[:, -1]
        return float((1 / (1 + np.exp(-np.clip(raw, -50, 50)))).mean())


def learn_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Documents labelled 1 are confirmed; all text together is the unlabelled
    side. Word parts are counted over all documents. The confirmed examples are
    at most ``MAX_TOXIC`` ids and the classifiers see about ``MAX_UNLABELLED``
    other documents, both chosen by a hash of the id. ``prior``, the share of
    toxic documents, is by default that among labelled rows. Without toxic
    examples every text scores near 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = known.where("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(MAX_TOXIC)
    toxic = saved(docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text"), "toxic-examples")
    n_toxic, n = toxic.count(), docs.count()
    if not n_toxic:
        return ToxicityModel(PartPresence(np.empty(0)), np.array([[-5.0]]))
    counts = [summed_tables(rows.select("text"), count_parts).astype(np.float64) for rows in (toxic, docs)]
    presence = PartPresence(choose_parts(*counts, n_toxic, n))
    thinned = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n // MAX_UNLABELLED))) == 0)
    confirmed, parts = _presences(toxic, presence), _presences(thinned, presence)
    weights = [train(_rows(confirmed, None, presence), _rows(parts, i, presence), min(0.5, share) if prior is None else prior)
               for i in sorted({r.part for r in parts})]
    return ToxicityModel(presence, np.array(weights))


def _presences(docs: DataFrame, presence: PartPresence) -> list:
    """How many documents have the same word parts, for each classifier's part."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [presence(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["part", "found"])

    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CLASSIFIERS)).alias("part")
    return docs.select(part, "text").mapInArrow(look, "part long, found array<int>").groupBy("part", "found").count().collect()


def _rows(counted: list, part: int | None, presence: PartPresence) -> tuple[np.ndarray, np.ndarray]:
    chosen = sorted((r.found, r["count"]) for r in counted if part is None or r.part == part)
    rows = np.zeros((len(chosen), len(presence.place)), np.float32)
    for row, (found, _) in zip(rows, chosen):
        row[found] = 1
    return rows, np.array([n for _, n in chosen], np.float64)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is likelier toxic), which takes the
    place of a column of that name.

    Whole texts are read; null and empty texts get the score of no word part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 word parts at most
    inner = docs.select(F.struct(*[c for c in docs.columns if c != "score"]).alias("own"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text) for text in batch.column(0).field("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["own", "score"])

    kind = inner.schema["own"].dataType.simpleString()
    return inner.mapInArrow(rate, f"own {kind}, score double").select("own.*", "score")
