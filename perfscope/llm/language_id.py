"""Language identification by rank-order n-gram profiles.

A language's profile ranks its most frequent letter n-grams. A document is
ranked the same way, and takes the language whose profile has the smallest
out-of-place distance: the sum over the document's n-grams of how far their
rank is from the profile's, or the longest distance for those it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
NGRAM = 3
UNKNOWN = "und"
_SPACE = 32
# Letters keep their lower-case code point, all other characters part words.
_FOLDED = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else ord(c) if c.isalpha() else _SPACE
                    for c in map(chr, range(0x110000))], np.uint32)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of one to three letters of a text.

    Words are padded with one space on each side; a space alone is no n-gram.
    """
    points = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), np.uint32)
    points = _FOLDED[points].astype(np.int64)
    points = points[np.concatenate([[True], (points[1:] != _SPACE) | (points[:-1] != _SPACE)])]
    if len(points) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    two = (points[:-1] << 21) | points[1:]
    three = (two[:-1] << 21) | points[2:]
    inner = points[1:-1] != _SPACE  # no n-gram runs across words
    codes = np.concatenate([points[points != _SPACE], two, three[inner]])
    codes.sort()
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[starts], np.diff(np.append(starts, len(codes)))


def ranked(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, ties by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


def learn_profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """Profiles of all languages in ``texts`` (text, lang), counted over all of
    its rows. Each task adds up its own documents first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            found: dict[str, list] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, []).append(ngram_counts(text))
            for lang, parts in found.items():
                parts = parts + [totals[lang]] if lang in totals else parts
                codes, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
                sums = np.bincount(at, np.concatenate([n for _, n in parts]), len(codes)).astype(np.int64)
                totals[lang] = codes, sums
        for lang, (codes, sums) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(sums)], ["lang", "code", "n"])

    counted = texts.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    best: dict[str, list[tuple[int, int]]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= PROFILE).collect():
        best.setdefault(row.lang, []).append((row.place, row.code))
    return {lang: np.array([code for _, code in sorted(rows)], np.int64) for lang, rows in sorted(best.items())}


class Identifier:
    """Assigns texts to the nearest of some profiles."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.langs = list(profiles)
        self.codes = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        self.ranks = np.full((len(self.langs), len(self.codes) + 1), -1)
        for i, profile in enumerate(profiles.values()):
            self.ranks[i, np.searchsorted(self.codes, profile)] = np.arange(len(profile))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 less the distance over the longest possible."""
        codes = ranked(*ngram_counts(text))
        if not len(codes) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, codes)
        at[(at < len(self.codes)) & (self.codes[np.minimum(at, len(self.codes) - 1)] != codes)] = len(self.codes)
        ranks = self.ranks[:, at]
        away = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(codes)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.langs[best], float(1 - away[best] / (PROFILE * len(codes)))


def with_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` without text, with ``lang_pred`` and ``score`` (0 to 1),
    which take the place of columns of those names.

    Whole texts count. Null texts and texts without letters are ``und`` with
    score 0, as are all texts when there are no profiles.
    """
    spark = docs.sparkSession
    identifier = spark.sparkContext.broadcast(Identifier(profiles))  # 400 n-grams a language
    own = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    inner = docs.select(F.struct(*own).alias("own"), "text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identifier.value.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())],
                ["own", "lang_pred", "score"])

    kind = inner.schema["own"].dataType.simpleString()
    return inner.mapInArrow(predict, f"own {kind}, lang_pred string, score double").select("own.*", "lang_pred", "score")
