"""Removal of repeated and nearly repeated lines across all documents.

An exact set-similarity join over lines. The words of a line are ordered by
their rarity in the corpus; two lines of Jaccard similarity t or more share a
word among the first (1 - t) n + 1 of each. Lengths and the position of a
shared word rule out most pairs, the rest are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.llm.set_links import linked_classes
from perfscope.llm.tables import PassingTables, saved
from perfscope.llm.word_sets import (bucket_counts, buckets, distinct, hashed_words, parities, parts_of, upper_parities,
                                      word_hashes)

LINE_BITS = 17
LINES = 1 << LINE_BITS  # described at once
CHARACTERS = 4_000_000
SPARK_SEED = 42  # of the xxhash64 function in SQL


def split_lines(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the lines of a text end, the hashes of its words and how many
    words each line has."""
    ends = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")), len(text))
    tokens, starts = hashed_words(text)
    return ends, tokens, np.diff(np.searchsorted(starts, ends), prepend=0)


def _set_sums(tokens: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A number for each set (tokens from one start to the next), whatever its order."""
    mixed = (tokens + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), start)


def line_prefixes(tokens: np.ndarray, words: np.ndarray, counts: np.ndarray, percent: int) -> dict[str, np.ndarray]:
    """Token sets of lines of ``words`` words each (one or more): set identity,
    size and parities, and the prefixes with their lengths."""
    owner = np.repeat(np.arange(len(words), dtype=np.uint64), words)
    # Sets are told apart by all bits of their words: these and the upper 34 below.
    low_bits = np.uint64(64 - LINE_BITS)
    lower = distinct((owner << low_bits) | (tokens & ((np.uint64(1) << low_bits) - np.uint64(1))))
    line = lower >> low_bits
    identity = _set_sums(lower ^ (line << low_bits), np.flatnonzero(np.diff(line, prepend=np.uint64(LINES))))
    # One sort by line, then rarity (logarithmic, 8 bits), then word (34 bits).
    rarity = np.minimum(np.log2(counts[buckets(tokens)] + 1.0) * 8, 255).astype(np.uint64)
    keys = distinct((owner << np.uint64(42)) | (rarity << np.uint64(34)) | (tokens >> np.uint64(30)))
    owner, tokens = (keys >> np.uint64(42)).astype(np.int64), keys & np.uint64((1 << 42) - 1)
    size = np.bincount(owner, minlength=len(words))
    start = np.cumsum(size) - size
    identity += _set_sums(tokens, start)
    length = size + (-percent * size) // 100 + 1
    lead = np.arange(len(owner)) - start[owner] < length[owner]
    return {"node": identity.view(np.int64), "size": size, "parity": parities(tokens, start),
            "upper": upper_parities(tokens, start), "length": length, "prefix": tokens[lead].view(np.int64)}


def line_sets(lines: list[str | None]) -> list[np.ndarray]:
    """Hashes of the different words of each line."""
    _, tokens, words = split_lines("\n".join(line or "" for line in lines).encode())
    owner = np.repeat(np.arange(len(words)), words)
    order = np.lexsort((tokens, owner))
    tokens = tokens[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return np.split(tokens[new].view(np.int64), np.cumsum(np.bincount(owner[new], minlength=len(words)))[:-1])


def line_classes(docs: DataFrame, percent: int, min_words: int) -> tuple[DataFrame, DataFrame]:
    """All lines of ``min_words`` different words as (row, doc_id, line, node),
    and the classes of their token sets as (node, root)."""
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(bucket_counts(docs.select("text"), word_hashes))  # 8 MB at any input size

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in parts_of(batch.column(2).to_pylist(), CHARACTERS):
                rows, ids = (batch.column(i).slice(done, len(texts)) for i in range(2))
                done += len(texts)
                for at, *columns in _described("\n".join(text or "" for text in texts).encode(), table.value, percent, min_words):
                    firsts = np.cumsum([0] + [(text or "").count("\n") + 1 for text in texts])
                    doc = np.searchsorted(firsts, at, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [rows.take(pa.array(doc)), ids.take(pa.array(doc)), pa.array(at - firsts[doc], pa.int32()), *columns],
                        ["row", "doc_id", "line", "unit", "node", "size", "parity", "upper", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    whole, distinct_lines = PassingTables(spark, "lines"), PassingTables(spark, "distinct-lines")
    described = whole.saved(docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text").mapInArrow(
        describe, f"row long, doc_id {kind}, line int, unit long, node long, size int, parity long, upper long, prefix array<long>"), "described")
    # Smaller sets are linked to equal ones only, and those are one node already.
    records = distinct_lines.saved(described.where(100 * F.col("size") >= percent * (F.col("size") + 1))
                    .select("node", "unit", "size", F.lit(1).alias("needs"), "parity", "upper", "prefix")
                    .dropDuplicates(["node"]), "records")
    lines = saved(described.select("row", "doc_id", "line", "node"), "lines")
    whole.delete()
    units = docs.select(F.explode(F.split("text", "\n")).alias("text")).select(F.xxhash64("text").alias("unit"), "text")
    classes = linked_classes(records, units, line_sets, percent)
    distinct_lines.delete()
    return lines, classes


def _described(text: bytes, counts: np.ndarray, percent: int, min_words: int) -> Iterator[tuple]:
    """Positions of the lines of ``min_words`` different words, and their columns."""
    ends, tokens, words = split_lines(text)
    last = np.cumsum(words)
    chosen = np.flatnonzero(words >= max(1, min_words))
    for low in range(0, len(chosen), LINES):
        lines = chosen[low:low + LINES]
        span = slice(last[lines[0]] - words[lines[0]], last[lines[-1]])
        among = np.zeros(lines[-1] - lines[0] + 1, bool)
        among[lines - lines[0]] = True
        own = np.repeat(among, words[lines[0]:lines[-1] + 1])
        found = line_prefixes(tokens[span][own], words[lines], counts, percent)
        use = found["size"] >= min_words
        ends_of_prefix = np.concatenate([[0], np.cumsum(found["length"][use])]).astype(np.int32)
        prefix = found["prefix"][np.repeat(use, found["length"])]
        lines = lines[use]
        unit = [xxhash.xxh64_intdigest(text[ends[i - 1] + 1 if i else 0:ends[i]], SPARK_SEED) for i in lines]
        yield (lines, pa.array(np.array(unit, np.uint64).view(np.int64)), pa.array(found["node"][use]),
               pa.array(found["size"][use], pa.int32()), pa.array(found["parity"][use]), pa.array(found["upper"][use]),
               pa.ListArray.from_arrays(pa.array(ends_of_prefix), pa.array(prefix)))


def without_repeated_lines(docs: DataFrame, percent: int = 80, min_words: int = 1) -> DataFrame:
    """``docs`` with later copies and near copies of lines cut from ``text``.

    Lines whose sets of lower-cased words have a Jaccard similarity of
    ``percent`` hundredths are linked; links chain. Of each class the first line
    stays, by ``doc_id`` and then position. Lines without words
    always stay, and so do those of fewer than ``min_words`` different ones.
    Adds ``removed_lines`` int. All rows stay, in no order; a text of which
    nothing is left becomes ''. Null texts stay null.
    Equal rows (same id and text) lose and keep the same lines.
    """
    lines, classes = line_classes(docs, percent, min_words)
    placed = F.struct("doc_id", "row", "line")
    firsts = lines.groupBy("node").agg(F.min(placed).alias("first"), F.count("*").alias("n"))
    firsts = saved(firsts.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node")), "first-lines")
    heads = firsts.groupBy("root").agg(F.min("first").alias("head"), F.sum("n").alias("lines")).where("lines > 1")
    repeated = firsts.join(heads, "root").select("node", "head")
    removed = (lines.join(repeated, "node")
               .where((F.col("row") != F.col("head.row")) | (F.col("line") != F.col("head.line")))
               .groupBy("row").agg(F.collect_set("line").alias("_removed")).withColumnRenamed("row", "_row"))
    joined = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(removed, "_row", "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_removed", i)), "\n")
    return joined.select(*[F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left).alias("text")
                           if c == "text" else F.col(c) for c in docs.columns],
                         F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"))
