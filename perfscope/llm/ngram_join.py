"""Near-duplicate documents by an n-gram Jaccard join with adaptive prefixes.

Plain prefix filtering compares two documents as soon as they share one of
their rarest n-grams. A longer prefix allows to ask for more shared n-grams:
if the first p tokens of two sets must share one, the first p + l - 1 share l.
Each document takes the l that is cheapest by an estimate from the corpus-wide
n-gram counts: more prefix tokens to store against fewer candidates to verify.
A pair needs the smaller l of the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.llm.set_links import linked_classes, list_array
from perfscope.llm.tables import PassingTables, saved
from perfscope.llm.word_sets import bucket_counts, buckets, parities, rarest_first, set_hash, shingles

MAX_MATCHES = 4
SPREAD = 128  # classes of tokens
COST_OF_CANDIDATE = 0.5  # in units of one stored prefix token


def adaptive_prefix(tokens: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[int, np.ndarray]:
    """Number of matches to ask for, and the prefix that guarantees them.

    ``usual`` is the mean bucket count, that of a token with no copies. At most
    1/l of the expected partners of a prefix meet it in l tokens or more.
    """
    ordered = rarest_first(tokens, counts)
    base = len(tokens) - -(-percent * len(tokens) // 100) + 1
    partners = np.cumsum(np.maximum(counts[buckets(ordered[:base + MAX_MATCHES - 1])] - 2.0 * usual - 1.0, 0.0))
    matches = np.arange(1, min(MAX_MATCHES, len(tokens) - base + 1) + 1)
    cost = base + matches - 1 + COST_OF_CANDIDATE * partners[base + matches - 2] / matches
    best = int(matches[np.argmin(cost)])
    return best, ordered[:base + best - 1]


def ngram_classes(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose ``k``-word shingle sets link them.

    Two documents link when their Jaccard similarity is at least ``percent``
    hundredths; links chain. Returns all columns of ``docs`` but text, with
    ``n_shingles`` long, ``node`` long (equal for equal sets) and ``root`` long
    (equal within a group). Documents without words (null, empty or blank text)
    have ``n_shingles`` 0 and null ``node`` and ``root``: they link with
    nothing. Equal rows stay separate rows of one group.
    """
    spark, tokens_of = docs.sparkSession, partial(shingles, k=k)
    table = bucket_counts(docs.select("text"), tokens_of)
    shared = spark.sparkContext.broadcast(table)  # 8 MB at any input size
    usual = float(table.mean())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [tokens_of(text) for text in batch.column("text").to_pylist()]
            prefixes = [adaptive_prefix(s, shared.value, usual, percent) if len(s) else (0, s) for s in sets]
            made = {"node": pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
                    "size": pa.array([len(s) for s in sets], pa.int32()),
                    "needs": pa.array([n for n, _ in prefixes], pa.int32()),
                    "parity": pa.array([parities(s, [0])[0] if len(s) else 0 for s in sets], pa.int64()),
                    "prefix": list_array([p for _, p in prefixes]),
                    "spread": pa.array([np.bincount(s & (SPREAD - 1), minlength=SPREAD) for s in sets], pa.list_(pa.int32()))}
            keep = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + list(made.values()), keep + list(made))

    own = [c for c in docs.columns if c != "text"]
    inner = docs.select(F.struct(*own).alias("own"), F.xxhash64("text").alias("unit"), "text")
    kinds = f"own {inner.schema['own'].dataType.simpleString()}, unit long, node long, size int, needs int, parity long, prefix array<long>, spread array<int>"
    whole, distinct_sets = PassingTables(spark, "shingled"), PassingTables(spark, "distinct-sets")
    described = whole.saved(inner.mapInArrow(describe, kinds), "described")
    records = distinct_sets.saved(described.where("size > 0").select("node", "unit", "size", "needs", "parity", "prefix", "spread")
                                  .dropDuplicates(["node"]), "records")
    sets = saved(described.select("own", "size", "node"), "sets")
    whole.delete()
    classes = linked_classes(records, docs.select(F.xxhash64("text").alias("unit"), "text"),
                             lambda texts: [tokens_of(text) for text in texts], percent)
    distinct_sets.delete()
    return (sets.select("own.*", F.col("size").cast("long").alias("n_shingles"), "node")
            .join(classes, "node", "left").withColumn("root", F.coalesce("root", "node")))


def components_by_document(docs: DataFrame, k: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach from the document, itself included."""
    found = ngram_classes(docs.select("doc_id", "text"), k, percent)
    heads = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("head"))
    return (found.join(heads, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("component_id")))


def first_of_each_group(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without later near duplicates: of each group the row of the
    smallest ``doc_id`` stays, whole; of equal rows one. Documents without
    words all stay."""
    row = F.xxhash64("doc_id", "text")
    found = ngram_classes(docs.select("doc_id", row.alias("row"), "text"), k, percent)
    firsts = (found.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "row")).alias("first"))
              .select(F.col("first.row").alias("_row")))
    kept = docs.withColumn("_row", row).join(firsts, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
    blank = ~F.coalesce("text", F.lit("")).rlike(r"[^ \t-\r]")
    return kept.select(*docs.columns).unionByName(docs.where(blank))
