"""Jobs of this package over stored tables.

Each function takes a session and the folder of the tables and returns a
DataFrame. Tokenizer definitions are read from the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfscope.llm import (circulant_minhash, decontaminate, language_id, line_dedup, neighbours, ngram_join, quality,
                           sharding, token_files, toxicity, word_bpe)
from perfscope.llm.tables import fold, read


def tokenizer(name: str) -> str:
    """JSON text of a tokenizer definition."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _held_out(folds: int, which: int):
    return F.coalesce(fold("doc_id", folds) == which, F.lit(False)).alias("held_out")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read(spark, folder, "documents")
    known = docs.where(F.col("lang").isNotNull() & (fold("doc_id", 3) != 1)).select("text", "lang")
    return language_id.with_language(docs.select("doc_id", _held_out(3, 1), "text"), language_id.learn_profiles(known))


def _labelled(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """One label for each labelled id outside the held-out fold."""
    return (read(spark, folder, "labels").where(F.col(label).isNotNull() & (fold("doc_id", 5) != 0))
            .groupBy("doc_id").agg(F.max(label).alias(label)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, _labelled(spark, folder, "toxic"))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", _held_out(5, 0), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, _labelled(spark, folder, "quality"))
    return (quality.with_quality(docs.select("doc_id", _held_out(5, 0), "text"), model)
            .withColumn("predicted", (F.col("score") >= quality.CUT_SCORE).cast("int")))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each from the files."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    files = token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(*files, token_files.ids_crc32).withColumnRenamed("described", "ids_crc32")


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document and digest both results."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return word_bpe.with_columns_of_ids(docs, tokenizer("word_bpe_49k.json"),
                                        "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _digests(bpe: word_bpe.WordBpe, found: list[np.ndarray]) -> list[pa.Array]:
    lists = [ids.tolist() for ids in found]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return [pa.array([len(ids) for ids in lists], pa.int64()),
            pa.array([sha(" ".join(map(str, ids))) for ids in lists], pa.string()),
            pa.array([sha(bpe.decode(ids)) for ids in lists], pa.string())]


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with where and how alike."""
    found = decontaminate.with_leaks(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes."""
    placed = sharding.with_shards(read(spark, folder, "documents").select("doc_id", "text"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies and near copies of their lines."""
    return line_dedup.without_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are nine tenths alike."""
    return ngram_join.components_by_document(read(spark, folder, "documents"), k=3, percent=90)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are four fifths alike."""
    return circulant_minhash.near_duplicates(read(spark, folder, "documents"), k=4)
