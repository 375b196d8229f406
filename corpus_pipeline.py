"""From raw documents to token ids: five filters and conversions in a row.

Each stage takes a session, the documents that its predecessor left and the
folder of the stored tables, and returns documents. ``run`` writes the result
of each stage to the shared work folder, reads it again for the next and then
deletes it; that of the last stage stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfscope.llm import decontaminate, line_dedup, ngram_join, toxicity, word_bpe
from perfscope.llm.jobs import tokenizer
from perfscope.llm.tables import PassingTables, packed, read, unpacked


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), read(spark, folder, "labels"))
    return unpacked(toxicity.with_toxicity(packed(docs), model).where("score < 0.5"), docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later copies and near copies of lines go, and with them the documents of
    which nothing else is left."""
    cut = line_dedup.without_repeated_lines(packed(docs))
    left = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
        left = left.withColumn("others", F.col("others").withField("n_chars", length))
    return unpacked(left, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return unpacked(ngram_join.first_of_each_group(packed(docs)), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    found = decontaminate.with_leaks(packed(docs), read(spark, folder, "benchmark"))
    return unpacked(found.where(F.size("leaks") == 0), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document that is left."""
    return (word_bpe.with_token_ids(docs.select("doc_id", "text"), tokenizer("word_bpe_49k.json"))
            .withColumn("n_tokens", F.size("ids").cast("long")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs, before = read(spark, folder, "documents"), None
    for name, stage in STAGES:
        result = PassingTables(spark, name.replace(" ", "-"))
        docs = result.saved(stage(spark, docs, folder), "documents")
        if before:
            before.delete()
        before = result
    return docs
