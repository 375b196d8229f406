"""The corpus jobs: result columns, and labels of held-out documents stay unused."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perfscope.llm import jobs


def crc(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job, label, cut", [(jobs.document_quality, "quality", 0.3), (jobs.toxic_documents, "toxic", 0.5)])
def test_scores_do_not_depend_on_held_out_labels(spark, small, scratch, job, label, cut):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    for table in ("documents", "labels"):
        rows = spark.read.parquet(f"{small}/{table}.parquet")
        if table == "labels":  # made up: the held-out labels say the opposite
            rows = rows.withColumn(label, F.when(held, 1 - F.col(label)).otherwise(F.col(label)))
        rows.coalesce(1).write.parquet(f"{scratch}/{table}.parquet")
    found, turned = ({r.doc_id: r for r in job(spark, folder).collect()} for folder in (small, scratch))
    assert found.keys() == turned.keys() and len(found) >= 200
    for doc_id, row in found.items():
        assert row.score == pytest.approx(turned[doc_id].score, abs=1e-6)
        assert row.held_out == (crc(doc_id) % 5 == 0) and row.predicted == (row.score >= cut) and 0 <= row.score <= 1


def test_languages_are_not_learned_from_held_out_documents(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs.withColumn("lang", F.when(held, "xx").otherwise(F.col("lang"))).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    found, turned = ({r.doc_id: (r.held_out, r.lang_pred) for r in jobs.languages(spark, folder).collect()} for folder in (small, scratch))
    assert found == turned
    assert all(held == (crc(doc_id) % 3 == 1) for doc_id, (held, _) in found.items())


def test_shards_are_even_and_gapless(spark, small):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    slots, sizes = {}, dict.fromkeys(range(8), 0)
    for row in jobs.document_shards(spark, small).collect():
        assert (row.size, row.text_crc32, row.law) == (len(texts[row.doc_id]) + 1, zlib.crc32(texts[row.doc_id]), "bytes")
        slots.setdefault(row.shard, []).append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(texts)
    assert max(sizes.values()) - min(sizes.values()) <= max(map(len, texts.values())) + 1


def test_token_files_give_back_what_the_tokenizer_makes(spark, small):
    tokenizer, start = Tokenizer.from_str(jobs.tokenizer("byte_bpe_50k.json")), 0
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = {r.doc_id: r for r in jobs.token_id_files(spark, small).collect()}
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        digest = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids_crc32) == (start, len(ids), digest)
        start += len(ids)
