"""Manifest proofs against a plain construction of the same tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from perfscope.llm.merkle_manifest import with_proofs

FIELDS = ["doc_id", "lang", "text"]
KINDS = "doc_id long, lang string, text string, found string, leaf int"


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node and, for each first one, the hashes beside its path."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(beside, place):
            run = at // 8 * 8
            proof += nodes[run:at] + nodes[at + 1:run + 8]
        place = [at // 8 for at in place]
        nodes = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for doc_id, lang, text, found, _ in rows:
        groups.setdefault(lang, []).append((doc_id, leaf_of((doc_id, lang, text)), found == text))
    order = sorted(groups, key=lambda lang: b"" if lang is None else b"=" + lang.encode())
    for leaves in groups.values():
        leaves.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    climbed = {lang: climb([leaf for _, leaf, _ in groups[lang]]) for lang in order}
    root, above = climb([climbed[lang][0] for lang in order])
    return sorted(((key, leaf, climbed[lang][0], root, digest(proof + upper), same)
                   for lang, upper in zip(order, above)
                   for (key, leaf, same), proof in zip(groups[lang], climbed[lang][1])), key=str)


def proofs(spark, rows: list[tuple]) -> list:
    return with_proofs(spark.createDataFrame(rows, KINDS), FIELDS, "lang", found={"text": "found"}).collect()


def a_table(sizes: dict) -> list[tuple]:
    rows = [(i * 7 % 1000, lang, f"text {i}", f"text {i}" if i % 3 else "other", 0)
            for lang, n in sizes.items() for i in range(n)]
    return rows


@pytest.mark.parametrize("sizes", [
    {"en": 130, "de": 9, "é": 8, None: 1, "": 65},
    {"one": 1},
    {f"l{i}": 1 + i % 2 for i in range(10)},
])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = a_table(sizes)
    found = proofs(spark, rows)
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found), key=str)
    assert got == expected(rows)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_null_fields_and_equal_rows(spark):
    rows = [(None, None, None, None, 1), (None, "en", "x", "x", 1), (3, "en", "", "", 1), (3, "en", "", "", 1), (3, "en", "a", "a", 1)]
    found = proofs(spark, rows)
    assert len(found) == 5 and all(r.verified for r in found)
    assert {r.root for r in found} == {expected(rows)[0][3]}


def test_an_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], KINDS).withColumn("more", F.lit(1))
    assert with_proofs(empty, FIELDS, "lang").collect() == []
