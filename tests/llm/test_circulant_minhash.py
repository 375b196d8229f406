"""Near duplicates by MinHash against all pairs of small documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from perfscope.llm import circulant_minhash as minhash


def invented_texts() -> list[str]:
    """Ten families of texts whose members differ in up to eight words."""
    rng = random.Random(8)
    texts = []
    for family in range(10):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(30, 400))]
        for _ in range(9):
            words = list(base)
            for _ in range(rng.randrange(9)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(words))
    return texts


def sets_of(text: str | None, k: int) -> set:
    words = (text or "").split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def groups_by_trial(rows: list[tuple], k: int, percent: int) -> dict:
    sets = {i: sets_of(text, k) for i, text in rows}
    first = {i: i for i in sets}
    while True:
        better = {i: min([first[i], *(first[j] for j, t in sets.items()
                                      if s and t and 100 * len(s & t) >= percent * len(s | t))]) for i, s in sets.items()}
        if better == first:
            return {i: (len(sets[i]), first[i], first[i] == i) for i in sets}
        first = better


def test_groups_match_all_pairs(spark):
    rows = list(enumerate([*invented_texts(), "a b", "A B", "a c", "", None, " \n", "a b"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"node": F.lit(1), "bands": F.lit("x")})
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, k=4).collect()}
    assert found == groups_by_trial([(i, t and t.lower()) for i, t in rows], 4, 80)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    tokens = rng.integers(-2**63, 2**63, 3000)
    errors = []
    for share in range(100, 1000, 100):
        x, y = minhash.signature(tokens[:2000]), minhash.signature(tokens[share:2000 + share])
        errors.append((x == y).mean() - (2000 - share) / (2000 + share))
    assert np.abs(errors).max() < 0.15 and abs(np.mean(errors)) < 0.06


@pytest.mark.parametrize("rows", [[], [(None, "one two"), (None, None), (4, "one two"), (4, "one two")]])
def test_empty_tables_null_and_repeated_ids(spark, rows):
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert sorted(r.component_id or 0 for r in found) == [0, 4, 4, 4][:len(rows)]
