"""Conversation repair against all edits of small conversations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from perfscope.llm import conversation_repair as repair


def cheapest_by_trial(codes: bytes, inserts: int = 4) -> tuple[int, str]:
    found = []

    def go(i: int, state: int, cost: int, letters: str, left: int) -> None:
        if i == len(codes) and state in (repair.START, repair.ASSISTANT):
            found.append((cost, letters))
        if left:
            go(i, repair.EXPECTED[state], cost + repair.COST["I"], letters + "I", left - 1)
        if i < len(codes):
            for letter, price, to in repair.choices(codes[i], state):
                go(i + 1, to, cost + price, letters + letter, left)

    go(0, repair.START, 0, "", inserts)
    return min(found)


def test_plans_are_the_least_of_all():
    rng = random.Random(5)
    for _ in range(300):
        codes = bytes(rng.randrange(16) for _ in range(rng.randrange(6)))
        assert repair.plan(codes) == cheapest_by_trial(codes)


def test_long_conversations_need_few_vectors():
    codes = bytes([repair.USER, repair.ASSISTANT] * 50_000)
    assert repair.plan(codes) == (0, "K" * 100_000)


# The messages below are made up for the test.
ROWS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hello."), (1, 2, "user", " \t"), (1, 3, "assistant", "Hello."),
    (2, None, "system", "Be brief."), (2, 4, "user", "Why?"), (2, 6, "user", "It ends here"),
    (3, 0, None, None),
    (None, 2, "assistant", "Odd one out."), (None, 2, "assistant", "Odd one out."),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string").withColumn("audit", F.lit(1))
    return {row.conv_id: row for row in repair.with_repairs(rows).collect()}


def test_faults_and_edits(found):
    assert set(found) == {1, 2, 3, None}
    figures = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert figures == {
        1: (0, 1, 1, 0, 0, 4, "KKDD"),
        2: (1, 0, 0, 1, 1, 4, "RRD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 1, 0, 1, 4, "DD"),
    }


def test_repaired_conversations_keep_the_structure(found):
    for row in found.values():
        initials = "".join(m.role[0] for m in row.repaired)
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2)
    assert [tuple(m) for m in found[1].repaired] == [("user", "Hello there."), ("assistant", "Hello.")]


def test_an_empty_table_has_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair.with_repairs(empty, repair.text_sha256, "string").collect() == []
