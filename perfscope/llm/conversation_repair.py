"""Repair of conversation structure at the least cost.

A training conversation opens with an optional system message and then
alternates between user and assistant, the assistant last. Real ones have
blank, repeated and cut-off messages and roles out of turn. A dynamic program
over the messages finds the cheapest edits that restore the structure:

=======  ====  ==============================================================
edit     cost  meaning
=======  ====  ==============================================================
Keep     0     the message stays as it is
Rerole   1     the message stays, as the user's or the assistant's
Delete   2     the message goes; the only choice for blank and repeated ones
Insert   5     an empty message of the user or the assistant comes in between
=======  ====  ==============================================================

A cut-off message that stays costs 5 more.

What a conversation still costs from a message on is a vector of four numbers,
one for each state of the structure. They are computed from the end, but only
those at every ``sqrt(n)``-th message are stored; walking forward, the vectors
of one block after another are computed again. Planning needs one byte for a
message, and texts are only streamed past.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
OTHER, SYSTEM, USER, ASSISTANT = range(4)  # roles by their initials
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)  # a message's code is 4 * fault + role
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
COST_TRUNCATED = 5

# States: nothing yet, after the system's, a user's or an assistant's message.
START = 0
EXPECTED = (USER, USER, ASSISTANT, USER)
AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)
NAMES = {USER: "user", ASSISTANT: "assistant"}


@lru_cache(maxsize=None)
def choices(code: int, state: int) -> list[tuple[str, int, int]]:
    """Edits that use up a message in a state, as (letter, cost, next state)."""
    fault, role = divmod(code, 4)
    found = [(DELETE, COST[DELETE], state)]
    if fault in (BLANK, DUPLICATE):
        return found
    extra = COST_TRUNCATED * (fault == TRUNCATED)
    if role == EXPECTED[state] or (role == SYSTEM and state == START):
        found.append((KEEP, COST[KEEP] + extra, role))
    return found + [(REROLE, COST[REROLE] + extra, EXPECTED[state])]


@lru_cache(maxsize=None)
def _relative_costs(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    used = [min(cost + after[to] for _, cost, to in choices(code, state)) for state in range(4)]
    once = [min(used[s], COST[INSERT] + used[EXPECTED[s]]) for s in range(4)]
    return tuple(min(once[s], COST[INSERT] + once[EXPECTED[s]]) for s in range(4))


def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to finish from each state with a message still to come."""
    least = min(after)  # few different vectors are left without it
    return tuple(least + c for c in _relative_costs(code, tuple(c - least for c in after)))


def plan(codes: bytes) -> tuple[int, str]:
    """Least cost and the letters of the edits; of equally cheap edits the
    first in ASCII order."""
    n, size = len(codes), isqrt(len(codes)) + 1
    checkpoints, costs = {n: AT_END}, AT_END
    for i in range(n - 1, -1, -1):
        costs = costs_before(codes[i], costs)
        if i % size == 0:
            checkpoints[i] = costs
    letters, state = [], START
    for low in range(0, n, size):
        high = min(n, low + size)
        block = [checkpoints[high]]
        for i in range(high - 1, low - 1, -1):
            block.append(costs_before(codes[i], block[-1]))
        for i in range(low, high):
            here, after = block[high - i], block[high - i - 1]
            letter = INSERT
            while letter == INSERT:
                tight = [(edit, to) for edit, cost, to in choices(codes[i], state) if cost + after[to] == here[state]]
                if COST[INSERT] + here[EXPECTED[state]] == here[state]:
                    tight.append((INSERT, EXPECTED[state]))
                letter, state = min(tight)
                letters.append(letter)
    while AT_END[state]:
        letters.append(INSERT)
        state = EXPECTED[state]
    return costs[START], "".join(letters)


def repaired(messages: Iterator[tuple[str, str]], letters: str) -> Iterator[tuple[str, str]]:
    """The (role, text) messages that the edits leave, in order."""
    state = START
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(messages)
        if letter == DELETE:
            continue
        if letter == KEEP and role[:1] == "s":
            state = SYSTEM
        else:
            state = EXPECTED[state]
            role = role if letter == KEEP else NAMES[state]
        yield role, text


def text_sha256(messages: Iterator[tuple[str, str]]) -> str:
    """Hex digest of the messages as ``role:text``, joined by line ends."""
    digest, gap = hashlib.sha256(), ""
    for role, text in messages:
        digest.update(f"{gap}{role}:{text}".encode())
        gap = "\n"
    return digest.hexdigest()


def as_list(messages: Iterator[tuple[str, str]]) -> list[dict[str, str]]:
    return [{"role": role, "text": text} for role, text in messages]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    for _, some in groupby(enumerate(rows), lambda numbered: numbered[0] // size):
        columns = zip(*(row for _, row in some))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Figures and edits of each conversation from its sorted (id, turn, code) rows."""
    for conversation, rows in groupby(_rows(batches), itemgetter(0)):
        codes, gaps, last = bytearray(), 0, None
        for _, turn, code in rows:
            codes.append(code)
            if turn is not None:
                gaps += max(0, turn - last - 1) if last is not None else 0
                last = turn
        faults, roles = np.divmod(np.frombuffer(codes, np.uint8), 4)
        before, then = roles[:-1], roles[1:]
        legal = ((then == USER) & ((before == SYSTEM) | (before == ASSISTANT))) | ((then == ASSISTANT) & (before == USER))
        counts = np.bincount(faults, minlength=4).tolist()
        yield (conversation, gaps, *counts[1:], int((~legal).sum()), *plan(bytes(codes)))


def with_repairs(messages: DataFrame, describe: Callable[[Iterator[tuple[str, str]]], object] = as_list,
                 kind: str = "array<struct<role:string,text:string>>") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and its result.

    ``messages`` has ``conv_id``, an integer ``turn``, ``role`` and ``text``;
    further columns play no part. Messages are taken by ``turn``, nulls first,
    those of one turn by role and a digest of the text. A null role or text
    counts as ''; a null ``conv_id`` is a conversation of its own; an empty
    table gives no rows. Each message has at most one fault, the first of blank
    (white space only), duplicate (role and text occurred before) and truncated
    (does not end in ``.``, ``!`` or ``?``).

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours out of turn),
    ``cost``, ``audit`` (the edits' initials in order) and ``repaired``: what
    ``describe`` makes of the stream of repaired messages, of the SQL type
    ``kind``. A conversation's texts pass through one task, which does not keep
    them unless ``describe`` does.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    order = ["turn", "role", "digest"]
    digest = F.md5("text").alias("digest")

    visible = F.rtrim("text", F.lit(WHITE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = (F.when(F.col("blank"), BLANK).when(again, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(FINE))
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    codes = (rows.select("conv_id", "turn", "role", digest, (visible == "").alias("blank"),
                         (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("cut"))
             .select("conv_id", *order, (4 * fault + speaker).cast("int").alias("code"))
             .repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "code"))
    figures = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    id_kind = messages.schema["conv_id"].dataType.simpleString()

    def plans_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [pa.field(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field(0), *counts, pa.field("audit", pa.string())])
            yield from _batches(_planned(chain([first], batches)), schema)

    plans = codes.mapInArrow(plans_of, f"conv_id {id_kind}, {figures}")

    # Each conversation's plan comes ahead of its messages.
    plan_row = F.struct(*[c for c in plans.columns if c != "conv_id"])
    ahead = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("digest"),
                         plan_row.alias("plan"))
    texts = rows.select("*", digest, F.lit(None).cast(ahead.schema["plan"].dataType).alias("plan"))
    together = (ahead.unionByName(texts).repartition("conv_id")
                .sortWithinPartitions("conv_id", F.col("plan").isNull(), *order).select("conv_id", "role", "text", "plan"))
    result = f"conv_id {id_kind}, {figures}, repaired {kind}"
    arrow_kind = together.sparkSession.createDataFrame([], f"repaired {kind}").toArrow().schema.field(0).type

    def repairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        plan_fields = list(first.schema.field("plan").type)
        schema = pa.schema([first.schema.field(0), *plan_fields, pa.field("repaired", arrow_kind)])

        def made() -> Iterator[tuple]:
            for conversation, group in groupby(_rows(chain([first], batches)), itemgetter(0)):
                found = next(group)[3]
                stream = ((role, text) for _, role, text, _ in group)
                yield (conversation, *found.values(), describe(repaired(stream, found["audit"])))

        yield from _batches(made(), schema)

    return together.mapInArrow(repairs_of, result)
