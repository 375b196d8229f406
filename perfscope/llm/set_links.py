"""Classes of token sets linked by Jaccard similarity.

Both set joins of this package (lines and documents) prepare *records*: one row
for each distinct set, with its size and the leading tokens of its
rarest-first order (its prefix). Two sets that reach the threshold share a
token of their prefixes. From there on this module

1. links the sets of each prefix token to a few of them, its heads, so that a
   group of n near copies costs n comparisons;
2. compares the pairs that are still in different classes, as far as the
   positions of a shared token allow the threshold to be reached;
3. verifies every candidate on the whole sets, and joins links to classes.

Records have: ``node`` long (identity of the set), ``unit`` long (xxhash64 of a
text with this set), ``size`` int, ``needs`` int (prefix tokens that it must
share with a partner that needs as many), ``parity`` long (see
``word_sets.parities``), ``prefix`` array<long>, optionally ``upper`` long (see
``word_sets.upper_parities``) and, where sets are large, ``spread`` array<int>: how
many tokens of the whole set fall into each of a few classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfscope.llm.tables import PassingTables, release_shuffles, saved
from perfscope.llm.word_sets import KeyFilter

MAX_STEPS = 60
SLICES = 4  # of the prefix tokens, compared one after another
DRAWN_HEADS = 3  # of each prefix token, besides its first set


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a long, b long).

    Returns ``node`` and ``root``, the smallest node of its component, for all
    nodes other than roots. Each step points neighbours at the smallest node
    they see, first upwards and then downwards, until only stars are left. The
    number of steps grows with the logarithm of the longest path.
    """
    def towards_smallest(pairs: DataFrame) -> DataFrame:
        """(u, v) pairs with the smallest v of each u, and u itself, as m."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    stars = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    state = None
    for _ in range(MAX_STEPS):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = towards_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        down = towards_smallest(up)
        stars = saved(down.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(down.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
    raise RuntimeError(f"no stable components after {MAX_STEPS} steps")


def _reachable(percent: int, halves: bool) -> Column:
    """Whether x and y can reach the threshold if the token at their positions
    (from 0) is the first that they share, and each odd parity is a difference,
    counted by ``halves`` where there are upper parities."""
    shared = F.least(F.expr("x.size - x.pos"), F.expr("y.size - y.pos"))
    apart = F.bit_count(F.expr("x.parity ^ y.parity"))
    if halves:
        apart = F.expr("bit_count(x.upper ^ y.upper) + bit_count(x.parity ^ x.upper ^ y.parity ^ y.upper)")
    return ((100 + percent) * shared >= percent * (F.col("x.size") + F.col("y.size"))) \
        & ((100 + percent) * apart <= (100 - percent) * (F.col("x.size") + F.col("y.size"))) \
        & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))


def _verified(pairs: DataFrame, records: DataFrame, units: DataFrame,
              sets_of: Callable[[list[str | None]], list[np.ndarray]], percent: int, passing: PassingTables) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold.

    Two sets share at most the smaller count of each class of their spreads.
    That bound and the number of shared prefix tokens leave few pairs but the
    linked ones; only the sets of those are made.
    """
    if "spread" in records.columns:
        x, y = (records.select(F.col("node").alias(node), F.struct("size", "spread").alias(side))
                for node, side in (("a", "x"), ("b", "y")))
        most = F.aggregate(F.zip_with("x.spread", "y.spread", lambda m, n: F.least(m, n)), F.lit(0), lambda total, n: total + n)
        pairs = pairs.join(x, "a").join(y, "b").where(
            (100 + percent) * most >= percent * (F.col("x.size") + F.col("y.size"))).select("a", "b")
    pairs = passing.saved(pairs, "pairs")
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    members = passing.saved(records.select("node", "unit", "needs", "prefix").join(nodes, "node"), "members")
    probable = units.sparkSession.sparkContext.broadcast(KeyFilter(members.select("unit")))  # 8 MB at any input size
    tokens = (units.select("unit", "text").mapInArrow(_token_lists(sets_of, probable), "unit long, tokens array<long>")
              .dropDuplicates(["unit"]))
    sets = passing.saved(members.join(tokens, "unit").drop("unit"), "sets")
    x = sets.select(F.col("node").alias("a"), F.struct("needs", "prefix", "tokens").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.struct("needs", "prefix", "tokens").alias("y"))
    shared = F.size(F.array_intersect("x.tokens", "y.tokens"))
    return (pairs.join(x, "a").join(y, "b")
            .where(F.size(F.array_intersect("x.prefix", "y.prefix")) >= F.least("x.needs", "y.needs"))
            .where(100 * shared >= percent * (F.size("x.tokens") + F.size("y.tokens") - shared))
            .select("a", "b"))


def linked_classes(records: DataFrame, units: DataFrame, sets_of: Callable[[list[str | None]], list[np.ndarray]],
                   percent: int) -> DataFrame:
    """Classes of the sets that ``percent`` of Jaccard similarity links.

    ``units`` (unit long, text string) holds the texts from which the sets of
    candidates are made again. Returns ``node`` and ``root`` for the nodes of
    classes of two or more, other than their roots.
    """
    passing, checked = (PassingTables(units.sparkSession, name) for name in ("set-links", "checked-sets"))
    described = [c for c in ("node", "size", "parity", "upper") if c in records.columns]
    reachable = _reachable(percent, "upper" in described)
    each = F.struct(*described, "pos")
    # One head is the set with the fewest rarer tokens. The others are drawn for each
    # token, since a large group may have few links to the first.
    of_token = Window.partitionBy("token")
    in_order = Window.partitionBy("token").orderBy("pos", "node").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def with_heads(postings: DataFrame) -> DataFrame:
        drawn = [F.min(F.struct(F.xxhash64("node", "token", F.lit(i)).alias("lot"), each.alias("head"))).over(of_token)
                 for i in range(DRAWN_HEADS)]
        return (postings.select(each.alias("x"), F.first(each).over(in_order).alias("first"), F.array(*drawn).alias("drawn"))
                .select("x", F.explode(F.concat(F.array("first"), F.col("drawn.head"))).alias("y"))
                .where((F.col("x.node") != F.col("y.node")) & reachable))

    stars = _pairs_by_token(records.select(*described, "prefix"), with_heads, checked)
    classes = components(_verified(stars, records, units, sets_of, percent, checked))
    checked.delete()

    def between_classes(postings: DataFrame) -> DataFrame:
        left = (postings.select("token", F.struct(*described, "pos", "root").alias("x"),
                                F.min("root").over(of_token).alias("low"), F.max("root").over(of_token).alias("high"))
                .where("low <> high").select("token", "x"))
        # ``y`` is the smaller set, so that _reachable allows it early positions only.
        smaller = (left.where((100 + percent) * F.col("x.pos") <= (100 - percent) * F.col("x.size"))
                   .select("token", F.col("x").alias("y")))
        in_size_order = F.struct("y.size", "y.node") < F.struct("x.size", "x.node")
        return left.alias("l").join(smaller.alias("r"), (F.col("l.token") == F.col("r.token")) & in_size_order
                                    & (F.col("x.root") != F.col("y.root")) & reachable)

    known = passing.saved(records.select(*described, "prefix").join(classes, "node", "left")
                          .withColumn("root", F.coalesce("root", "node")), "known")
    rest = _pairs_by_token(known, between_classes, passing)
    more = _verified(rest, records, units, sets_of, percent, passing)
    found = components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    passing.delete()
    return found


def _pairs_by_token(records: DataFrame, pairs_of: Callable[[DataFrame], DataFrame], passing: PassingTables) -> DataFrame:
    """The different pairs (a, b) of the nodes x and y that ``pairs_of`` finds among
    the sets of each prefix token.

    One slice of the tokens follows the other, so that the shuffle files of one
    slice lie on disk at a time: together they are larger than the texts.
    """
    others = [c for c in records.columns if c != "prefix"]
    found = []
    for i in range(SLICES):
        postings = (records.select(*others, F.posexplode("prefix").alias("pos", "token"))
                    .where(F.pmod("token", F.lit(SLICES)) == i))
        found.append(passing.saved(pairs_of(postings).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
                                   .distinct(), "pairs-of-tokens"))
        release_shuffles(records.sparkSession)
    return reduce(DataFrame.unionByName, found).distinct()


def _token_lists(sets_of: Callable[[list[str | None]], list[np.ndarray]], probable):
    """Token sets of the units that the filter lets pass."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(probable.value(batch.column(0).to_numpy())))
            found = sets_of(chosen.column(1).to_pylist()) if len(chosen) else []
            yield pa.RecordBatch.from_arrays([chosen.column(0), list_array(found)], ["unit", "tokens"])
    return make


def list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int64()))
