"""Merkle manifest of a dataset: which rows have changed since it was built.

Each row is a leaf, the SHA-256 of its fields. The leaves of a group (such as a
language) ascend by key; every eight consecutive nodes become one of the next
level until one is left, the group's subroot. Subroots, ordered by group, are
joined likewise to the root. Whoever keeps the root can check one row with the
hashes beside its path, without the rest of the table.

The levels are stored as rows, each node with the hashes beside it and linked to
its parent. A recursive query then climbs from the leaves to the root: each step
joins a path to its next node, appends the hashes beside it to the proof and
folds them into the hash that the row has now. The eight leaves of a run share
their path above it and climb as one row.

Only DataFrame and SQL functions are used. Positions come from range
partitions, so no group is sorted in one task, and nodes high up in a large
group are stored once for each block of the paths that pass them, so none of
them is a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfscope.llm.tables import saved

BITS = 3
RUN = 1 << BITS  # nodes under one parent
BLOCK_BITS = 6 * BITS  # paths in a block: at most 262,144 rows join one stored node
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = f"""
WITH RECURSIVE climb (tree, run, level, last, folded, beside) AS (
  SELECT tree, run, 1, last, folded, X'' FROM {{paths}}
  UNION ALL
  SELECT c.tree, c.run, c.level + 1, c.last,
         transform(c.folded, x -> unhex(sha2(concat(n.before, lower(hex(x)), n.after), 256))),
         concat(c.beside, unhex(n.before), unhex(n.after))
  FROM climb c JOIN {{nodes}} n
    ON n.tree = c.tree AND n.level = c.level AND n.block = shiftright(c.run, {BLOCK_BITS})
   AND n.place = shiftright(c.run, {BITS} * (c.level - 1))
)
SELECT tree, run, folded, beside FROM climb WHERE level = last
"""


def leaf_hash(columns: list[Column]) -> Column:
    """Hex digest of the fields, each as its length in bytes, ``:`` and value,
    or ``-`` when null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, their place from 0 within ``tree`` by ``order``, and
    ``size``, the number of rows in the tree."""
    by = [tree, *order]
    laid = saved(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
                 .withColumn("part", F.shiftright("at", 33)), "ordered")
    whole = Window.partitionBy(tree)
    parts = (laid.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .withColumn("size", F.sum("n").over(whole))
             .withColumn("before", F.sum("n").over(whole.orderBy("part")) - F.col("n")))
    return (laid.join(parts, [tree, "part"]).withColumn("pos", F.col("at") - F.col("first") + F.col("before"))
            .drop("at", "part", "first", "n", "before"))


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def _beside(hashes: Column, i: Column) -> tuple[Column, Column]:
    """The hashes of a run before and after its ``i``-th (from 0), as text."""
    return _joined(F.slice(hashes, F.lit(1), i)), _joined(F.slice(hashes, i + 2, F.lit(RUN)))


def build_levels(nodes: DataFrame, first_level: int) -> tuple[list[DataFrame], DataFrame]:
    """Join the ``nodes`` (tree, pos, hash, size) to one for each tree.

    Returns a table for each level, whose rows have ``tree``, ``level``,
    ``place``, ``parent`` and the hashes ``before`` and ``after`` them in their
    run, and the last node of each tree as (tree, hash, level).
    """
    levels, ends, level = [], [], first_level
    while True:
        ends.append(nodes.where("size = 1").select("tree", "hash", F.lit(level).alias("level")))
        open_nodes = nodes.where("size > 1")
        if open_nodes.isEmpty():
            return levels, reduce(DataFrame.unionByName, ends)
        runs = saved(open_nodes.groupBy("tree", F.shiftright("pos", BITS).alias("parent"), "size")
                     .agg(F.sort_array(F.collect_list(F.struct("pos", "hash"))).alias("run"))
                     .select("tree", "parent", "size", F.col("run.hash").alias("run")), "level")
        before, after = _beside(F.col("run"), F.col("i"))
        levels.append(runs.select("*", F.posexplode("run").alias("i", "hash")).select(
            "tree", F.lit(level).alias("level"), (F.col("parent") * RUN + F.col("i")).alias("place"), "parent",
            before.alias("before"), after.alias("after")))
        nodes = runs.select("tree", F.col("parent").alias("pos"), F.sha2(_joined(F.col("run")), 256).alias("hash"),
                            F.ceil(F.col("size") / RUN).alias("size"))
        level += 1


def _climbed(spark: SparkSession, paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """The paths at the root. The rows that a recursion may return are limited
    by default; a table has as many as it has."""
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return saved(spark.sql(CLIMB, paths=paths, nodes=nodes), "climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def with_proofs(docs: DataFrame, columns: list[str], group: str, key: str = "doc_id",
                found: dict[str, str] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check every row against its root.

    ``columns`` are the fields of a leaf, ``group`` and ``key`` two of them.
    ``found`` names, for fields that may have changed since, the columns that
    hold them as they are now. Further columns play no part.

    Returns for each row ``key``, ``leaf``, its group's ``subroot``, the
    ``root``, ``proof_sha256`` (digest of the hashes beside its path, from the
    leaf up and left to right), ``folded_root`` (the root that the row as it is
    now leads to) and ``verified``, whether the two are equal.

    Null groups come first and null keys ahead of others; rows of one key go by
    their hash, so equal rows are leaves of their own whose order does not
    matter. An empty table gives no rows.
    """
    spark = docs.sparkSession
    now = [F.col((found or {}).get(c, c)) for c in columns]
    leaves = numbered(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        leaf_hash([F.col(c) for c in columns]).alias("leaf"), leaf_hash(now).alias("now")), "tree", ["key", "leaf"])
    runs = saved(leaves.groupBy("tree", F.shiftright("pos", BITS).alias("run"), "size")
                 .agg(F.sort_array(F.collect_list(F.struct("pos", "key", "leaf", "now"))).alias("leaves")), "runs")

    # A group of one leaf has that leaf as its subroot, others start with their runs.
    top = F.when(F.col("size") == 1, F.col("leaves")[0]["leaf"]).otherwise(F.sha2(_joined(F.col("leaves.leaf")), 256))
    levels, subroots = build_levels(runs.select("tree", F.col("run").alias("pos"), top.alias("hash"),
                                                F.ceil(F.col("size") / RUN).alias("size")), 1)
    subroots = saved(numbered(subroots.withColumn("all", F.lit(0)), "all", ["tree"]).select(
        "tree", F.col("hash").alias("subroot"), "level", F.col("pos").alias("rank"), "size"), "subroots")
    upper, root = build_levels(subroots.select(F.lit("").alias("tree"), F.col("rank").alias("pos"),
                                               F.col("subroot").alias("hash"), "size"), 0)

    # Above its subroot, a group's path goes through the nodes of the upper levels.
    for i, nodes in enumerate(upper):
        at = subroots.select("tree", F.col("level").alias("from"), F.shiftright("rank", BITS * i).alias("place"))
        levels.append(at.join(nodes.drop("tree"), "place").select(
            "tree", (F.col("from") + i).alias("level"), F.lit(0).cast("long").alias("place"),
            F.lit(0).cast("long").alias("parent"), "before", "after"))
    if not levels:
        levels = [spark.createDataFrame([], "tree string, level int, place long, parent long, before string, after string")]
    # A node of level l lies over 8^(l-1) runs, and over the whole group from the subroot on.
    sizes = runs.groupBy("tree").agg(F.max("run").alias("last_run"))
    width = F.pow(F.lit(float(RUN)), F.col("level") - 1)
    first, last = (F.shiftright(F.least(p * width, F.col("last_run")).cast("long"), BLOCK_BITS)
                   for p in (F.col("place"), F.col("place") + 1))
    nodes = saved(reduce(DataFrame.unionByName, levels).join(sizes, "tree")
                  .withColumn("block", F.explode(F.sequence(first, last))).drop("last_run"), "nodes")

    def folded(leaf: Column, i: Column) -> Column:
        before, after = _beside(F.col("leaves.leaf"), i)
        return F.sha2(F.concat(before, leaf["now"], after), 256)

    start = F.when(F.col("size") == 1, F.col("leaves.now")).otherwise(F.transform("leaves", folded))
    paths = runs.join(subroots.select("tree", (F.col("level") + len(upper)).alias("last")), "tree").select(
        "tree", "run", "last", F.transform(start, F.unhex).alias("folded"))
    climbed = _climbed(spark, paths, nodes)

    root = root.first()
    before, after = _beside(F.col("leaves.leaf"), F.col("i"))
    return (runs.join(climbed, ["tree", "run"]).join(subroots.select("tree", "subroot"), "tree")
            .select("*", F.posexplode("leaves").alias("i", "own"))
            .select(F.col("own.key").alias(key), "own.leaf", "subroot", F.lit(root.hash if root else None).alias("root"),
                    F.sha2(F.concat(before, after, F.lower(F.hex("beside"))), 256).alias("proof_sha256"),
                    F.lower(F.hex(F.get("folded", F.col("i")))).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
