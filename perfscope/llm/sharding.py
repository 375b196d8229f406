"""Dealing documents out to shards of nearly equal bytes.

A size-weighted sample of keys gives splitters: quantiles that cut the corpus
into ranges of about equal bytes. Ranges that turn out too full are divided again
by text, and single texts that would fill a range by document. The ranges, laid end to end, give every
document its place in the whole corpus, and equal stretches of that are shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perfscope.llm.tables import saved

RANGE_BYTES = 32 << 20
SAMPLES_PER_RANGE = 64
LEAST_RANGES, MOST_RANGES = 256, 4096  # the sample that the driver sees stays below three megabytes
GROUP_SHARE = 100  # equal texts stay together up to a hundredth of a shard


def splitters(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Keys at the quantiles of a size-weighted sample."""
    ordered = np.sort(keys)
    at = (np.arange(1, ranges) * len(ordered)) // ranges
    return np.unique(ordered[at]) if len(ordered) else ordered


def with_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and place of each document (doc_id, text).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; 1 for null),
    ``text_crc32`` (0 for null), ``shard`` from 0 and ``slot``, gapless from 0
    in each shard. The bytes of shards differ by a hundredth or less, as long as
    single documents are smaller than that. Equal texts stay in one shard unless
    they make up more than a hundredth of it. Equal rows get slots of their own.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "sized")
    total = sized.agg(F.sum("size")).first()[0] or 0
    wanted = max(LEAST_RANGES, total // RANGE_BYTES)
    ranges = min(wanted, MOST_RANGES)  # in larger corpora each is divided again below
    # A document is drawn with a probability in proportion to its size.
    chance = F.col("size") * (SAMPLES_PER_RANGE * ranges / max(1, total))
    drawn = sized.where((F.pmod(F.xxhash64("key", "doc_id"), F.lit(1 << 30)) / (1 << 30)) < chance).select("key")
    bounds = spark.sparkContext.broadcast(splitters(drawn.toPandas()["key"].to_numpy(np.int64), ranges))

    @F.pandas_udf("long")
    def range_of(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for key in keys:
            yield pd.Series(np.searchsorted(bounds.value, key.to_numpy(), side="right"))

    ranged = saved(sized.withColumn("range", range_of("key")), "ranged")
    limit = 2 * max(1, total // wanted)
    # A table by range is small; those by part of a range grow with the corpus and are never broadcast by force.
    full = ranged.groupBy("range").agg(F.sum("size").alias("held")).where(F.col("held") > limit)
    heavy = saved(ranged.join(F.broadcast(full), "range").groupBy("range", "key").agg(F.sum("size").alias("weight"))
                  .where(F.col("weight") > limit).withColumn("spread", F.ceil(F.col("weight") / limit)), "heavy-texts")
    rest = full.join(heavy.groupBy("range").agg(F.sum("weight").alias("heavy")), "range", "left")
    parts = saved(rest.select("range", F.ceil((F.col("held") - F.coalesce("heavy", F.lit(0))) / limit).alias("parts")), "parts")
    # The parts of a heavy text follow those of the other texts of its range.
    earlier = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    own = (heavy.withColumn("skipped", F.coalesce(F.sum("spread").over(earlier), F.lit(0))).join(parts, "range")
           .select("range", "key", "weight", "spread", (F.col("parts") + F.col("skipped")).alias("lead")))
    cut = (ranged.join(F.broadcast(parts), "range", "left").join(own, ["range", "key"], "left")
           .withColumn("part", F.when(F.col("lead").isNull(), F.pmod(F.xxhash64("key", F.lit(1)), F.greatest("parts", F.lit(1))))
                       .otherwise(F.col("lead") + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("spread")))))
    bases = (_running(cut.groupBy("range", "part", "lead").agg(F.sum("size").alias("n")))
             .withColumn("text_start", F.min("before").over(Window.partitionBy("range", "lead"))).drop("lead"))

    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    same = Window.partitionBy("range", "part", "key")
    share = max(1, -(-total // shards))
    placed = (cut.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("start", F.col("end") - F.col("size"))
              .withColumn("group", F.sum("size").over(same)).withColumn("first", F.min("start").over(same))
              .join(bases, ["range", "part"])
              .withColumn("at", F.when(F.coalesce("weight", "group") * GROUP_SHARE > share, F.col("before") + F.col("start"))
                          .when(F.col("lead").isNull(), F.col("before") + F.col("first")).otherwise(F.col("text_start")))
              .withColumn("shard", F.least(F.floor(F.col("at") / share), F.lit(shards - 1)).cast("int")))
    placed = saved(placed.select("doc_id", "size", "text_crc32", "shard", "range", "part", "key"), "placed")
    slots = _running(placed.groupBy("shard", "range", "part").agg(F.count("*").alias("n")), "shard")
    row = F.row_number().over(Window.partitionBy("shard", "range", "part").orderBy("key", "doc_id"))
    return (placed.withColumn("row", row).join(slots, ["shard", "range", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("row") - 1).alias("slot")))


def _running(counts: DataFrame, *within: str) -> DataFrame:
    """``before``: the sum of ``n`` over all earlier parts of ranges. Whole ranges
    are added up first, so that no task sees the parts of more than one."""
    earlier = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    whole = (counts.groupBy(*within, "range").agg(F.sum("n").alias("n"))
             .select(*within, "range", F.coalesce(F.sum("n").over(earlier(within, "range")), F.lit(0)).alias("base")))
    inside = F.coalesce(F.sum("n").over(earlier([*within, "range"], "part")), F.lit(0))
    return counts.withColumn("inside", inside).join(whole, [*within, "range"]).withColumn(
        "before", F.col("base") + F.col("inside")).drop("n", "base", "inside")
