"""Exact quantiles of groups too large to hold in memory.

A sketch answers exactly while it keeps every value of its group. For the
groups beyond that, the rows are counted over coarse ranges of values, which
every map task does for itself, and only the ranges that hold a wanted position
are looked at value by value. So few values are shuffled, and no task sorts or
holds those of a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfscope.functions.quantiles import QUANTILES


def value_range(value: Column) -> Column:
    """A number that never falls as ``value`` rises: about 22 ranges for each
    doubling, from a millionth up."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value) * 1e6) * 32)


def large_groups(rows: DataFrame, more_than: int) -> DataFrame:
    """The values of ``group`` that more than so many rows have."""
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    return sizes.where(F.col("size") > more_than).select("group")


def quantiles_by_group(rows: DataFrame, measures: tuple[str, ...], qs=QUANTILES) -> DataFrame:
    """Per ``group``, an array ``<measure>_exact`` of interpolated quantiles.

    ``rows`` has a ``group`` column and the measures. Each quantile is the
    value at 0-based position ``q (n - 1)`` of the group's ascending non-null
    values; a measure without any is NULL.
    """
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"),
                               value_range(F.col(m).cast("double")).alias("range")) for m in measures])

    def holds(position: Column, first: str, n: str) -> Column:
        return (position >= F.col(first)) & (position < F.col(first) + F.col(n))

    positions = [F.lit(float(q)) * (F.col("total") - 1) for q in qs]
    neighbours = [f(p) for p in positions for f in (F.floor, F.ceil)]

    whole = Window.partitionBy("group", "measure")
    ranges = (rows.select("group", F.inline(cells)).where(F.col("value").isNotNull())
              .groupBy("group", "measure", "range").agg(F.count(F.lit(1)).alias("range_n"))
              .withColumn("total", F.sum("range_n").over(whole))
              .withColumn("range_first", F.sum("range_n").over(whole.orderBy("range")) - F.col("range_n")))
    wanted = ranges.where(F.array_contains(F.array(*[holds(p, "range_first", "range_n") for p in neighbours]), True))

    # At most two ranges for each measure and quantile.
    of_group = wanted.groupBy("group").agg(F.collect_list(F.struct("measure", "range")).alias("wanted"))
    near = F.filter(cells, lambda c: F.array_contains("wanted", F.struct(c["measure"], c["range"])))
    counts = (rows.join(of_group, "group").select("group", F.inline(near))
              .groupBy("group", "measure", "range", "value").agg(F.count(F.lit(1)).alias("n")))

    inside = Window.partitionBy("group", "measure", "range").orderBy("value")
    values = (counts.join(wanted, ["group", "measure", "range"])
              .withColumn("first", F.col("range_first") + F.sum("n").over(inside) - F.col("n")))

    def quantile(measure: str, position: Column) -> Column:
        mine = F.col("measure") == measure
        low, high = (F.max(F.when(mine & holds(f(position), "first", "n"), F.col("value")))
                     for f in (F.floor, F.ceil))
        return low + (high - low) * F.max(F.when(mine, position - F.floor(position)))

    return values.groupBy("group").agg(*[
        F.when(F.max(F.col("measure") == m), F.array(*[quantile(m, p) for p in positions])).alias(f"{m}_exact")
        for m in measures])


def with_exact_quantiles(summary: DataFrame, rows: DataFrame, keys: list[str], quantiles: dict[str, str],
                         more_than: int, qs=QUANTILES) -> DataFrame:
    """Replace the quantile arrays of the groups that have more than so many rows.

    ``summary`` has one row per combination of ``keys``, ``rows`` the keys and
    measures behind it, and ``quantiles`` names the array column of each measure.
    """
    group = F.struct(*keys).alias("group")
    grouped = rows.select(group, *quantiles)
    exact = quantiles_by_group(grouped.join(large_groups(grouped, more_than), "group", "left_semi"),
                               tuple(quantiles), qs)
    joined = summary.select("*", group).join(exact, "group", "left")
    better = {column: F.coalesce(F.col(f"{m}_exact"), F.col(column)) for m, column in quantiles.items()}
    return joined.withColumns(better).select(*summary.columns)
