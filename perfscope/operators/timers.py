"""Timers: the timed sections of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perfscope.functions.columns import quantile_columns, ratio, tag_value, time_bucket
from perfscope.functions.quantiles import merge_sketches, quantile_sketch, with_sketch_quantiles

REQUEST_DIMENSIONS = ("hostname", "server_name", "script_name", "schema", "status", "timestamp")


def explode_timers(requests: DataFrame) -> DataFrame:
    """One row per timer with its request's dimensions and 0-based position."""
    rows = requests.select(*REQUEST_DIMENSIONS, F.posexplode("timers").alias("position", "timer"))
    return rows.select(*REQUEST_DIMENSIONS, F.col("position").cast("int"),
                       "timer.hit_count", "timer.value", "timer.utime", "timer.stime", "timer.tags")


def timer_report(requests: DataFrame, tag: str = "group") -> DataFrame:
    """Timer totals by the value of one timer tag ('' when absent)."""
    timers = requests.select(F.explode("timers").alias("t"))
    keyed = timers.select(tag_value("t.tags", tag).alias(tag), "t.*")
    return keyed.groupBy(tag).agg(
        F.count(F.lit(1)).alias("timers"),
        F.sum("hit_count").alias("hit_count"),
        F.sum(F.col("value").cast("double")).alias("value_total"),
        F.sum(F.col("utime").cast("double")).alias("utime_total"),
        F.sum(F.col("stime").cast("double")).alias("stime_total"),
        F.max("value").alias("value_max"))


def time_by_script(requests: DataFrame, tag: str = "group") -> DataFrame:
    """Where each script spends its time: its timers by group, and their share of
    all the time that its requests took.

    ``requests`` counts a request once for each group, however many timers of it
    it has. The time of a request takes part once, as a row without a group, so
    one scan and one shuffle give both levels. Null timers are skipped, null
    figures count as 0.
    """
    zero = {"hit_count": F.lit(0).cast("long"), "value": F.lit(0.0), "utime": F.lit(0.0), "stime": F.lit(0.0)}
    known = requests.select("script_name", F.col("request_time").cast("double").alias("request_time"),
                            F.filter("timers", lambda t: t.isNotNull()).alias("timers"))
    grouped = known.withColumn("groups", F.transform("timers", lambda t: tag_value(t["tags"], tag)))

    def entry(t, i):
        group = F.get("groups", i)
        return F.struct(group.alias("group"), (F.array_position("groups", group) == i + 1).alias("first"),
                        F.lit(0.0).alias("request_time"),
                        *[F.coalesce(t[c].cast("long" if c == "hit_count" else "double"), z).alias(c) for c, z in zero.items()])

    request = F.struct(F.lit(None).cast("string").alias("group"), F.lit(False).alias("first"),
                       F.coalesce("request_time", F.lit(0.0)).alias("request_time"), *[z.alias(c) for c, z in zero.items()])
    rows = grouped.select("script_name", F.inline(F.concat(F.array(request), F.coalesce(F.transform("timers", entry), F.array()))))
    sums = rows.groupBy("script_name", "group").agg(
        F.count_if("first").alias("requests"), F.count("*").alias("timers"), F.sum("hit_count").alias("hit_count"),
        *[F.sum(c).alias(f"{c}_total") for c in ("value", "utime", "stime")], F.sum("request_time").alias("request_time"))
    whole = F.sum("request_time").over(Window.partitionBy("script_name"))
    return (sums.withColumn("time_share", ratio("value_total", whole)).where(F.col("group").isNotNull())
            .drop("request_time"))


TIMER_KEYS = ("script_name", "group", "server")


def timer_state(requests: DataFrame, grain: int = 60) -> DataFrame:
    """Mergeable rollup of timed sections by script, group, server and bucket."""
    t = F.col("t")
    rows = requests.select("script_name", time_bucket("timestamp", grain).alias("timestamp"), F.explode("timers").alias("t"))
    rows = rows.where(t.isNotNull()).select(
        "script_name", "timestamp", *[tag_value(t["tags"], k).alias(k) for k in TIMER_KEYS[1:]],
        F.coalesce(t["hit_count"], F.lit(0)).alias("hit_count"),
        *[F.coalesce(t[c], F.lit(0).cast("float")).alias(c) for c in ("value", "utime", "stime")])
    return rows.groupBy(*TIMER_KEYS, "timestamp").agg(
        F.count("*").alias("timers"), F.sum("hit_count").alias("hit_count"),
        *[F.sum(F.col(c).cast("double")).alias(f"{c}_total") for c in ("value", "utime", "stime")],
        F.max("value").alias("value_max"), quantile_sketch("value").alias("value_sketch"))


def backend_latency(state: DataFrame, grain: int = 3600) -> DataFrame:
    """How fast each backend answered, by timer group, server and bucket, merged
    from :func:`timer_state`."""
    merged = state.groupBy("group", "server", time_bucket("timestamp", grain).alias("timestamp")).agg(
        F.sum("timers").alias("timers"), F.sum("hit_count").alias("hit_count"),
        *[F.sum(f"{c}_total").alias(f"{c}_total") for c in ("value", "utime", "stime")],
        F.max("value_max").alias("value_max"), merge_sketches("value_sketch").alias("value_sketch"))
    found = with_sketch_quantiles(merged, {"value_sketch": "q"})
    return found.select(*[c for c in merged.columns if c != "value_sketch"],
                        *quantile_columns("q", ["value_90", "value_95", "value_99"]))
