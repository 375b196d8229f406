"""Monitoring of the ingest service from its metric samples.

A series is (metric, instance, label). Samples of one series stamped with the
same time count once (the greatest value). Rates look back a minute or less, so
a series is cut into slices of an hour that begin with a copy of the samples
just before them: no task holds a whole series, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perfscope.functions.columns import time_bucket

SERIES = ("instance", "label")
SLICE = 3600  # seconds


def _samples(samples: DataFrame, metric: str) -> DataFrame:
    one = samples.where(F.col("metric") == metric)
    return (one.groupBy(*SERIES, "timestamp").agg(F.max("value").alias("value"))
            .withColumn("us", F.unix_micros("timestamp")))


def _sliced(samples: DataFrame, reach: int) -> DataFrame:
    """Samples with the ``slice`` of time that they fall into, and once more in the
    next one, as not ``own``, if that begins within ``reach`` seconds."""
    length, us = max(SLICE, reach) * 1_000_000, F.col("us")
    start = us - F.pmod(us, F.lit(length))
    following = start + length
    slices = F.when(us + reach * 1_000_000 >= following, F.array(start, following)).otherwise(F.array(start))
    return samples.withColumn("slice", F.explode(slices)).withColumn("own", us >= F.col("slice"))


def _increase(v, prev) -> F.Column:
    """Counter increase between two samples; a drop means the counter restarted."""
    return F.when(v >= prev, v - prev).otherwise(v)


def counter_irate(samples: DataFrame, metric: str = "ingest_processed_requests_total",
                  lookback: int = 60) -> DataFrame:
    """Per-second rate from each sample and the latest earlier one within the lookback."""
    s = _sliced(_samples(samples, metric), lookback)
    w = Window.partitionBy(*SERIES, "slice").orderBy("us")
    s = s.withColumn("prev_us", F.lag("us").over(w)).withColumn("prev_v", F.lag("value").over(w))
    ok = F.col("prev_us").isNotNull() & (F.col("us") - F.col("prev_us") <= lookback * 1_000_000)
    dt = (F.col("us") - F.col("prev_us")) / F.lit(1e6)
    return s.where(ok & F.col("own")).select(*SERIES, "timestamp",
                              (_increase(F.col("value"), F.col("prev_v")) / dt).alias("irate"))


def counter_rate(samples: DataFrame, metric: str = "ingest_processed_requests_total",
                 window: int = 30) -> DataFrame:
    """Reset-corrected mean rate over ``[t - window, t]``, divided by the
    observed span of the samples in it (no extrapolation)."""
    s = _sliced(_samples(samples, metric), window)
    order = Window.partitionBy(*SERIES, "slice").orderBy("us")
    s = s.withColumn("inc", _increase(F.col("value"), F.lag("value").over(order)))
    frame = order.rangeBetween(-window * 1_000_000, 0)
    s = (s.withColumn("n", F.count(F.lit(1)).over(frame))
         .withColumn("first_us", F.first("us").over(frame))
         .withColumn("first_inc", F.first("inc", ignorenulls=False).over(frame))
         .withColumn("sum_inc", F.sum(F.coalesce(F.col("inc"), F.lit(0.0))).over(frame)))
    gained = F.col("sum_inc") - F.coalesce(F.col("first_inc"), F.lit(0.0))
    span = (F.col("us") - F.col("first_us")) / F.lit(1e6)
    return s.where((F.col("n") >= 2) & F.col("own")).select(*SERIES, "timestamp", (gained / span).alias("rate"))


def gauge_sum_by(samples: DataFrame, metric: str = "store_table_rows", step: int = 15) -> DataFrame:
    """Sum over instances of each instance's latest sample per step and label."""
    s = samples.where(F.col("metric") == metric).withColumn("step", time_bucket("timestamp", step))
    latest = s.groupBy("instance", "label", "step").agg(
        F.max_by("value", F.struct("timestamp", "value")).alias("value"))
    return (latest.groupBy("step", "label").agg(F.sum("value").cast("double").alias("value"))
            .select(F.col("step").alias("timestamp"), "label", "value"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows of each table, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lost_writes(samples: DataFrame, counter: str = "ingest_processed_requests_total",
                gauge: str = "store_table_rows", label: str = "requests") -> DataFrame:
    """Periods in which requests were counted as processed but never stored.

    Between two scrapes of an instance, as many requests are missing as the
    counter grew by more than the stored rows; nothing is when rows fell, since
    old data was deleted. Writes may be late, so only what is still missing at
    every later scrape is lost. A period is reported when it loses one request
    or more.
    """
    metric, value = F.col("metric"), F.when(~F.isnan("value"), F.col("value"))
    scrapes = (samples.where(((metric == counter) & (F.col("label") == "")) | ((metric == gauge) & (F.col("label") == label)))
               .groupBy("instance", "timestamp").agg(F.max(F.when(metric == counter, value)).alias("count"),
                                                     F.max(F.when(metric == gauge, value)).alias("rows"))
               .where("count is not null and rows is not null"))
    series = Window.partitionBy("instance").orderBy("timestamp")
    last_count, last_rows = F.lag("count").over(series), F.lag("rows").over(series)
    processed = F.when(F.col("count") >= last_count, F.col("count") - last_count).when(last_count.isNotNull(), F.col("count"))
    gap = F.when(F.col("rows") >= last_rows, F.col("processed") - (F.col("rows") - last_rows)).otherwise(0.0)
    later = series.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (scrapes.withColumn("processed", processed).withColumn("gap", gap)
            .withColumn("missing", F.sum("gap").over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("lost_so_far", F.min("missing").over(later))
            .select("instance", F.lag("timestamp").over(series).alias("start_time"), F.col("timestamp").alias("end_time"),
                    "processed", (F.col("lost_so_far") - F.lag("lost_so_far").over(series)).alias("lost"))
            .where("lost >= 1"))
