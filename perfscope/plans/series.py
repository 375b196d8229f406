"""Dashboard time series over the base rollup's 5-second buckets.

A row counts when its bucket start ``b`` lies in ``[start, end]``. Series
buckets are ``scale`` seconds wide, where ``scale`` is the requested interval
when it is a multiple of the rollup grain and the grain otherwise; ``t`` is the
bucket's epoch milliseconds. Empty buckets give no row; rates divide by the
whole bucket width.

``source`` is raw requests or stored base-rollup state (``from_state=True``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.functions.columns import quantile_columns, series_bucket, series_scale, time_bucket
from perfscope.functions.quantiles import merge_sketches, quantile_sketch, with_sketch_quantiles
from perfscope.plans.timerange import bucket_range, dimension_filter, raw_range, to_utc

GRAIN = 5


def _rows(source: DataFrame, start, end, filters: dict | None, from_state: bool) -> DataFrame:
    cond = dimension_filter(**(filters or {}))
    if from_state:
        return source.where(bucket_range("timestamp", start, end) & cond)
    return source.where(raw_range("timestamp", start, end, GRAIN) & cond)


def _t(scale: int):
    return series_bucket(time_bucket("timestamp", GRAIN), scale).alias("t")


def _count(from_state: bool):
    return F.sum("request_count") if from_state else F.count(F.lit(1))


def series_rps(source, start, end, interval, filters=None, from_state=False) -> DataFrame:
    """Requests per second: counted rows in the bucket divided by its width."""
    scale = series_scale(interval, GRAIN)
    rows = _rows(source, start, end, filters, from_state)
    return (rows.groupBy(_t(scale))
            .agg((_count(from_state) / F.lit(float(scale))).alias("rps"))
            .orderBy("t"))


def _measure_series(source, start, end, interval, measure, filters, from_state) -> DataFrame:
    scale = series_scale(interval, GRAIN)
    rows = _rows(source, start, end, filters, from_state)
    if from_state:
        aggs = [F.max(f"{measure}_max").alias("mx"), merge_sketches(f"{measure}_sketch").alias("s")]
    else:
        aggs = [F.max(measure).alias("mx"), quantile_sketch(measure).alias("s")]
    q = F.col("q")
    per_bucket = with_sketch_quantiles(rows.groupBy(_t(scale)).agg(*aggs), {"s": "q"})
    return (per_bucket
            .select("t", F.col("mx").cast("double").alias("max"),
                    F.get(q, 0).alias("p90"), F.get(q, 1).alias("p95"), F.get(q, 2).alias("p99"))
            .orderBy("t"))


def series_request_time(source, start, end, interval, filters=None, from_state=False):
    """Latency per bucket: maximum and p90, p95, p99 of request time."""
    return _measure_series(source, start, end, interval, "request_time", filters, from_state)


def series_cpu(source, start, end, interval, filters=None, from_state=False):
    """User CPU per bucket: maximum and p90, p95, p99 of utime."""
    return _measure_series(source, start, end, interval, "utime", filters, from_state)


def series_memory(source, start, end, interval, filters=None, from_state=False):
    """Memory footprint per bucket: maximum and p90, p95, p99."""
    return _measure_series(source, start, end, interval, "memory_footprint", filters, from_state)


def series_errors(source, start, end, interval, filters=None, above=400, from_state=False):
    """Count of error responses per bucket and status, for statuses above ``above``."""
    scale = series_scale(interval, GRAIN)
    rows = _rows(source, start, end, filters, from_state).where(F.col("status") > above)
    return (rows.groupBy(_t(scale), "status")
            .agg(_count(from_state).cast("long").alias("requests"))
            .orderBy("t", "status"))


def series_traffic(source, start, end, interval, filters=None, from_state=False):
    """Response bytes per second per bucket."""
    scale = series_scale(interval, GRAIN)
    rows = _rows(source, start, end, filters, from_state)
    total = F.sum("document_size_total") if from_state else F.sum("document_size")
    return (rows.groupBy(_t(scale))
            .agg((total.cast("double") / F.lit(float(scale))).alias("traffic"))
            .orderBy("t"))


def all_series(source: DataFrame, start, end, interval, filters=None, above=400, from_state=False) -> DataFrame:
    """The six series as one table, from one scan: a row for each ``t`` with
    requests. ``errors`` lists the statuses above ``above`` with their requests.

    Rows are merged by bucket and status first, so that the second step only sees
    a few statuses for each bucket.
    """
    scale = float(series_scale(interval, GRAIN))
    measures = {"request_time": "request_time", "cpu": "utime", "memory": "memory_footprint"}
    rows = _rows(source, start, end, filters, from_state)
    suffix, sketch = ("_max", lambda m: merge_sketches(f"{m}_sketch")) if from_state else ("", quantile_sketch)
    size = F.sum("document_size_total" if from_state else "document_size")
    by_status = rows.groupBy(_t(int(scale)), "status").agg(
        _count(from_state).cast("long").alias("requests"), size.alias("size"),
        *[F.max(f"{m}{suffix}").alias(f"{m}_max") for m in measures.values()],
        *[sketch(m).alias(f"{m}_sketch") for m in measures.values()])
    error = F.when(F.col("status") > above, F.struct("status", "requests"))
    merged = with_sketch_quantiles(by_status.groupBy("t").agg(
        F.sum("requests").alias("requests"), F.sum("size").alias("size"),
        *[F.max(f"{m}_max").cast("double").alias(f"{name}_max") for name, m in measures.items()],
        *[merge_sketches(f"{m}_sketch").alias(f"{m}_sketch") for m in measures.values()],
        F.sort_array(F.collect_list(error)).alias("errors")), {f"{m}_sketch": f"{name}_q" for name, m in measures.items()})
    columns = [c for name in measures for c in (f"{name}_max", *quantile_columns(f"{name}_q", [f"{name}_{q}" for q in (90, 95, 99)]))]
    return merged.select("t", (F.col("requests") / scale).alias("rps"), *columns,
                         (F.col("size").cast("double") / scale).alias("traffic"), "errors").orderBy("t")


def series_summary(series: DataFrame, value: str, t: str = "t") -> DataFrame:
    """Legend figures of a series: average, maximum and latest value."""
    v = F.col(value).cast("double")
    return series.agg(F.avg(v).alias("avg"), F.max(v).alias("max"),
                      F.max_by(v, F.col(t)).alias("current"))


def series_zero_fill(series: DataFrame, start, end, interval, value: str = "rps") -> DataFrame:
    """Dense series: every ``t`` of the grid from ``start`` to ``end``, zero where empty.

    The grid has ``(end - start) / scale + 1`` rows, fixed by the parameters,
    so it is generated with ``range`` and joined on ``t``.
    """
    spark = series.sparkSession
    scale = series_scale(interval, GRAIN)
    step = scale * 1000
    first = int(to_utc(start).timestamp()) // scale * step
    last = int(to_utc(end).timestamp()) // scale * step
    grid = spark.range(first, last + 1, step).select(F.col("id").alias("t"))
    joined = grid.join(series.select("t", value), "t", "left")
    return joined.select("t", F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias(value)).orderBy("t")
