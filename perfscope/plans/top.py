"""The slow-script table: scripts with the highest p99 request time in a range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perfscope.functions.columns import quantile_columns, ratio
from perfscope.functions.quantiles import with_sketch_quantiles
from perfscope.operators.group_quantiles import with_exact_quantiles
from perfscope.operators.rollups import RollupSpec, merge_state, rollup_state
from perfscope.plans.timerange import bucket_range, dimension_filter, raw_range, to_utc

TOP_MEASURES = ("request_time", "utime", "stime", "document_size", "memory_footprint")


def _range_seconds(start, end) -> float:
    seconds = (to_utc(end) - to_utc(start)).total_seconds()
    if seconds <= 0:
        raise ValueError("the range must end after it starts")
    return seconds


def _script_state(source: DataFrame, keys, start, end, filters: dict | None,
                  from_state: bool, grain: int) -> DataFrame:
    """Totals, maxima and request time quantiles by ``keys``: exact from
    requests, within the rank error of a sketch from stored state."""
    spec = RollupSpec(keys=tuple(keys), grain=None, measures=TOP_MEASURES,
                      quantile_measures=("request_time",))
    sketch = {"request_time_sketch": "request_time_q"}
    if from_state:
        rows = source.where(bucket_range("timestamp", start, end) & dimension_filter(**(filters or {})))
        return with_sketch_quantiles(merge_state(rows, spec, None), sketch)
    rows = source.where(raw_range("timestamp", start, end, grain) & dimension_filter(**(filters or {})))
    return with_exact_quantiles(with_sketch_quantiles(rollup_state(rows, spec), sketch), rows, list(keys),
                                {"request_time": "request_time_q"}, spec.k)


def _table_columns(keys, seconds: float) -> list:
    q = F.col("request_time_q")
    s = F.lit(float(seconds))
    return [
        *keys,
        "request_count",
        (F.col("request_count") / s).alias("rps"),
        ratio("request_time_total", "request_count").alias("request_time_avg"),
        "request_time_max",
        *quantile_columns(q, ["request_time_90", "request_time_95", "request_time_99"]),
        ratio("utime_total", "request_count").alias("utime"),
        ratio("stime_total", "request_count").alias("stime"),
        (F.col("document_size_total").cast("double") / s).alias("traffic"),
        ratio("memory_footprint_total", "request_count").alias("memory"),
    ]


def top_slow_scripts(source: DataFrame, start, end, filters: dict | None = None, n: int = 10,
                     from_state: bool = False, grain: int = 5) -> DataFrame:
    """The ``n`` scripts with the highest p99 request time in ``[start, end]``.

    Ties break by script name in byte order, so the cut is deterministic.
    Rates and traffic are per second of ``end - start``; CPU and memory are
    per request. The final sort is a top-k (``TakeOrderedAndProject``).
    """
    seconds = _range_seconds(start, end)
    st = _script_state(source, ["script_name"], start, end, filters, from_state, grain)
    table = st.select(*_table_columns(["script_name"], seconds))
    return table.orderBy(F.desc_nulls_last("request_time_99"), F.asc("script_name")).limit(n)


def top_slow_scripts_per_server(source: DataFrame, start, end, n: int = 10,
                                from_state: bool = False, grain: int = 5) -> DataFrame:
    """The slow-script table of every server at once, ranked 1..n per server.

    The window runs over one row per (server, script), so its partitions are
    bounded by the number of scripts of a server, not by traffic.
    """
    seconds = _range_seconds(start, end)
    keys = ["server_name", "script_name"]
    st = _script_state(source, keys, start, end, None, from_state, grain)
    table = st.select(*_table_columns(keys, seconds))
    w = Window.partitionBy("server_name").orderBy(F.desc_nulls_last("request_time_99"), F.asc("script_name"))
    ranked = table.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    cols = [c for c in ranked.columns if c not in ("server_name", "rank")]
    return ranked.select("server_name", F.col("rank").cast("int"), *cols)
