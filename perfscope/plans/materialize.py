"""Materialized rollups: mergeable state stored by month.

The base rollup is stored with exact quantiles, for reading it as it is, and
sketches, for merging it, partitioned by the month of its bucket and ordered by
scheme, bucket, status and the dimensions. Each
materialization or rebuild commits a new version of the months it writes
(see :mod:`perfscope.sources.store`), so reruns replace and never double.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfscope.functions.columns import month_key
from perfscope.operators.dictionary import encode_dimensions
from perfscope.operators.rollups import (
    BASE_ROLLUP,
    ID_ROLLUP,
    STORED_ROLLUP,
    RollupSpec,
    finalize,
    rollup_state,
    value_state,
)
from perfscope.plans.timerange import bucket_range, ceil_to, floor_to, to_utc
from perfscope.schemas import REQUESTS
from perfscope.sources import store

ROLLUP_SORT = ("schema", "timestamp", "status", "hostname", "server_name", "script_name")


def state_schema(spark: SparkSession, spec: RollupSpec):
    """Stored schema of a rollup's state, derived from the spec."""
    return rollup_state(spark.createDataFrame([], REQUESTS), spec).schema


def _sort_columns(spec: RollupSpec) -> tuple[str, ...]:
    if spec.keys == BASE_ROLLUP.keys:
        return ROLLUP_SORT
    return ("timestamp", *spec.keys)


def write_rollup(state: DataFrame, root: str, spec: RollupSpec = STORED_ROLLUP,
                 months: list[int] | None = None) -> list[int]:
    """Commit rollup state by month (a new version of each month written)."""
    with_month = state.withColumn("month", month_key("timestamp"))
    return store.write_months(with_month, root, sort_within=_sort_columns(spec), months=months)


def materialize_rollup(requests: DataFrame, root: str, spec: RollupSpec = STORED_ROLLUP) -> list[int]:
    """Build rollup state from the request table and store it by month."""
    return write_rollup(rollup_state(requests, spec), root, spec)


def materialize_by_id(requests: DataFrame, root: str) -> None:
    """Store the base rollup keyed on ids, with its values, by month."""
    write_rollup(value_state(encode_dimensions(requests), ID_ROLLUP), root, ID_ROLLUP)


def scan_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The stored rollup keyed on ids."""
    schema = value_state(encode_dimensions(spark.createDataFrame([], REQUESTS)), ID_ROLLUP).schema
    return store.read_months(spark, root, schema).drop("month")


def scan_rollup(spark: SparkSession, root: str, spec: RollupSpec = STORED_ROLLUP, start=None,
                end=None) -> DataFrame:
    """Stored state of the months overlapping ``[start, end]``, filtered to
    bucket starts in the range (both ends included). Only those months'
    folders are listed and read."""
    months = store.months_between(start, end) if start is not None and end is not None else None
    df = store.read_months(spark, root, state_schema(spark, spec), months)
    if start is not None:
        df = df.where(bucket_range("timestamp", start, end))
    return df.drop("month")


def read_rollup(spark: SparkSession, root: str, spec: RollupSpec = STORED_ROLLUP, start=None,
                end=None) -> DataFrame:
    """Finalized rollup rows read back from the store, one per key.

    Every committed version of a month is the output of one aggregation, and
    a key's bucket lies in exactly one month, so stored rows are already
    merged by key; reading needs no second shuffle.
    """
    return finalize(scan_rollup(spark, root, spec, start, end), spec)


def month_bounds(month: int) -> tuple[datetime, datetime]:
    y, m = divmod(month, 100)
    start = datetime(y, m, 1, tzinfo=timezone.utc)
    end = datetime(y + (m == 12), 1 if m == 12 else m + 1, 1, tzinfo=timezone.utc)
    return start, end


def rebuild_rollup_month(requests: DataFrame, root: str, month: int,
                         spec: RollupSpec = STORED_ROLLUP, start=None, end=None) -> list[int]:
    """Recompute one month of stored state from the request table and commit
    it as that month's new version; other months are not touched.

    With ``start`` and ``end`` (excluded) only the buckets of that period are
    recomputed. The month's other buckets are taken over as they are stored, also
    those whose requests are gone.

    The predicate is on the raw timestamp, so Parquet skips the row groups of
    other times (and stored request tables prune by folder).
    """
    spark = requests.sparkSession
    low, high = month_bounds(month)
    kept = None
    if start is not None and store.current_month_paths(spark, root, [month]):
        low, high = max(low, floor_to(to_utc(start), spec.grain)), min(high, ceil_to(to_utc(end), spec.grain))
        stored = store.read_months(spark, root, state_schema(spark, spec), [month]).drop("month")
        kept = stored.where((F.col("timestamp") < F.lit(low)) | (F.col("timestamp") >= F.lit(high)))
    rows = requests.where((F.col("timestamp") >= F.lit(low)) & (F.col("timestamp") < F.lit(high)))
    state = rollup_state(rows, spec)
    return write_rollup(state if kept is None else kept.unionByName(state), root, spec, months=[month])
