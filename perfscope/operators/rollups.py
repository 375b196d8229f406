"""Mergeable time rollups of the request table.

A rollup row holds, for its keys and time bucket, the row count and for each
measure a total, a maximum and quantile state. Totals add, maxima take the
maximum and sketches merge, so the rollup of any split of the requests merges
into the rollup of the whole; readers always aggregate again.

The same three steps serve every rollup, report and time series:

``rollup_state``  raw requests -> state (one partial aggregate per map task,
                  one shuffle on the keys)
``merge_state``   state -> state at the same or a coarser grain
``finalize``      state -> quantile arrays
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfscope.functions.columns import dimension_id, tag_value, time_bucket
from perfscope.functions.quantiles import (
    QUANTILES,
    SKETCH_K,
    exact_quantiles,
    merge_sketches,
    quantile_sketch,
    with_sketch_quantiles,
)
from perfscope.operators.group_quantiles import with_exact_quantiles

MEASURES = ("request_time", "document_size", "memory_peak", "memory_footprint", "utime", "stime")
FLOAT_MEASURES = frozenset({"request_time", "utime", "stime"})


@dataclass(frozen=True)
class RollupSpec:
    """What a rollup groups by and keeps.

    keys:       grouping columns of the request table, after tag promotion
    grain:      bucket width in seconds, or None for one all-time bucket
    tags:       (column, tag name) pairs promoted to key columns first
    hashed:     promote tags as 64-bit ids instead of strings
    measures:   measures that get a total and a maximum
    quantile_measures: measures that get quantiles (default: all measures)
    method:     'sketch' (mergeable KLL state), 'exact' (``percentile``) or
                'both', for stored rows that are read as they are and merged
    """

    keys: tuple[str, ...]
    grain: int | None = 5
    tags: tuple[tuple[str, str], ...] = ()
    hashed: bool = False
    measures: tuple[str, ...] = MEASURES
    quantile_measures: tuple[str, ...] | None = None
    method: str = "sketch"
    k: int = SKETCH_K
    quantiles: tuple[float, ...] = field(default=QUANTILES)

    @property
    def qmeasures(self) -> tuple[str, ...]:
        return self.measures if self.quantile_measures is None else self.quantile_measures

    @property
    def group_columns(self) -> list[str]:
        return list(self.keys) + (["timestamp"] if self.grain else [])


BASE_ROLLUP = RollupSpec(keys=("schema", "status", "hostname", "server_name", "script_name"), grain=5)
# The same keyed on 64-bit ids, so that no name is stored, shuffled or compared.
ID_ROLLUP = replace(BASE_ROLLUP, keys=("schema", "status", "hostname_id", "server_name_id", "script_name_id"))
# Stored rows keep exact quantiles for reading and sketches for merging.
STORED_ROLLUP = replace(BASE_ROLLUP, method="both")
# Tag rollups group the whole fleet, so a hot tag combination is not bounded
# by one host's traffic: they keep sketch state, and groups that outgrow it are
# counted by value. The minute rollup uses the default k; coarser grains 1024.
COARSE_K = 1024
PLATFORM_ROLLUP = RollupSpec(
    keys=("status", "os", "device", "browser"), grain=60,
    tags=(("os", "OS"), ("device", "Device"), ("browser", "Browser")))


def exact(spec: RollupSpec) -> RollupSpec:
    """The same rollup with exact, finalized quantiles instead of sketch state.

    Suited to fine grains keyed by host, where a group is bounded by what one
    host can serve within one bucket.
    """
    return replace(spec, method="exact")


def tag_rollup_spec(tags: dict[str, str], grain: int, hashed: bool = False,
                    keys: tuple[str, ...] = (), k: int = COARSE_K) -> RollupSpec:
    """The general tag rollup: any tags (column -> tag name), any grain."""
    return RollupSpec(keys=tuple(keys) + tuple(tags), grain=grain,
                      tags=tuple(tags.items()), hashed=hashed, k=k)


def promote(df: DataFrame, tags: tuple[tuple[str, str], ...] | dict[str, str],
            hashed: bool = False) -> DataFrame:
    """Add one column per chosen tag: the first value of that exact name, or ''."""
    items = tags.items() if isinstance(tags, dict) else tags
    cols = {}
    for column, name in items:
        v = tag_value("tags", name)
        cols[column] = dimension_id(v) if hashed else v
    return df.withColumns(cols) if cols else df


def prepare(requests: DataFrame, spec: RollupSpec) -> DataFrame:
    """Promote tags, bucket time and keep only the columns the rollup reads."""
    df = promote(requests, spec.tags, spec.hashed)
    needed = list(spec.keys) + list(dict.fromkeys(spec.measures + spec.qmeasures))
    if spec.grain:
        df = df.withColumn("timestamp", time_bucket("timestamp", spec.grain))
    return df.select(*spec.group_columns, *[c for c in needed if c not in spec.keys])


def _total(m: str) -> Column:
    c = F.col(m).cast("double") if m in FLOAT_MEASURES else F.col(m).cast("long")
    return F.sum(c).alias(f"{m}_total")


def rollup_state(requests: DataFrame, spec: RollupSpec) -> DataFrame:
    """Aggregate raw requests into rollup rows.

    With ``method='sketch'`` quantile columns are ``<m>_sketch`` binary state;
    with ``method='exact'`` they are final ``<m>_quantiles`` arrays, and
    ``method='both'`` keeps the two.
    """
    df = prepare(requests, spec)
    aggs = [F.count(F.lit(1)).alias("request_count")]
    for m in spec.measures:
        aggs += [_total(m), F.max(m).alias(f"{m}_max")]
    for m in spec.qmeasures:
        if spec.method != "sketch":
            aggs.append(exact_quantiles(m, spec.quantiles).alias(f"{m}_quantiles"))
        if spec.method != "exact":
            aggs.append(quantile_sketch(m, spec.k).alias(f"{m}_sketch"))
    return df.groupBy(*spec.group_columns).agg(*aggs)


def value_state(requests: DataFrame, spec: RollupSpec) -> DataFrame:
    """Rollup rows that keep the measured values themselves, as ``values``.

    Exact at any coarser grain, and cheap where groups are small: suited to fine
    grains keyed by host, whose groups are bounded by what one host serves
    within a bucket. Other rollups keep sketches.
    """
    aggs = [F.count(F.lit(1)).alias("request_count")]
    for m in spec.measures:
        aggs += [_total(m), F.max(m).alias(f"{m}_max")]
    values = F.collect_list(F.struct(*spec.qmeasures)).alias("values")
    return prepare(requests, spec).groupBy(*spec.group_columns).agg(*aggs, values)


def collapse_values(state: DataFrame, spec: RollupSpec) -> DataFrame:
    """One row of :func:`value_state` for each key and bucket."""
    aggs = [F.sum("request_count").cast("long").alias("request_count")]
    for m in spec.measures:
        aggs += [F.sum(f"{m}_total").alias(f"{m}_total"), F.max(f"{m}_max").alias(f"{m}_max")]
    return state.groupBy(*spec.group_columns).agg(*aggs, F.flatten(F.collect_list("values")).alias("values"))


def merge_values(state: DataFrame, spec: RollupSpec, grain: int | None = None) -> DataFrame:
    """Merge rows of :func:`value_state` by the keys of ``spec`` into buckets of
    ``grain`` seconds (None: all time).

    Returns rollup state with the quantiles that ``spec.method`` asks for: exact
    arrays, or sketches, which stay small for groups of any size.
    """
    bucket = [time_bucket("timestamp", grain).alias("timestamp")] if grain else []
    sums = [c for m in spec.measures for c in (f"{m}_total", f"{m}_max")]
    rows = state.select(*spec.keys, *bucket, "request_count", *sums, F.posexplode("values").alias("place", "v"))

    def once(column: str) -> Column:
        return F.when(F.col("place") == 0, F.col(column))

    aggs = [F.sum(once("request_count")).cast("long").alias("request_count")]
    for m in spec.measures:
        aggs += [F.sum(once(f"{m}_total")).alias(f"{m}_total"), F.max(once(f"{m}_max")).alias(f"{m}_max")]
    for m in spec.qmeasures:
        aggs.append(exact_quantiles(F.col("v")[m], spec.quantiles).alias(f"{m}_quantiles") if spec.method == "exact"
                    else quantile_sketch(F.col("v")[m], spec.k).alias(f"{m}_sketch"))
    return rows.groupBy(*spec.keys, *(["timestamp"] if grain else [])).agg(*aggs)


def merge_state(state: DataFrame, spec: RollupSpec, grain: int | None = None) -> DataFrame:
    """Merge rollup rows with equal keys, optionally into coarser buckets. Rows that
    keep their values (see :func:`value_state`) merge to sketches.

    ``grain`` must be a multiple of the stored grain (or None for all time
    when ``spec.grain`` is None). Totals add, maxima take the maximum, sketches
    merge; the result is again rollup state.
    """
    target = grain if grain is not None else spec.grain
    if "values" in state.columns:
        return merge_values(state, spec, target)
    df = state
    if target and "timestamp" in state.columns and target != spec.grain:
        df = df.withColumn("timestamp", time_bucket("timestamp", target))
    groups = list(spec.keys) + (["timestamp"] if target else [])
    aggs = [F.sum("request_count").cast("long").alias("request_count")]
    for m in spec.measures:
        aggs += [F.sum(f"{m}_total").alias(f"{m}_total"), F.max(f"{m}_max").alias(f"{m}_max")]
    for m in spec.qmeasures:
        aggs.append(merge_sketches(f"{m}_sketch", spec.k).alias(f"{m}_sketch"))
    return df.groupBy(*groups).agg(*aggs)


def finalize(state: DataFrame, spec: RollupSpec) -> DataFrame:
    """Turn sketch state into ``<m>_quantiles`` arrays, in the rollup's column
    order. Arrays that the state has already stay as they are."""
    sketches = {f"{m}_sketch": f"{m}_quantiles" for m in spec.qmeasures if f"{m}_quantiles" not in state.columns}
    if sketches:
        state = with_sketch_quantiles(state, sketches, spec.quantiles, spec.k)
    cols = [F.col(c) for c in spec.keys]
    if "timestamp" in state.columns:
        cols.append(F.col("timestamp"))
    cols.append(F.col("request_count"))
    for m in spec.measures:
        cols += [F.col(f"{m}_total"), F.col(f"{m}_max")]
        if m in spec.qmeasures:
            cols.append(_quantile_col(state, m, spec))
    for m in spec.qmeasures:
        if m not in spec.measures:
            cols.append(_quantile_col(state, m, spec))
    return state.select(*cols)


def _quantile_col(state: DataFrame, m: str, spec: RollupSpec) -> Column:
    return F.col(f"{m}_quantiles")


def rollup(requests: DataFrame, spec: RollupSpec) -> DataFrame:
    """Finalized rollup of raw requests: keys, bucket, counts, totals, maxima,
    and quantiles that are exact at every group size."""
    found = finalize(rollup_state(requests, spec), spec)
    return found if spec.method != "sketch" else with_exact_large_groups(found, requests, spec)


def with_exact_large_groups(found: DataFrame, requests: DataFrame, spec: RollupSpec) -> DataFrame:
    """A finalized rollup of ``requests`` with the quantiles of groups that a
    sketch has compacted computed from the requests."""
    return with_exact_quantiles(found, prepare(requests, spec), spec.group_columns,
                                {m: f"{m}_quantiles" for m in spec.qmeasures}, spec.k, spec.quantiles)


def compact_rollup(state: DataFrame, spec: RollupSpec, grain: int | None = None) -> DataFrame:
    """Merge stored rollup rows with equal keys, optionally to a multiple of the
    grain. Reports computed from the result do not change."""
    return merge_state(state, spec, grain)


def rollup_totals(requests: DataFrame, keys: tuple[str, ...], grain: int | None) -> DataFrame:
    """Additive part of a rollup: row count and the six measure totals."""
    spec = RollupSpec(keys=keys, grain=grain, quantile_measures=())
    df = prepare(requests, spec)
    aggs = [F.count(F.lit(1)).alias("request_count")] + [_total(m) for m in MEASURES]
    return df.groupBy(*spec.group_columns).agg(*aggs)


def rollup_max(requests: DataFrame, keys: tuple[str, ...], grain: int | None) -> DataFrame:
    """Maximum part of a rollup: the six measure maxima."""
    spec = RollupSpec(keys=keys, grain=grain, quantile_measures=())
    df = prepare(requests, spec)
    return df.groupBy(*spec.group_columns).agg(*[F.max(m).alias(f"{m}_max") for m in MEASURES])


def rollup_quantiles(requests: DataFrame, keys: tuple[str, ...], grain: int | None = None,
                     k: int = SKETCH_K) -> DataFrame:
    """Quantile part of a rollup as mergeable sketch state, one per measure."""
    spec = RollupSpec(keys=keys, grain=grain, measures=(), quantile_measures=MEASURES, k=k)
    return rollup_state(requests, spec)


def unpivot_quantiles(state: DataFrame, keys: tuple[str, ...], measures=MEASURES,
                      qs=QUANTILES, k: int = SKETCH_K) -> DataFrame:
    """One row per key and measure with that measure's p90, p95, p99."""
    state = with_sketch_quantiles(state, {f"{m}_sketch": f"{m}_q" for m in measures}, qs, k)
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_q").alias("q")) for m in measures])
    rows = state.select(*keys, F.explode(cells).alias("c"))
    return rows.select(*keys, "c.measure", F.get("c.q", 0).alias("p90"),
                       F.get("c.q", 1).alias("p95"), F.get("c.q", 2).alias("p99"))
