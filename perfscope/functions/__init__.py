"""Column expressions shared by the jobs. All of them run inside the JVM."""

from perfscope.functions.columns import (
    dimension_id,
    month_key,
    narrow_status,
    quantile_columns,
    ratio,
    readable_size,
    series_bucket,
    series_scale,
    tag_value,
    time_bucket,
)
from perfscope.functions.quantiles import (
    QUANTILES,
    SKETCH_K,
    exact_quantiles,
    merge_sketches,
    quantile_sketch,
    sketch_quantiles,
)

__all__ = [
    "QUANTILES", "SKETCH_K", "dimension_id", "exact_quantiles", "merge_sketches",
    "month_key", "narrow_status", "quantile_columns", "quantile_sketch", "ratio",
    "readable_size", "series_bucket", "series_scale", "sketch_quantiles", "tag_value",
    "time_bucket",
]
