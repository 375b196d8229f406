"""All-time reports by host, server, script and platform tags.

Every report merges counts, totals, maxima and request-time sketches over all
time. ``source`` is either raw requests or stored base-rollup state
(``from_state=True``); both reduce to the same state before the names and
formats are applied. Quantile state is a KLL sketch, so a script carrying a
large share of all traffic is reduced to one bounded sketch per map task.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.functions.columns import quantile_columns, ratio, readable_size
from perfscope.functions.quantiles import QUANTILES, merge_sketches, with_sketch_quantiles
from perfscope.operators.dictionary import lookup_names, names_by_id
from perfscope.operators.rollups import (
    MEASURES,
    PLATFORM_ROLLUP,
    RollupSpec,
    merge_state,
    rollup_state,
)

DIMENSIONS = ("hostname", "server_name", "script_name")
REPORT_MEASURES = ("request_time", "utime", "stime", "document_size", "memory_footprint")


def _report_spec(keys) -> RollupSpec:
    return RollupSpec(keys=tuple(keys), grain=None, measures=REPORT_MEASURES,
                      quantile_measures=("request_time",))


def _state(source: DataFrame, keys, from_state: bool, tags=()) -> DataFrame:
    spec = _report_spec(keys)
    if from_state:
        return merge_state(source, spec, None)
    return rollup_state(source, replace(spec, tags=tuple(tags)))


def _basic_columns(state: DataFrame, keys) -> DataFrame:
    q = F.col("request_time_q")
    state = with_sketch_quantiles(state, {"request_time_sketch": "request_time_q"})
    return state.select(
        *keys,
        "request_count",
        ratio("request_time_total", "request_count").alias("request_time_avg"),
        "request_time_max",
        *quantile_columns(q, ["request_time_90", "request_time_95", "request_time_99"]),
        "utime_total",
        "stime_total",
        readable_size("document_size_total").alias("traffic_total"),
        readable_size("memory_footprint_total").alias("memory_footprint_total"),
    )


def report_by(source: DataFrame, keys, from_state: bool = False) -> DataFrame:
    """Performance report per distinct combination of ``keys``.

    request_count counts rows; the average is summed time over summed count;
    byte totals print as readable sizes.
    """
    keys = list(keys)
    return _basic_columns(_state(source, keys, from_state), keys)


def report_by_script(source, from_state=False):
    return report_by(source, ["script_name"], from_state)


def report_by_server(source, from_state=False):
    return report_by(source, ["server_name"], from_state)


def report_by_hostname(source, from_state=False):
    return report_by(source, ["hostname"], from_state)


def report_by_server_script(source, from_state=False):
    return report_by(source, ["server_name", "script_name"], from_state)


def report_by_hostname_script(source, from_state=False):
    return report_by(source, ["hostname", "script_name"], from_state)


def report_by_hostname_server(source, from_state=False):
    return report_by(source, ["hostname", "server_name"], from_state)


def report_by_hostname_server_script(source, from_state=False):
    return report_by(source, ["hostname", "server_name", "script_name"], from_state)


def _dimension_subsets(finest: DataFrame, dimensions, spec: RollupSpec) -> DataFrame:
    """State per host, server and script merged into every non-empty subset of the
    three. Columns outside a row's subset are NULL and ``grouping`` names the
    others, joined by ','."""
    sets = [list(c) for r in (1, 2, 3) for c in combinations(dimensions, r)]
    aggs = [F.sum("request_count").cast("long").alias("request_count")]
    for m in REPORT_MEASURES:
        aggs += [F.sum(f"{m}_total").alias(f"{m}_total"), F.max(f"{m}_max").alias(f"{m}_max")]
    aggs.append(merge_sketches("request_time_sketch", spec.k).alias("request_time_sketch"))
    aggs.append(F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(name)) for d, name in zip(dimensions, DIMENSIONS)])
                .alias("grouping"))
    return _basic_columns(finest.groupingSets(sets, *dimensions).agg(*aggs), ["grouping", *dimensions])


def report_all_dimension_subsets(source: DataFrame, from_state: bool = False) -> DataFrame:
    """The seven host/server/script reports in one pass.

    Requests are reduced once to state at the finest level (host, server,
    script); grouping sets then merge that much smaller state into each
    non-empty subset.
    """
    spec = _report_spec(DIMENSIONS)
    finest = merge_state(source, spec, None) if from_state else rollup_state(source, spec)
    return _dimension_subsets(finest, DIMENSIONS, spec)


def reports_by_id(rollup: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The seven reports from a stored rollup keyed on ids.

    Only ids are grouped and shuffled; names are looked up for the rows of the
    result. An id whose name is not stored shows as '', apart from others.
    """
    ids = [f"{d}_id" for d in DIMENSIONS]
    spec = _report_spec(ids)
    found, names = _dimension_subsets(merge_state(rollup, spec, None), ids, spec), names_by_id(dictionary)
    for i, name in zip(ids, DIMENSIONS):
        found = lookup_names(found, names, i, name).withColumn(name, F.when(F.col(i).isNotNull(), F.col(name)))
    return found.select("grouping", *DIMENSIONS, *[c for c in found.columns if c not in ("grouping", *DIMENSIONS, *ids)])


def script_report_by_id(rollup: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The report by script from a stored rollup keyed on ids."""
    found = lookup_names(report_by(rollup, ["script_name_id"], from_state=True), names_by_id(dictionary),
                         "script_name_id", "script_name")
    return found.select("script_name", *[c for c in found.columns if c not in ("script_name", "script_name_id")])


PLATFORM_TAGS = dict((c, n) for c, n in PLATFORM_ROLLUP.tags)


def platform_report(source: DataFrame, keys, from_state: bool = False) -> DataFrame:
    """Report per platform tag values (OS, Device, Browser).

    Quantiles stay one array and byte totals stay numeric. From raw requests
    the tags are promoted first; stored platform-rollup state already has them.
    """
    keys = list(keys)
    tags = () if from_state else tuple((k, PLATFORM_TAGS[k]) for k in keys)
    st = with_sketch_quantiles(_state(source, keys, from_state, tags),
                               {"request_time_sketch": "request_time_quantiles"})
    return st.select(
        *keys,
        "request_count",
        "request_time_max",
        ratio("request_time_total", "request_count").alias("request_time_avg"),
        "request_time_quantiles",
        "utime_total",
        "stime_total",
        F.col("document_size_total").alias("traffic_total"),
        "memory_footprint_total",
    )


def all_platform_reports(source: DataFrame, from_state: bool = False) -> DataFrame:
    """The four platform reports as one table; ``grouping`` names the tags of a
    row, and the others are NULL."""
    parts = []
    for keys in (["os"], ["device"], ["browser"], ["device", "browser"]):
        report = platform_report(source, keys, from_state)
        tags = [F.col(t) if t in keys else F.lit(None).cast("string").alias(t) for t in PLATFORM_TAGS]
        parts.append(report.select(F.lit(",".join(keys)).alias("grouping"), *tags, *[c for c in report.columns if c not in keys]))
    return reduce(DataFrame.unionByName, parts)


def report_by_os(source, from_state=False):
    return platform_report(source, ["os"], from_state)


def report_by_device(source, from_state=False):
    return platform_report(source, ["device"], from_state)


def report_by_browser(source, from_state=False):
    return platform_report(source, ["browser"], from_state)


def report_by_device_browser(source, from_state=False):
    return platform_report(source, ["device", "browser"], from_state)


def full_measure_report(requests: DataFrame, keys=("script_name",)) -> DataFrame:
    """Per key, total, maximum and p90/p95/p99 of each of the six measures."""
    spec = RollupSpec(keys=tuple(keys), grain=None)
    st = with_sketch_quantiles(rollup_state(requests, spec), {f"{m}_sketch": f"{m}_q" for m in MEASURES})
    cols = [*keys, "request_count"]
    for m in MEASURES:
        cols += [f"{m}_total", f"{m}_max",
                 *quantile_columns(f"{m}_q", [f"{m}_90", f"{m}_95", f"{m}_99"])]
    return st.select(*cols)


def error_counts_by_script(requests: DataFrame, above: int = 400) -> DataFrame:
    """Per script: all requests, those with status above ``above``, and the share."""
    st = requests.groupBy("script_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") > above, F.lit(1))).alias("errors"))
    return st.select("script_name", "requests", "errors",
                     ratio("errors", "requests").alias("error_share"))


def latency_percentiles_hourly(requests: DataFrame) -> DataFrame:
    """Hourly request count and p90, p95, p99 of request time over all traffic."""
    spec = RollupSpec(keys=(), grain=3600, measures=(), quantile_measures=("request_time",))
    st = with_sketch_quantiles(rollup_state(requests, spec), {"request_time_sketch": "q"}, QUANTILES)
    q = F.col("q")
    return st.select("timestamp", "request_count", *quantile_columns(q, ["p90", "p95", "p99"]))
