"""One refresh of the request dashboard.

The dashboard shows six series and the slow-script table over the last three
hours, and fills its three filter drop-downs from the dictionary. All six series
come from one scan of the time range and one aggregate by bucket; the slow-script
table groups the same range by script.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfscope.operators.dictionary import list_hostnames, list_schemas, list_server_names
from perfscope.plans import series, top
from perfscope.plans.timerange import to_utc

# Panel -> metric -> column of the joint series table.
SERIES_PANELS = {"rps": {"rps": "rps"}, "traffic": {"traffic": "traffic"},
                 **{name: {"max": f"{name}_max", **{f"p{q}": f"{name}_{q}" for q in (90, 95, 99)}}
                    for name in ("request_time", "cpu", "memory")}}


def _cell(panel: str, key: Column, metric: str, value: Column) -> Column:
    return F.struct(F.lit(panel).alias("panel"), key.cast("string").alias("key"), F.lit(metric).alias("metric"),
                    value.cast("double").alias("value"))


def _rows(table: DataFrame, t: Column, cells: Column) -> DataFrame:
    return (table.select(t.cast("long").alias("t"), F.explode(cells).alias("cell"))
            .select("cell.panel", "t", "cell.key", "cell.metric", "cell.value"))


def refresh(requests: DataFrame, dictionary: DataFrame, end, hours: int = 3, interval: int = 60,
            filters: dict | None = None) -> DataFrame:
    """All panels of one refresh in one long table: panel, t, key, metric, value."""
    end = to_utc(end)
    start = end - timedelta(hours=hours)
    joint = series.all_series(requests, start, end, interval, filters)
    cells = F.array(*[_cell(panel, F.lit(""), metric, F.col(column))
                      for panel, metrics in SERIES_PANELS.items() for metric, column in metrics.items()])
    errors = F.transform("errors", lambda e: _cell("errors", e["status"], "requests", e["requests"]))
    slow = top.top_slow_scripts(requests, start, end, filters)
    metrics = F.array(*[_cell("slow_scripts", F.col("script_name"), c, F.col(c)) for c in slow.columns if c != "script_name"])
    nothing = F.lit(None)
    lists = {"schemas": list_schemas, "server_names": list_server_names, "hostnames": list_hostnames}
    parts = [_rows(joint, F.col("t"), F.concat(cells, errors)), _rows(slow, nothing, metrics)]
    parts += [_rows(values(dictionary), nothing, F.array(_cell(panel, F.col("value"), "", nothing)))
              for panel, values in lists.items()]
    return reduce(DataFrame.unionByName, parts)
