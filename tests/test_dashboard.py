"""Every panel of a dashboard refresh equals its own query, and the series share a scan."""

from perfscope import jobs
from perfscope.plans import dashboard, series, top
from perfscope.sources.tables import read_table
from tests.reference import rows_equal

START, END = "2026-05-01 09:00:00", "2026-05-01 12:00:00"


def test_panels_equal_their_own_queries(spark, sf001):
    requests, dictionary = (read_table(spark, sf001, t) for t in ("requests", "dictionary_entries"))
    found = {}
    for panel, t, key, metric, value in dashboard.refresh(requests, dictionary, END).collect():
        found.setdefault(panel, []).append((t, key, metric, value))
    for panel in ("rps", "request_time", "cpu", "memory", "traffic", "errors"):
        table = getattr(series, f"series_{panel}")(requests, START, END, 60)
        key = "status" if panel == "errors" else None
        want = [(r.t, str(r[key]) if key else "", c, float(r[c])) for r in table.collect() for c in table.columns if c not in ("t", key)]
        ok, a, b = rows_equal(found[panel], want)
        assert ok, (panel, a, b)
    slow = top.top_slow_scripts(requests, START, END).collect()
    assert {key for _, key, _, _ in found["slow_scripts"]} == {r.script_name for r in slow}
    assert {key for _, key, _, _ in found["schemas"]} == {r.value for r in jobs.list_schemas(spark, sf001).collect()}


def test_all_series_read_the_requests_once(spark, sf001):
    joint = series.all_series(read_table(spark, sf001, "requests"), START, END, 60)
    assert joint._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
