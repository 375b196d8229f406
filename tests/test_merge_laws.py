"""Rollup laws: merging the rollups of any split equals the rollup of the whole,
and reports do not change when computed from stored or compacted state."""

from pyspark.sql import functions as F

from perfscope.operators.rollups import BASE_ROLLUP, compact_rollup, finalize, merge_state, rollup, rollup_state
from perfscope.plans import reports, series, top
from perfscope.sources.tables import read_table
from tests.reference import rows_equal


def test_merge_of_split_equals_whole(spark, sf0001):
    req = read_table(spark, sf0001, "requests")
    parts = [req.where(F.col("request_count") % 2 == 0), req.where(F.col("request_count") % 2 == 1)]
    state = rollup_state(parts[0], BASE_ROLLUP).unionByName(rollup_state(parts[1], BASE_ROLLUP))
    got = finalize(merge_state(state, BASE_ROLLUP), BASE_ROLLUP).collect()
    ok, a, b = rows_equal(got, rollup(req, BASE_ROLLUP).collect())
    assert ok, (a, b)


def test_reports_from_state_and_compacted_state_match_raw(spark, sf0001):
    req = read_table(spark, sf0001, "requests")
    state = rollup_state(req, BASE_ROLLUP)
    hourly = compact_rollup(state, BASE_ROLLUP, 3600)
    for build in (reports.report_by_script, reports.report_by_hostname_server):
        raw = build(req).collect()
        for source in (state, hourly):
            ok, a, b = rows_equal(build(source, from_state=True).collect(), raw)
            assert ok, (build.__name__, a, b)


def test_dashboard_from_state_matches_raw(spark, sf0001):
    req = read_table(spark, sf0001, "requests")
    state = rollup_state(req, BASE_ROLLUP)
    start, end = "2026-04-29 00:00:00", "2026-05-02 00:00:00"
    for fn in (series.series_rps, series.series_request_time, series.series_errors, series.series_traffic):
        ok, a, b = rows_equal(fn(state, start, end, 3600, from_state=True).collect(),
                              fn(req, start, end, 3600).collect())
        assert ok, (fn.__name__, a, b)
    ok, a, b = rows_equal(top.top_slow_scripts(state, start, end, from_state=True).collect(),
                          top.top_slow_scripts(req, start, end).collect())
    assert ok, (a, b)
