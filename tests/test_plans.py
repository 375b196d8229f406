"""Physical plans: pushed filters, pruned columns and one Python step."""

from perfscope.plans import reports, series
from perfscope.sources.packets import decode_with_errors, read_packets
from perfscope.sources.tables import read_table, table_path


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_range_is_pushed_to_the_scan(spark, sf0001):
    req = read_table(spark, sf0001, "requests")
    plan = _plan(series.series_rps(req, "2026-04-30 21:00:00", "2026-05-01 03:00:00", 60, {"schema": "https"}))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan
    assert "EqualTo(schema,https)" in plan


def test_reports_read_only_their_columns(spark, sf0001):
    plan = _plan(reports.report_by_script(read_table(spark, sf0001, "requests")))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "script_name" in schema and "request_time" in schema
    for unused in ("tags", "timers", "hostname", "memory_peak"):
        assert unused not in schema


def test_decoding_is_the_only_python_step(spark, sf0001):
    df = decode_with_errors(read_packets(spark, table_path(sf0001, "packets")))
    plan = _plan(df)
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
