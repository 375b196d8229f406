from pyspark.sql import functions as F

from perfscope.operators import normalize
from perfscope.operators.rollups import promote
from perfscope.plans import reports
from tests.wire_rows import wire_frame, wire_row


def _one(spark, compat=False, **changes):
    df = normalize.normalize_requests(wire_frame(spark, [wire_row(**changes)]), compat=compat)
    rows = df.collect()
    return rows[0] if rows else None


def _tags(row):
    return [(t.name, t.value) for t in row.tags]


def _reason(spark, **changes):
    return wire_frame(spark, [wire_row(**changes)]).select(normalize.reject_reason()).first()[0]


def test_unsorted_tags_are_sorted(spark):
    assert _tags(_one(spark, tag_name=[1, 0], tag_value=[3, 2])) == [("a", "x"), ("b", "y")]


def test_tag_sort_keeps_each_value_beside_its_name(spark):
    row = _one(spark, dictionary=["b name", "c name", "a name", "b value", "c value", "a value"],
               tag_name=[0, 1, 2], tag_value=[3, 4, 5])
    assert _tags(row) == [("a name", "a value"), ("b name", "b value"), ("c name", "c value")]


def test_byte_order_puts_upper_case_first(spark):
    row = _one(spark, dictionary=["os", "OS", "v", "w"], tag_name=[0, 1], tag_value=[2, 3])
    assert _tags(row) == [("OS", "w"), ("os", "v")]


def test_unequal_tag_arrays_keep_the_row(spark):
    assert _tags(_one(spark, tag_name=[0, 1], tag_value=[2])) == []


def test_duplicate_names_keep_wire_order(spark):
    row = _one(spark, tag_name=[0, 0], tag_value=[3, 2])
    assert _tags(row) == [("a", "y"), ("a", "x")]
    df = promote(normalize.normalize_requests(wire_frame(spark, [wire_row(tag_name=[0, 0], tag_value=[3, 2])])),
                 (("a", "a"), ("os", "OS")))
    r = df.first()
    assert (r.a, r.os) == ("y", "")


def test_index_out_of_range_is_rejected(spark):
    assert _one(spark, tag_name=[9], tag_value=[2]) is None
    assert _reason(spark, tag_name=[9], tag_value=[2]) == "bad_dictionary_index"


def test_ragged_timers(spark):
    row = _one(spark, timer_tag_count=[2, 0, 1], timer_hit_count=[1, 2, 3],
               timer_tag_name=[1, 0, 0], timer_tag_value=[3, 2, 3])
    assert [[(t.name, t.value) for t in tm.tags] for tm in row.timers] == [[("a", "x"), ("b", "y")], [], [("a", "y")]]
    assert [tm.hit_count for tm in row.timers] == [1, 2, 3]


def test_more_pairs_than_strings(spark):
    changes = dict(timer_tag_count=[1] * 5, timer_hit_count=[1] * 5, timer_tag_name=[0] * 5, timer_tag_value=[2] * 5)
    assert [[(t.name, t.value) for t in tm.tags] for tm in _one(spark, **changes).timers] == [[("a", "x")]] * 5
    assert [tm.tags for tm in _one(spark, compat=True, **changes).timers] == [[]] * 5


def test_counts_overrun_is_rejected_and_underrun_ignores_rest(spark):
    assert _reason(spark, timer_tag_count=[3], timer_hit_count=[1], timer_tag_name=[0, 1],
                   timer_tag_value=[2, 3]) == "bad_timer_tag_count"
    row = _one(spark, timer_tag_count=[1], timer_hit_count=[1], timer_tag_name=[0, 1], timer_tag_value=[2, 3])
    assert [[(t.name, t.value) for t in tm.tags] for tm in row.timers] == [[("a", "x")]]


def test_short_metric_array_gives_zeros(spark):
    row = _one(spark, timer_tag_count=[0, 0], timer_hit_count=[1, 1], timer_value=[0.5])
    assert [tm.value for tm in row.timers] == [0.0, 0.0]


def test_short_hit_counts_are_rejected(spark):
    assert _reason(spark, timer_tag_count=[0, 0], timer_hit_count=[1]) == "bad_timer_hit_count"


def test_timer_cpu_as_sent_and_swapped_in_compat(spark):
    changes = dict(timer_tag_count=[0], timer_hit_count=[1], timer_ru_utime=[0.25], timer_ru_stime=[0.5])
    t = _one(spark, **changes).timers[0]
    assert (t.utime, t.stime) == (0.25, 0.5)
    t = _one(spark, compat=True, **changes).timers[0]
    assert (t.utime, t.stime) == (0.5, 0.25)


def test_no_timers_and_absent_optionals(spark):
    row = _one(spark, status=None, memory_footprint=None, schema=None)
    assert row.timers == []
    assert (row.status, row.memory_footprint, row.schema) == (0, 0, "")


def test_wide_status_and_arrival_second(spark):
    row = _one(spark, status=40000)
    assert row.status == -25536
    assert row.timestamp.microsecond == 0 and row.timestamp.second == 0


def test_wire_rejects_counts_first_failing_check(spark):
    rows = [wire_row(tag_name=[9], tag_value=[2], timer_tag_count=[0], timer_hit_count=[]),
            wire_row(timer_tag_count=[3], timer_hit_count=[], timer_tag_name=[0], timer_tag_value=[1]),
            wire_row(timer_tag_count=[0], timer_hit_count=[]),
            wire_row()]
    got = {r.reason: r.rows for r in normalize.wire_rejects(wire_frame(spark, rows)).collect()}
    assert got == {"bad_dictionary_index": 1, "bad_timer_tag_count": 1, "bad_timer_hit_count": 1}


def test_sample_client_traffic_reports(spark):
    # Two requests as a sample client sends them; the values are made up.
    strings = ["OS", "Windows", "Device", "Mobile", "Browser", "Chrome", "Linux", "Desktop", "FF",
               "db_connect", "server_1", "mysql", "postgresql"]
    timers = dict(timer_tag_count=[2, 2, 2], timer_hit_count=[1, 1, 1], timer_value=[0.005] * 3,
                  timer_tag_name=[9, 11, 9, 11, 11, 12], timer_tag_value=[10] * 6)
    common = dict(hostname="hostname", server_name="servername", script_name="scriptname", schema="https",
                  request_count=1, request_time=0.145987, document_size=1024, memory_peak=0,
                  memory_footprint=None, ru_utime=0.0, ru_stime=0.0, status=200, dictionary=strings, **timers)
    rows = [wire_row(tag_name=[0, 2, 4], tag_value=[1, 3, 5], **common),
            wire_row(tag_name=[0, 2, 4], tag_value=[6, 7, 8], **common)]
    req = normalize.normalize_requests(wire_frame(spark, rows))
    r = reports.report_by_script(req).first()
    f32 = spark.range(1).select(F.lit(0.145987).cast("float").cast("double")).first()[0]
    assert r.request_count == 2 and r.traffic_total == "2.00 KiB"
    assert r.request_time_avg == r.request_time_max == r.request_time_90 == r.request_time_99 == f32
    by_os = {x.os: x.request_count for x in reports.report_by_os(req).collect()}
    assert by_os == {"Windows": 1, "Linux": 1}
