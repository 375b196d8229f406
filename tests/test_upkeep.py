"""Upkeep, retention and repair of stored tables: readers see the same rows before
and after, and a run that stopped halfway changes nothing."""

import pytest
from pyspark.sql import functions as F

from perfscope import jobs
from perfscope.operators.normalize import normalize_requests
from perfscope.operators.rollups import BASE_ROLLUP, exact, finalize, merge_values, rollup, value_state
from perfscope.plans import ingest, materialize, retention, upkeep
from perfscope.schemas import DICTIONARY
from perfscope.sources import store
from perfscope.sources.packets import decode_packets, read_packets
from perfscope.sources.tables import read_table, table_path
from tests.reference import rows_equal


def halves(table, column):
    even = F.pmod(F.xxhash64(column), F.lit(2)) == 0
    return [table.where(even), table.where(~even)]


def same(a, b):
    ok, x, y = rows_equal(a.collect(), b.collect())
    assert ok, (x, y)


@pytest.fixture()
def stores(spark, scratch, sf0001):
    for i, part in enumerate(halves(read_table(spark, sf0001, "requests"), "document_size")):
        ingest.write_requests(part, f"{scratch}/requests", i)
        ingest.append_rollup(value_state(part, BASE_ROLLUP), f"{scratch}/rollup", i)
    for i in range(2):
        ingest.write_dictionary(read_table(spark, sf0001, "dictionary_entries"), f"{scratch}/dictionary", i)
    return {"requests": upkeep.requests_table(f"{scratch}/requests"),
            "rollup": upkeep.rollup_table(spark, f"{scratch}/rollup", BASE_ROLLUP),
            "dictionary": upkeep.dictionary_table(f"{scratch}/dictionary")}


def test_upkeep_changes_no_row_that_readers_see(spark, sf0001, scratch, stores):
    requests = read_table(spark, sf0001, "requests")
    report = {(r.table_name, r.partition): r for r in upkeep.maintain(spark, stores).collect()}
    same(ingest.read_stored_requests(spark, scratch), requests)
    assert all(r.files_after == 1 < r.files_before for r in report.values())
    assert all(r.request_count == requests.where(F.date_format("timestamp", "yyyyMM") == month).count()
               for (table, month), r in report.items() if table != "dictionary")
    spec = exact(BASE_ROLLUP)
    rows = store.read_appended(spark, f"{scratch}/rollup", stores["rollup"].schema)
    assert rows.count() == rows.select(*spec.group_columns).distinct().count()
    same(finalize(merge_values(rows, spec, 5), spec), rollup(requests, spec))
    entries = store.read_appended(spark, f"{scratch}/dictionary", DICTIONARY)
    assert entries.count() == entries.select("column_name", "id").distinct().count()
    assert upkeep.merge_files(spark, stores["requests"]) == upkeep.merge_files(spark, stores["rollup"]) == []


def test_a_stopped_upkeep_leaves_the_old_files(spark, scratch, stores, monkeypatch):
    before = sorted(store.live_folders(spark, f"{scratch}/requests"))

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, "_commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            upkeep.merge_files(spark, stores["requests"])
    assert sorted(store.live_folders(spark, f"{scratch}/requests")) == before
    assert upkeep.merge_files(spark, stores["requests"]) == ["month=202604", "month=202605"]


def test_two_replacements_of_one_state_do_not_double_rows(spark, scratch, stores):
    root, number = f"{scratch}/requests", store.read_appended(spark, f"{scratch}/requests").count()
    old = store.live_folders(spark, root)

    def other_run_first(target):
        store.replace_partitions(spark, root, {}, [])
        spark.range(1).write.parquet(target)

    with pytest.raises(RuntimeError):
        store.replace_partitions(spark, root, {"month=202604": other_run_first}, old)
    assert store.read_appended(spark, root, stores["requests"].schema).count() == number


def test_a_retired_month_keeps_its_reports(spark, sf0001, scratch, stores):
    requests = read_table(spark, sf0001, "requests")
    materialize.materialize_rollup(requests, f"{scratch}/months")
    arguments = (spark, f"{scratch}/requests", f"{scratch}/months", f"{scratch}/platform", 202604)
    assert retention.retire_month(*arguments)
    april = F.col("timestamp") < "2026-05-01"
    same(ingest.read_stored_requests(spark, scratch), requests.where(~april))
    found = materialize.read_rollup(spark, f"{scratch}/months")
    for part, grain in ((april, 3600), (~april, 5)):
        spec = exact(BASE_ROLLUP)
        same(found.where(part), finalize(merge_values(value_state(requests.where(part), spec), spec, grain), spec))
    assert not retention.retire_month(*arguments)


def test_a_repaired_period_holds_what_was_captured(spark, sf0001, scratch, stores):
    packets = read_packets(spark, table_path(sf0001, "packets"))
    requests, known = (read_table(spark, sf0001, t) for t in ("requests", "dictionary_entries"))
    start, end = "2026-04-30 12:00:00", "2026-05-01 12:00:00"
    inside = (F.col("timestamp") >= start) & (F.col("timestamp") < end)
    captured = packets.where((F.col("received_at") >= start) & (F.col("received_at") < end)).distinct()
    want = requests.where(~inside).unionByName(normalize_requests(decode_packets(captured)))
    for _ in range(2):  # a repeated run changes nothing
        retention.repair_period(packets.unionByName(packets), known, scratch, f"{scratch}/months", start, end, "one")
        same(ingest.read_stored_requests(spark, scratch), want)
        rebuilt = materialize.read_rollup(spark, f"{scratch}/months")
        assert rebuilt.agg(F.sum("request_count")).first()[0] == want.count()


def test_a_repair_rebuilds_the_rollup_of_its_period_only(spark, sf0001, scratch, stores):
    packets = read_packets(spark, table_path(sf0001, "packets"))
    requests, known = (read_table(spark, sf0001, t) for t in ("requests", "dictionary_entries"))
    start, end = "2026-04-30 12:00:02", "2026-05-01 12:00:00"
    materialize.materialize_rollup(requests, f"{scratch}/months")
    retention.repair_period(packets, known, scratch, f"{scratch}/months", start, end, "one")
    same(materialize.read_rollup(spark, f"{scratch}/months"), rollup(ingest.read_stored_requests(spark, scratch), exact(BASE_ROLLUP)))

    # April's requests go, and its rollup is all that is left of them.
    retention.retire_month(spark, f"{scratch}/requests", f"{scratch}/months", f"{scratch}/platform", 202604)
    earlier = F.col("timestamp") < "2026-04-30 12:00:00"
    before = materialize.read_rollup(spark, f"{scratch}/months").where(earlier)
    retention.repair_period(packets, known, scratch, f"{scratch}/months", "2026-04-30 12:00:00", end, "two")
    assert before.count() > 0
    same(materialize.read_rollup(spark, f"{scratch}/months").where(earlier), before)


def test_running_the_ingest_job_again_stores_nothing(spark, sf0001, scratch):
    counts = []
    for _ in range(2):
        jobs.ingest_packets_batch(spark, sf0001, scratch)
        roots = ingest.table_roots(scratch)
        counts.append([store.read_appended(spark, roots[t]).count() for t in ("requests", "rejects", "dictionary")])
    assert counts[0] == counts[1] and all(counts[0])
