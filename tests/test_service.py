"""The service stream: stopped between any two stores, it loses and doubles nothing."""

import pytest
from pyspark.sql import functions as F

from perfscope import jobs
from perfscope.operators.dictionary import build_dictionary, new_dictionary_entries
from perfscope.operators.normalize import normalize_requests
from perfscope.plans import reports
from perfscope.sources.packets import decode_packets, read_packets
from perfscope.sources.tables import read_table, table_path
from perfscope.streaming import dictionary as stream_dictionary
from tests.reference import rows_equal


def same(a, b):
    ok, x, y = rows_equal(a.collect(), b.collect())
    assert ok, (x, y)


def test_service_report_equals_the_batch_report(spark, sf0001):
    requests = normalize_requests(decode_packets(read_packets(spark, table_path(sf0001, "packets"))))
    same(jobs.stream_packets_to_reports(spark, sf0001), reports.report_by_script(requests))


def test_stream_dictionary_emits_each_entry_once(spark, sf0001, scratch):
    wire, known = (read_table(spark, sf0001, t) for t in ("wire_records", "dictionary_entries"))
    want = new_dictionary_entries(build_dictionary(wire), known)
    for half in range(2):
        wire.where(F.pmod(F.xxhash64("received_at"), F.lit(2)) == half).coalesce(1).write.mode("append").parquet(f"{scratch}/wire")
        stream = spark.readStream.schema(wire.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/wire")
        stream_dictionary.start_dictionary(stream, known, f"{scratch}/entries", f"{scratch}/checkpoint",
                                           {"availableNow": True}).awaitTermination()
    same(stream_dictionary.read_emitted(spark, f"{scratch}/entries"), want)


def test_reports_by_id_match_those_by_name(spark, sf0001):
    requests, dictionary = (read_table(spark, sf0001, t) for t in ("requests", "dictionary_entries"))
    known = {r.value for r in dictionary.collect()}
    names = ("hostname", "server_name", "script_name")
    want = [tuple("" if c in names and v is not None and v not in known else v for c, v in r.asDict().items())
            for r in reports.report_all_dimension_subsets(requests).collect()]
    ok, a, b = rows_equal(jobs.reports_from_rollup(spark, sf0001).collect(), want)
    assert ok, (a, b)


def test_slow_scripts_from_the_rollup_match_those_from_requests(spark, sf0001):
    ok, a, b = rows_equal(jobs.top_slow_scripts_from_rollup(spark, sf0001).collect(), jobs.top_slow_scripts(spark, sf0001).collect())
    assert ok, (a, b)
