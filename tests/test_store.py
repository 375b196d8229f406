import os

import pytest
from pyspark.sql import functions as F

from perfscope.operators.rollups import BASE_ROLLUP, rollup_state
from perfscope.plans import ingest, materialize
from perfscope.sources import store
from perfscope.sources.tables import read_table


def test_append_batch_is_written_once(spark, scratch):
    df = spark.range(10).withColumn("month", F.lit(202604))
    root = f"{scratch}/t"
    assert store.append_batch(df, root, "b1", partition_by=("month",))
    assert not store.append_batch(df, root, "b1", partition_by=("month",))
    assert store.append_batch(df, root, "b2", partition_by=("month",))
    assert store.read_appended(spark, root).count() == 20
    assert sorted(os.listdir(root)) == ["_staging", "batch_id=b1", "batch_id=b2"]


def test_months_are_versioned_and_read_selectively(spark, scratch, sf0001):
    req = read_table(spark, sf0001, "requests")
    root = f"{scratch}/rollup"
    materialize.materialize_rollup(req, root)
    before = {m: sorted(os.listdir(f"{root}/month={m}/version=1")) for m in (202604, 202605)}
    assert sorted(os.listdir(root)) == ["_staging", "month=202604", "month=202605"]
    materialize.rebuild_rollup_month(req, root, 202604)
    assert sorted(os.listdir(f"{root}/month=202604")) == ["version=1", "version=2"]
    assert sorted(os.listdir(f"{root}/month=202605")) == ["version=1"]
    assert sorted(os.listdir(f"{root}/month=202605/version=1")) == before[202605]
    paths = store.current_month_paths(spark, root, [202605])
    assert paths == [f"{root}/month=202605/version=1"]
    # a rebuild replaces and never doubles
    merged = materialize.read_rollup(spark, root)
    assert merged.agg(F.sum("request_count")).first()[0] == req.count()


def test_scan_reads_only_overlapping_months(spark, scratch, sf0001):
    req = read_table(spark, sf0001, "requests")
    root = f"{scratch}/rollup"
    materialize.materialize_rollup(req, root)
    assert store.months_between("2026-04-30 22:00:00", "2026-05-01 02:00:00") == [202604, 202605]
    assert store.months_between("2026-04-29 00:00:00", "2026-04-30 02:00:00") == [202604]
    scan = materialize.scan_rollup(spark, root, start="2026-04-29 00:00:00", end="2026-04-29 23:59:55")
    files = scan.inputFiles()
    assert files and all("month=202604" in f for f in files)
    state = rollup_state(req, BASE_ROLLUP).where(
        (F.col("timestamp") >= "2026-04-29 00:00:00") & (F.col("timestamp") <= "2026-04-29 23:59:55"))
    assert scan.count() == state.count()


def test_questions_about_one_host_open_few_request_files(spark, scratch, sf0001):
    hour = read_table(spark, sf0001, "requests").withColumn("timestamp", F.lit("2026-04-30 10:00:00").cast("timestamp"))
    requests = hour.withColumn("schema", F.lit("https")).repartition(8)
    overlapping = {}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these rows would fit into one file
    try:
        for clustered in (False, True):
            root = f"{scratch}/{clustered}"
            ingest.write_requests(requests, root, "b", clustered=clustered)
            files = (store.read_appended(spark, root, ingest.STORED_REQUESTS).groupBy(F.input_file_name())
                     .agg(F.min("hostname").alias("low"), F.max("hostname").alias("high"), F.count("*").alias("n")).collect())
            assert len(files) > 4 and sum(f.n for f in files) == requests.count()
            hosts = [r.hostname for r in requests.select("hostname").distinct().collect()]
            overlapping[clustered] = sum(f.low <= host <= f.high for host in hosts for f in files) / len(hosts) / len(files)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert overlapping[False] > 0.9 and overlapping[True] < 0.35


def test_a_failed_commit_stops_the_job(spark, scratch, monkeypatch):
    monkeypatch.setattr(store.FileSystem, "rename", lambda self, source, target: False)
    with pytest.raises(OSError):
        store.append_batch(spark.range(3), f"{scratch}/t", "b1")


def test_a_new_checkpoint_is_another_stream(spark, scratch):
    first = store.stream_identity(spark, f"{scratch}/a")
    assert store.stream_identity(spark, f"{scratch}/a") == first != store.stream_identity(spark, f"{scratch}/b")
