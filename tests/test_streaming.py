import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from perfscope import jobs
from perfscope.operators.rollups import BASE_ROLLUP, rollup
from perfscope.schemas import REQUESTS
from perfscope.sources import store
from perfscope.sources.tables import read_table
from perfscope.streaming import rollups as stream_rollups
from tests.reference import rows_equal


def _write_part(df, path):
    pq.write_table(df.toArrow(), path)


def test_stream_rollup_equals_batch_across_restart_and_replay(spark, scratch, sf0001):
    req = read_table(spark, sf0001, "requests")
    # three files out of time order: the latest rows first
    cut1, cut2 = "2026-04-29 12:00:00", "2026-05-01 12:00:00"
    parts = [req.where(F.col("timestamp") >= cut2),
             req.where(F.col("timestamp") < cut1),
             req.where((F.col("timestamp") >= cut1) & (F.col("timestamp") < cut2))]
    landing = f"{scratch}/landing"
    import os
    os.makedirs(landing)
    _write_part(parts[0], f"{landing}/p0.parquet")
    _write_part(parts[1], f"{landing}/p1.parquet")
    root, ck = f"{scratch}/state", f"{scratch}/ck"

    def run():
        stream = spark.readStream.schema(REQUESTS).option("maxFilesPerTrigger", 1).parquet(landing)
        q = stream_rollups.start_rollup(stream, BASE_ROLLUP, root, ck, {"availableNow": True})
        q.awaitTermination()

    run()
    assert len([d for d in os.listdir(root) if d.startswith("batch_id=")]) == 2
    _write_part(parts[2], f"{landing}/p2.parquet")
    run()  # restart from the checkpoint: only the new file is processed
    batches = sorted(d for d in os.listdir(root) if d.startswith("batch_id="))
    assert [b.rsplit("-", 1)[1] for b in batches] == ["0", "1", "2"]
    # a replayed micro-batch rewrites nothing
    stream = store.stream_identity(spark, ck)
    assert not store.append_batch(parts[0], root, f"{stream}-0")
    got = stream_rollups.read_rollup(spark, root, BASE_ROLLUP).collect()
    want = rollup(req, BASE_ROLLUP).collect()
    ok, a, b = rows_equal(got, want)
    assert ok, (a, b)


def test_stream_ingest_survives_restart_and_replay(spark, scratch, sf0001):
    import os

    from perfscope.operators.dictionary import build_dictionary, new_dictionary_entries
    from perfscope.operators.normalize import normalize_requests
    from perfscope.plans import ingest
    from perfscope.sources.packets import decode_packets, read_packets
    from perfscope.sources.tables import table_path
    from perfscope.streaming import ingest as stream_ingest

    packets = read_packets(spark, table_path(sf0001, "packets"))
    known = read_table(spark, sf0001, "dictionary_entries")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    cut = "2026-04-30 12:00:00"
    _write_part(packets.where(F.col("received_at") >= cut), f"{landing}/p0.parquet")
    root, ck = f"{scratch}/store", f"{scratch}/ck"

    def run():
        stream = read_packets(spark, landing, streaming=True, max_files_per_trigger=1)
        q = stream_ingest.start_ingest(stream, known, root, ck, {"availableNow": True})
        q.awaitTermination()

    run()
    _write_part(packets.where(F.col("received_at") < cut), f"{landing}/p1.parquet")
    run()
    counts = stream_ingest.read_ingest_counts(spark, root).collect()
    assert sorted(r.batch_id for r in counts) == [0, 1]
    # replaying batch 0 stores nothing new
    first = spark.read.parquet(f"{landing}/p0.parquet")
    ingest.ingest_batch(first, known, root, batch_id=f"{store.stream_identity(spark, ck)}-0")

    stored = ingest.read_stored_requests(spark, root).collect()
    expected = normalize_requests(decode_packets(packets)).collect()
    ok, a, b = rows_equal(stored, expected)
    assert ok, (a, b)
    assert sum(r.processed for r in counts) == len(expected)
    entries = ingest.read_stored_dictionary(spark, root)
    assert entries.count() == entries.select("column_name", "value").distinct().count()
    want = new_dictionary_entries(build_dictionary(decode_packets(packets)), known)
    assert entries.count() == want.count()


@pytest.mark.parametrize("job, stored", [("stream_ingest_packets", "requests"),
                                         ("stream_ingest_counts", "ingest_counts"),
                                         ("stream_base_rollup", "state"),
                                         ("stream_dictionary", "entries"),
                                         ("stream_tag_rollup", "state")])
def test_small_files_share_a_micro_batch(spark, scratch, sf0001, job, stored):
    for table in ("packets", "requests", "wire_records", "dictionary_entries"):
        read_table(spark, sf0001, table).repartition(3).write.parquet(f"{scratch}/tables/{table}.parquet")
    getattr(jobs, job)(spark, f"{scratch}/tables", f"{scratch}/store")
    assert len(store.FileSystem(spark, scratch).list_dirs(f"{scratch}/store/{stored}")) == 2  # a batch and the staging folder
