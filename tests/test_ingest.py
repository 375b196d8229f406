from pyspark.sql import functions as F

from perfscope.operators.dictionary import build_dictionary, new_dictionary_entries
from perfscope.operators.normalize import normalize_requests
from perfscope.plans import ingest
from perfscope.sources import store
from perfscope.sources.packets import decode_packets, decode_with_errors, packet_rejects, read_packets
from perfscope.sources.tables import read_table, table_path
from tests.reference import rows_equal


def test_batch_ingest_stores_each_table_once(spark, scratch, sf0001):
    packets = read_packets(spark, table_path(sf0001, "packets"))
    known = read_table(spark, sf0001, "dictionary_entries")
    info = ingest.ingest_batch(packets, known, scratch)
    ingest.ingest_batch(packets, known, scratch, batch_id=info["batch_id"])  # a retry

    stored = ingest.read_stored_requests(spark, scratch).collect()
    expected = normalize_requests(decode_packets(packets)).collect()
    ok, a, b = rows_equal(stored, expected)
    assert ok, (a, b)

    rejects = store.read_appended(spark, ingest.table_roots(scratch)["rejects"])
    got = {r.reason: r.n for r in rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = {r.reason: r.packets for r in packet_rejects(decode_with_errors(packets)).collect()}
    assert got == want
    assert rejects.where(F.col("payload").isNull()).count() == 0

    entries = ingest.read_stored_dictionary(spark, scratch)
    want_entries = new_dictionary_entries(build_dictionary(decode_packets(packets)), known)
    ok, a, b = rows_equal(entries.collect(), want_entries.select("column_name", "value", "id").collect())
    assert ok, (a, b)
    # month partitions of the stored requests
    months = store.read_appended(spark, ingest.table_roots(scratch)["requests"]).select("month").distinct()
    assert sorted(r[0] for r in months.collect()) == [202604, 202605]


def test_read_packets_rejects_other_columns(spark, scratch):
    path = f"{scratch}/bad"
    spark.range(3).withColumnRenamed("id", "payload").write.parquet(path)
    try:
        read_packets(spark, path)
    except ValueError:
        return
    raise AssertionError("a file with other columns must fail")


def test_every_batch_is_stored(spark, scratch, sf0001):
    packets = read_packets(spark, table_path(sf0001, "packets"))
    known = read_table(spark, sf0001, "dictionary_entries")
    want = normalize_requests(decode_packets(packets)).count()
    early = F.col("received_at") < "2026-04-30 12:00:00"
    for half in (packets.where(early), packets.where(~early)):  # two parts of one file
        ingest.ingest_batch(half, known, scratch)
    assert ingest.read_stored_requests(spark, scratch).count() == want
    in_memory = spark.createDataFrame(packets.limit(40).collect(), packets.schema)
    more = normalize_requests(decode_packets(in_memory)).count()
    for _ in range(2):
        ingest.ingest_batch(in_memory, known, scratch)
    assert ingest.read_stored_requests(spark, scratch).count() == want + 2 * more


def test_batches_without_accepted_packets_or_new_strings(spark, scratch, sf0001):
    packets = read_packets(spark, table_path(sf0001, "packets"))
    known = read_table(spark, sf0001, "dictionary_entries")
    broken = spark.createDataFrame([(b"\xff\xff", None)], packets.schema)  # made up: no valid packet
    ingest.ingest_batch(broken, known, scratch)
    assert ingest.read_stored_requests(spark, scratch).count() == 0
    every = build_dictionary(decode_packets(packets))
    for _ in range(2):
        ingest.ingest_batch(packets, every, scratch)
    assert ingest.read_stored_dictionary(spark, scratch).count() == 0
    assert ingest.read_stored_requests(spark, scratch).count() == 2 * normalize_requests(decode_packets(packets)).count()
