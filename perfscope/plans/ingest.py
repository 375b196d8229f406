"""Whole-batch ingest: packets in; rejects, new dictionary entries and
request rows out, each stored exactly once per batch.

Order of writes: rejects, then dictionary entries, then requests, so that
every stored request id already has its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.functions.columns import month_key, time_bucket
from perfscope.operators.dictionary import build_dictionary, encode_dimensions, new_dictionary_entries
from perfscope.operators.normalize import normalize_requests
from perfscope.operators.rollups import ID_ROLLUP, PLATFORM_ROLLUP, rollup_state, value_state
from perfscope.schemas import DICTIONARY, REQUEST_COLUMNS, REQUESTS, STORED_REQUESTS, WIRE_COLUMNS
from perfscope.sources import store
from perfscope.sources.packets import decode_with_errors, packet_reason

# Clustering of request files: scheme, hour, host, server, script.
REQUEST_SORT = ("schema", "hour", "hostname", "server_name", "script_name")


def table_roots(store_root: str) -> dict[str, str]:
    names = ("decoded", "rejects", "dictionary", "requests", "base_rollup", "platform_rollup")
    return {n: f"{store_root.rstrip('/')}/{n}" for n in names}


def stored_dictionary(spark, store_root: str, before_batch=None) -> DataFrame | None:
    """Entries this store has written, optionally only those of other batches."""
    d = store.read_appended(spark, table_roots(store_root)["dictionary"], DICTIONARY)
    if d is None:
        return None
    if before_batch is not None:
        d = d.where(F.col("batch_id") != F.lit(str(before_batch)))
    return d.select("column_name", "value", "id")


def accept_batch(packets: DataFrame, known_dictionary: DataFrame, store_root: str, batch_id: str | int) -> DataFrame:
    """Decode and validate a batch; store its rejects and new dictionary entries
    and return its request rows, whose names are all stored by then.

    The decoded batch is written once (the only Python step) and read back,
    which cuts the lineage so that rejects, dictionary and requests do not
    decode again.
    """
    spark = packets.sparkSession
    roots = table_roots(store_root)
    decoded = decode_with_errors(packets).withColumn("reason", packet_reason())
    kept = decoded.select(*WIRE_COLUMNS, "reason",
                          F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"))
    store.append_batch(kept, roots["decoded"], batch_id)
    staged = (spark.read.option("basePath", roots["decoded"])
              .parquet(f"{roots['decoded']}/batch_id={batch_id}"))

    rejects = staged.where(F.col("reason").isNotNull()).select("payload", "received_at", "reason")
    store.append_batch(rejects, roots["rejects"], batch_id)

    decodable = staged.where(F.col("reason").isNull() | (F.col("reason") != "decode_error"))
    known = known_dictionary.select("column_name", "value")
    earlier = stored_dictionary(spark, store_root, before_batch=batch_id)
    if earlier is not None:
        known = known.unionByName(earlier.select("column_name", "value"))
    entries = new_dictionary_entries(build_dictionary(decodable.select(*WIRE_COLUMNS)), known)
    store.append_batch(entries.select("id", "value", "column_name"), roots["dictionary"], batch_id,
                       partition_by=("column_name",), sort_within=("id",))
    return normalize_requests(staged.where(F.col("reason").isNull()).select(*WIRE_COLUMNS))


def ingest_batch(packets: DataFrame, known_dictionary: DataFrame, store_root: str,
                 batch_id: str | int | None = None, keep_rollups: bool = False) -> dict:
    """Decode, validate, normalize and store one batch of packets.

    ``keep_rollups`` also adds the batch's part of the base rollup, keyed on ids,
    and of the platform rollup. Without ``batch_id`` the packets are a new batch;
    a retry passes the id of the batch that it repeats, and stores nothing twice.
    """
    spark = packets.sparkSession
    roots = table_roots(store_root)
    if batch_id is None:
        batch_id = store.new_batch_id()
    requests = accept_batch(packets, known_dictionary, store_root, batch_id)
    write_requests(requests, roots["requests"], batch_id)
    if keep_rollups:
        stored = read_stored_requests(spark, store_root, batch_id)
        append_rollup(value_state(encode_dimensions(stored), ID_ROLLUP), roots["base_rollup"], batch_id)
        append_rollup(rollup_state(stored, PLATFORM_ROLLUP), roots["platform_rollup"], batch_id)
    return {"batch_id": str(batch_id), **roots}


def append_rollup(state: DataFrame, root: str, batch_id) -> bool:
    """Append rollup rows as one batch by month. Rows of a key may lie in several
    batches; readers merge them."""
    return store.append_batch(state.withColumn("month", month_key("timestamp")), root, batch_id,
                              partition_by=("month",), sort_within=("timestamp",))


def with_month(requests: DataFrame) -> DataFrame:
    """Request rows with their month key and the hour used to cluster files."""
    return (requests.withColumn("month", month_key("timestamp"))
            .withColumn("hour", time_bucket("timestamp", 3600)))


def read_stored_requests(spark, store_root: str, batch_id=None) -> DataFrame:
    """Stored request rows (all batches, or one), without the layout columns."""
    root = table_roots(store_root)["requests"]
    df = store.read_appended(spark, root, STORED_REQUESTS)
    if df is None:
        return spark.createDataFrame([], REQUESTS)
    if batch_id is not None:
        df = df.where(F.col("batch_id") == F.lit(str(batch_id)))
    return df.select(*REQUEST_COLUMNS)


def read_stored_rejects(spark, store_root: str) -> DataFrame | None:
    return store.read_appended(spark, table_roots(store_root)["rejects"])


def read_stored_dictionary(spark, store_root: str) -> DataFrame:
    d = store.read_appended(spark, table_roots(store_root)["dictionary"], DICTIONARY)
    if d is None:
        return spark.createDataFrame([], DICTIONARY).select("column_name", "value", "id")
    return d.select("column_name", "value", "id")


def write_requests(requests: DataFrame, root: str, batch_id, clustered: bool = False) -> bool:
    """Append request rows as one batch, partitioned by month and sorted by
    scheme, hour, host, server and script within files.

    ``clustered`` sorts across files as well, so that a question about one host or
    script opens few of them. It pays for large batches; upkeep does the same for
    small ones when it merges them. The timestamp divides the rows of a busy script.
    """
    return store.append_batch(with_month(requests), root, batch_id, partition_by=("month",), sort_within=REQUEST_SORT,
                              spread_by=("month", *REQUEST_SORT, "timestamp") if clustered else ())


def write_dictionary(entries: DataFrame, root: str, batch_id) -> bool:
    """Append dictionary entries as one batch, partitioned by source column
    and ordered by id."""
    return store.append_batch(entries.select("id", "value", "column_name"), root, batch_id,
                              partition_by=("column_name",), sort_within=("id",))
