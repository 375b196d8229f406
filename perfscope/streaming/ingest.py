"""Continuous ingest of packets, about once a second."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perfscope.plans import ingest
from perfscope.sources import store

COUNTS = T.StructType([T.StructField("micro_batch", T.LongType()), T.StructField("processed", T.LongType())])


def counts_root(store_root: str) -> str:
    return f"{store_root.rstrip('/')}/ingest_counts"


def _process(known_dictionary: DataFrame, store_root: str, stream: str):
    def run(batch: DataFrame, number: int) -> None:
        batch_id = f"{stream}-{number}"
        if batch.isEmpty():
            return
        ingest.ingest_batch(batch, known_dictionary, store_root, batch_id=batch_id)
        if store.batch_committed(batch.sparkSession, counts_root(store_root), batch_id):
            return
        stored = ingest.read_stored_requests(batch.sparkSession, store_root, batch_id)
        counts = stored.agg(F.count(F.lit(1)).alias("processed")).select(
            F.lit(number).cast("long").alias("micro_batch"), "processed")
        store.append_batch(counts, counts_root(store_root), batch_id)
    return run


def start_ingest(packets: DataFrame, known_dictionary: DataFrame, store_root: str,
                 checkpoint: str, trigger: dict | None = None):
    """Start the ingest stream; returns the running ``StreamingQuery``.

    ``trigger`` defaults to one micro-batch per second; tests and catch-up
    runs pass ``{"availableNow": True}``. Each batch stores rejects, new
    dictionary entries (before the requests) and requests by month, plus the
    count of requests it stored.
    """
    stream = store.stream_identity(packets.sparkSession, checkpoint)
    writer = (packets.writeStream.foreachBatch(_process(known_dictionary, store_root, stream))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
    return writer.start()


def read_ingest_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Requests stored by each processed micro-batch."""
    df = store.read_appended(spark, counts_root(store_root), COUNTS)
    if df is None:
        df = spark.createDataFrame([], COUNTS)
    return df.select(F.col("micro_batch").alias("batch_id"), "processed")
