"""Dictionary entries emitted the first time they appear on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfscope.operators.dictionary import build_dictionary, new_dictionary_entries
from perfscope.schemas import DICTIONARY
from perfscope.sources import store


def _process(known: DataFrame, root: str, stream: str):
    def run(batch: DataFrame, number: int) -> None:
        batch_id = f"{stream}-{number}"
        spark = batch.sparkSession
        if batch.isEmpty() or store.batch_committed(spark, root, batch_id):
            return
        seen = known.select("column_name", "value")
        earlier = store.read_appended(spark, root, DICTIONARY)
        if earlier is not None:
            # Only other batches: a replay must not find its own output.
            earlier = earlier.where(F.col("batch_id") != batch_id)
            seen = seen.unionByName(earlier.select("column_name", "value"))
        entries = new_dictionary_entries(build_dictionary(batch), seen)
        store.append_batch(entries.select("id", "value", "column_name"), root, batch_id,
                           sort_within=("column_name", "id"))
    return run


def start_dictionary(wire: DataFrame, known: DataFrame, root: str, checkpoint: str,
                     trigger: dict | None = None):
    """Emit each (column, value) not stored before, once over the stream's life.

    The state is the table of emitted entries itself, so it needs no expiry
    and survives restarts with the checkpoint.
    """
    stream = store.stream_identity(wire.sparkSession, checkpoint)
    writer = (wire.writeStream.foreachBatch(_process(known, root, stream))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
    return writer.start()


def read_emitted(spark: SparkSession, root: str) -> DataFrame:
    df = store.read_appended(spark, root, DICTIONARY)
    if df is None:
        return spark.createDataFrame([], DICTIONARY).select("column_name", "value", "id")
    return df.select("column_name", "value", "id")
