"""Rollups kept current as requests stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perfscope.operators.rollups import RollupSpec, finalize, merge_state, rollup_state
from perfscope.plans.materialize import state_schema
from perfscope.sources import store


def _process(spec: RollupSpec, root: str, stream: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        store.append_batch(rollup_state(batch, spec), root, f"{stream}-{batch_id}",
                           sort_within=("timestamp", *spec.keys))
    return run


def start_rollup(requests: DataFrame, spec: RollupSpec, root: str, checkpoint: str,
                 trigger: dict | None = None):
    """Each micro-batch appends the partial rollup state of its own rows.

    Late and out-of-order rows join their bucket when the store is merged,
    so no watermark is needed and nothing is dropped.
    """
    stream = store.stream_identity(requests.sparkSession, checkpoint)
    writer = (requests.writeStream.foreachBatch(_process(spec, root, stream))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
    return writer.start()


def read_rollup(spark: SparkSession, root: str, spec: RollupSpec) -> DataFrame:
    """The streamed rollup: all partial rows merged by key, then finalized."""
    state = store.read_appended(spark, root)
    if state is None:
        state = spark.createDataFrame([], state_schema(spark, spec))
    return finalize(merge_state(state.drop("batch_id"), spec), spec)
