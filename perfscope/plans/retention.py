"""Changes to stored history: retiring a month, and repairing a period from
captured packets.

Both end with one visible replacement in the store of requests, so readers find
either the old rows or the new ones. Everything before that step can be repeated,
and a run that stopped is simply started again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfscope.functions.quantiles import with_sketch_quantiles
from perfscope.operators.rollups import PLATFORM_ROLLUP, STORED_ROLLUP, merge_state, rollup_state
from perfscope.plans import ingest, materialize
from perfscope.plans.timerange import to_utc
from perfscope.schemas import REQUEST_COLUMNS, REQUESTS, STORED_REQUESTS
from perfscope.sources import store


def month_requests(spark: SparkSession, requests_root: str, month: int) -> tuple[DataFrame, list[str]]:
    """Stored requests of one month, and the folders that hold them."""
    folders = list(store.partition_files(spark, requests_root).get(f"month={month}", {}))
    if not folders:
        return spark.createDataFrame([], REQUESTS), []
    rows = spark.read.schema(STORED_REQUESTS).parquet(*[f"{requests_root}/{f}" for f in folders])
    return rows.select(*REQUEST_COLUMNS), folders


def retire_month(spark: SparkSession, requests_root: str, rollup_root: str, platform_root: str, month: int,
                 grain: int = 3600) -> bool:
    """Thin the base rollup of ``month`` out to ``grain`` seconds and take its raw
    requests out of the store.

    The platform rollup of the month, which cannot be built later, is stored
    first. All-time reports from the rollups stay the same. Returns False,
    changing nothing, when the month has no requests (any more).
    """
    requests, folders = month_requests(spark, requests_root, month)
    if not folders:
        return False
    materialize.write_rollup(rollup_state(requests, PLATFORM_ROLLUP), platform_root, PLATFORM_ROLLUP, months=[month])
    state = store.read_months(spark, rollup_root, materialize.state_schema(spark, STORED_ROLLUP), [month])
    coarse = with_sketch_quantiles(merge_state(state, STORED_ROLLUP, grain),
                                   {f"{m}_sketch": f"{m}_quantiles" for m in STORED_ROLLUP.qmeasures})
    materialize.write_rollup(coarse, rollup_root, months=[month])
    store.replace_partitions(spark, requests_root, {}, folders)
    return True


def repair_period(packets: DataFrame, known_dictionary: DataFrame, store_root: str, rollup_root: str, start, end,
                  batch_id: str) -> None:
    """Replace the stored requests from ``start`` (included) to ``end`` by those in
    the captured packets of that time, and rebuild the rollup of the period.

    A packet delivered twice (equal payload and arrival) counts once. Requests
    outside the period stay as they are. ``batch_id`` names the capture and
    period: a repeated run decodes and rejects nothing twice.
    """
    spark = packets.sparkSession
    start, end = to_utc(start), to_utc(end)

    def inside(column: str):
        return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))

    captured = packets.where(inside("received_at")).dropDuplicates(["payload", "received_at"])
    fresh = ingest.accept_batch(captured, known_dictionary, store_root, batch_id)
    root = ingest.table_roots(store_root)["requests"]
    months = store.months_between(start, end - timedelta(microseconds=1))
    writers, retired = {}, []
    for month in months:
        stored, folders = month_requests(spark, root, month)
        low, high = materialize.month_bounds(month)
        new = fresh.where((F.col("timestamp") >= F.lit(low)) & (F.col("timestamp") < F.lit(high)))
        rows = stored.where(~inside("timestamp")).unionByName(new)

        def write(target: str, rows=rows) -> None:
            (ingest.with_month(rows).drop("month").sortWithinPartitions(*ingest.REQUEST_SORT).write.parquet(target))

        writers[f"month={month}"] = write
        retired += folders
    store.replace_partitions(spark, root, writers, retired)
    for month in months:
        materialize.rebuild_rollup_month(month_requests(spark, root, month)[0], rollup_root, month, start=start, end=end)
