"""Upkeep of append tables: few large files instead of many small ones.

Every batch of an ingest or a stream adds files of its own, and a rollup gets
partial rows for keys that it has already. Upkeep rewrites the partitions that
have more files than their size calls for, merges rows where the table has a
key, and replaces the old files in one visible step (see
:mod:`perfscope.sources.store`). What readers see does not change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perfscope.operators.dictionary import dedupe_dictionary
from perfscope.operators.rollups import RollupSpec, collapse_values, merge_state, rollup_state, value_state
from perfscope.plans.ingest import REQUEST_SORT
from perfscope.schemas import DICTIONARY, REQUESTS, STORED_REQUESTS
from perfscope.sources import store

FILE_BYTES = 64 << 20  # one task sorts the rows of a file, several times as large in memory


@dataclass(frozen=True)
class StoredTable:
    """An append table: where it lies, its columns, the one that partitions it,
    the order of rows in files, what merges rows of one key, and what counts
    requests."""

    root: str
    schema: T.StructType
    partition: str
    sort: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame] | None = None
    requests: str | None = None


def requests_table(root: str) -> StoredTable:
    return StoredTable(root, STORED_REQUESTS, "month", REQUEST_SORT, requests="count(1)")


def dictionary_table(root: str) -> StoredTable:
    return StoredTable(root, DICTIONARY, "column_name", ("id",), dedupe_dictionary)


def rollup_table(spark: SparkSession, root: str, spec: RollupSpec, sketches: bool = False) -> StoredTable:
    """A rollup stored with its values, or with sketches."""
    build, merge = (rollup_state, merge_state) if sketches else (value_state, collapse_values)
    columns = {**{f.name: f for f in REQUESTS.fields}, **{k: T.StructField(k, T.LongType()) for k in spec.keys if k.endswith("_id")}}
    schema = build(spark.createDataFrame([], T.StructType(list(columns.values()))), spec).schema
    return StoredTable(root, T.StructType([*schema.fields, T.StructField("month", T.IntegerType())]), "month",
                       ("timestamp", *spec.keys), lambda rows: merge(rows, spec), "sum(request_count)")


def merge_files(spark: SparkSession, table: StoredTable, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite the partitions of ``table`` that have too many files, or rows of
    one key in several batches. Returns the partitions rewritten.

    Each is range-partitioned by the table's order, so its new files hold
    separate ranges and a filter on the leading columns skips most of them.
    """
    present = store.partition_files(spark, table.root)
    plain = T.StructType([f for f in table.schema.fields if f.name != table.partition])
    kind = table.schema[table.partition].dataType
    writers, retired = {}, []
    for partition, folders in present.items():
        sizes = [size for files in folders.values() for size in files]
        wanted = max(1, -(-sum(sizes) // file_bytes))
        if len(sizes) <= wanted and (table.merge is None or len(folders) == 1):
            continue

        def write(target: str, folders=tuple(folders), value=partition.split("=", 1)[1], wanted=wanted) -> None:
            rows = spark.read.schema(plain).parquet(*[f"{table.root}/{f}" for f in folders])
            if table.merge is not None:
                rows = table.merge(rows.withColumn(table.partition, F.lit(value).cast(kind)))
            (rows.select(*plain.names).repartitionByRange(wanted, *table.sort).sortWithinPartitions(*table.sort)
             .write.parquet(target))

        writers[partition] = write
        retired += folders
    if writers:
        store.replace_partitions(spark, table.root, writers, retired)
    return sorted(writers)


def partition_figures(spark: SparkSession, table: StoredTable) -> dict[str, tuple[int, int | None, int]]:
    """Rows, requests and data files of each partition, as readers find them."""
    files = {p.split("=", 1)[1]: sum(map(len, folders.values()))
             for p, folders in store.partition_files(spark, table.root).items()}
    rows = store.read_appended(spark, table.root, table.schema)
    if rows is None:
        return {}
    counts = rows.groupBy(F.col(table.partition).cast("string").alias("p")).agg(
        F.count("*").alias("n"), F.expr(table.requests or "null").cast("long").alias("requests"))
    return {r.p: (r.n, r.requests, files.get(r.p, 0)) for r in counts.collect()}


REPORT = ("table_name string, partition string, rows_before long, rows_after long, request_count long, "
          "files_before long, files_after long")


def maintain(spark: SparkSession, tables: dict[str, StoredTable], file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of all ``tables``; one row for each table and partition says
    what it held before and after."""
    report = []
    for name, table in tables.items():
        before = partition_figures(spark, table)
        merge_files(spark, table, file_bytes)
        for partition, (rows, requests, files) in partition_figures(spark, table).items():
            report.append((name, partition, before[partition][0], rows, requests, before[partition][2], files))
    return spark.createDataFrame(report, REPORT)
