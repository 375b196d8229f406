"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perfscope.schemas import TABLES

# Bytes of files in one micro-batch of a stream that has to catch up. Every batch has
# a fixed cost, so their number follows the data and not how many files hold it.
BATCH_BYTES = 512 << 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """All times are UTC: month keys and calendar bounds follow the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``tables_dir`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def stream_pattern(tables_dir: str, name: str) -> str:
    """Glob that matches exactly the table's file.

    The file stream source watches a folder; a glob naming one file lets a
    single stored file feed a stream as well.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The same table as a file stream, with its declared schema."""
    use_utc(spark)
    return (spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(stream_pattern(tables_dir, name)))
