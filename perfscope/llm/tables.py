"""Intermediate tables in the shared work folder, and folds by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfscope.session import new_work_dir


# Rows that Spark hands to a Python worker at once. Texts are long: a thousand are
# some megabytes, and their copies on both sides are what a task holds.
TEXTS_AT_ONCE = "1000"


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries now. It does so once
    the JVM of the driver has collected their plans, which may take half an hour."""
    spark.sparkContext._jvm.System.gc()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and every later use sees the same rows.
    """
    spark = df.sparkSession
    small_batches(spark)
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class PassingTables:
    """Saved tables that only some steps of one computation need. They lie in a
    folder of their own, which ``delete`` removes once no later step reads them."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._made = spark, new_work_dir(spark, name), 0

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        small_batches(self._spark)
        self._made += 1
        path = f"{self._folder}/{name}-{self._made}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def delete(self) -> None:
        """Delete the tables, and the shuffle files of the queries that read them."""
        folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        release_shuffles(self._spark)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no name clashes
    with what an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``packed`` has put together, in their old order."""
    return rows.select(*[c if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in columns])


def fold(key: str, folds: int) -> Column:
    """crc32 of the id as decimal text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
