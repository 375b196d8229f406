"""The string dictionary: 64-bit ids of every host, server, script, scheme and
tag string seen on the wire, grouped by the column they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.functions.columns import dimension_id

# Source columns of dictionary entries, as stored.
DICTIONARY_COLUMNS = ("Schema", "Hostname", "ServerName", "ScriptName", "Dictionary")


def build_dictionary(wire: DataFrame) -> DataFrame:
    """One row per distinct (column_name, value) carried by the wire records.

    Each packet contributes its scheme (absent counts as ''), host, server
    and script, and every string of its ``dictionary``. A string used in two
    columns gives two rows. ``distinct`` aggregates partially on every map
    task, so the shuffle carries each string about once per task.
    """
    def entry(name: str, value):
        return F.struct(F.lit(name).alias("column_name"), value.alias("value"))

    fixed = F.array(
        entry("Schema", F.coalesce(F.col("schema"), F.lit(""))),
        entry("Hostname", F.col("hostname")),
        entry("ServerName", F.col("server_name")),
        entry("ScriptName", F.col("script_name")))
    strings = F.transform(F.col("dictionary"), lambda v: entry("Dictionary", v))
    entries = wire.select(F.explode(F.concat(fixed, strings)).alias("e"))
    distinct = entries.select("e.column_name", "e.value").distinct()
    return distinct.withColumn("id", dimension_id("value"))


def new_dictionary_entries(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Entries of ``batch`` whose (column_name, value) is not stored in ``known``.

    A value stored under another column does not count. The anti join is
    left to the optimizer: adaptive execution broadcasts the stored side only
    when it turns out small.
    """
    stored = known.select("column_name", "value")
    return batch.join(stored, ["column_name", "value"], "left_anti").select("column_name", "value", "id")


def dedupe_dictionary(dictionary: DataFrame) -> DataFrame:
    """One row per (column_name, id); the greatest value in byte order wins."""
    return (dictionary.groupBy("column_name", "id").agg(F.max("value").alias("value"))
            .select("column_name", "id", "value"))


def names_by_id(dictionary: DataFrame) -> DataFrame:
    """Lookup table with exactly one row per id, keyed by this library's id.

    Ids are recomputed from the stored values, so a dictionary written with
    another 64-bit hash still resolves, and repeated rows cannot multiply a
    join.
    """
    return (dictionary.select(dimension_id("value").alias("id"), "value")
            .groupBy("id").agg(F.max("value").alias("name")))


def lookup_names(df: DataFrame, names: DataFrame, id_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = the name of ``id_col``, or '' when the id is unknown.

    ``names`` must hold one row per id (see :func:`names_by_id`), so the
    left join never changes the row count.
    """
    lookup = names.select(F.col("id").alias(id_col), F.col("name").alias(out_col))
    joined = df.join(lookup, id_col, "left")
    return joined.withColumn(out_col, F.coalesce(F.col(out_col), F.lit("")))


def script_names(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each distinct script name of the requests and its dictionary name ('' on a miss)."""
    scripts = requests.select("script_name").distinct().withColumn("script_name_id", dimension_id("script_name"))
    return lookup_names(scripts, names_by_id(dictionary), "script_name_id", "name").select("script_name", "name")


def list_values(dictionary: DataFrame, column_name: str, keep_empty: bool = True) -> DataFrame:
    """Distinct values stored under one source column, for filter drop-downs."""
    rows = dictionary.where(F.col("column_name") == column_name)
    if not keep_empty:
        rows = rows.where(F.col("value") != "")
    return rows.select("value").distinct()


def list_schemas(dictionary: DataFrame) -> DataFrame:
    return list_values(dictionary, "Schema", keep_empty=False)


def list_server_names(dictionary: DataFrame) -> DataFrame:
    return list_values(dictionary, "ServerName")


def list_hostnames(dictionary: DataFrame) -> DataFrame:
    return list_values(dictionary, "Hostname")


def dictionary_row_counts(dictionary: DataFrame) -> DataFrame:
    """Stored rows per source column, duplicates included."""
    return dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("rows"))


def encode_dimensions(requests: DataFrame) -> DataFrame:
    """Replace host, server and script names by their 64-bit ids."""
    others = [c for c in requests.columns if c not in ("hostname", "server_name", "script_name")]
    return requests.select(
        dimension_id("hostname").alias("hostname_id"),
        dimension_id("server_name").alias("server_name_id"),
        dimension_id("script_name").alias("script_name_id"),
        *others)
