"""Request tags as columns, and which tag names are worth promoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.operators.rollups import promote

PLATFORM_TAGS = {"os": "OS", "device": "Device", "browser": "Browser"}


def promote_tags(requests: DataFrame, tags: dict[str, str] | None = None,
                 hashed: bool = False) -> DataFrame:
    """Every request column plus one column per chosen tag (default OS,
    Device, Browser): the first value of that exact name, or ''."""
    return promote(requests, tuple((tags or PLATFORM_TAGS).items()), hashed)


def tag_name_counts(requests: DataFrame) -> DataFrame:
    """Per tag name: rows carrying it, its occurrences and its distinct values.

    A row counts once per name even when it carries the name twice; the
    distinct count is planned as a partial aggregate on (name, value) first,
    so a name present on every row is split by its values across tasks.
    """
    elems = requests.select(F.posexplode("tags").alias("pos", "tag"), F.col("tags.name").alias("names"))
    first = F.array_position(F.col("names"), F.col("tag.name")) == F.col("pos") + 1
    return (elems.groupBy(F.col("tag.name").alias("name"))
            .agg(F.count(F.when(first, F.lit(1))).alias("requests"),
                 F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct(F.col("tag.value")).alias("distinct_values")))
