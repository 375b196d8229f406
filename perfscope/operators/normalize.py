"""From decoded wire records to stored request rows.

Everything here is one projection of higher-order array functions
(``transform``, ``aggregate``, ``slice``, ``array_sort``), so normalization
runs in the JVM without a shuffle.

Wire records carry tags as 0-based indexes into the packet's ``dictionary``
strings; timers are parallel arrays, and the flat timer tag pairs are cut into
one list per timer by ``timer_tag_count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfscope.functions.columns import narrow_status
from perfscope.schemas import REQUEST_COLUMNS, TAGS

REJECT_REASONS = ("bad_dictionary_index", "bad_timer_tag_count", "bad_timer_hit_count")


def _empty_tags() -> Column:
    return F.array().cast(TAGS)


def _out_of_range(arr: str) -> Column:
    size = F.size("dictionary")
    return F.exists(F.col(arr), lambda i: (i < 0) | (i >= size))


def reject_reason() -> Column:
    """Why a wire record cannot be normalized, or NULL when it can.

    The first failing check wins: an index outside the dictionary in a pair
    list of matching lengths, timer tag counts that overrun the timer pairs,
    and a hit-count array whose length differs from the timer count.
    """
    tags_match = F.size("tag_name") == F.size("tag_value")
    timers_match = F.size("timer_tag_name") == F.size("timer_tag_value")
    bad_index = ((tags_match & (_out_of_range("tag_name") | _out_of_range("tag_value")))
                 | (timers_match & (_out_of_range("timer_tag_name") | _out_of_range("timer_tag_value"))))
    count_sum = F.aggregate("timer_tag_count", F.lit(0).cast("long"), lambda acc, c: acc + c)
    bad_count = timers_match & (count_sum > F.size("timer_tag_name"))
    bad_hits = F.size("timer_hit_count") != F.size("timer_tag_count")
    return (F.when(bad_index, F.lit(REJECT_REASONS[0]))
            .when(bad_count, F.lit(REJECT_REASONS[1]))
            .when(bad_hits, F.lit(REJECT_REASONS[2])))


def _pairs(names: str, values: str, start: Column, n: Column) -> Column:
    """``n`` resolved pairs from ``start`` on, with their position, which keeps
    equal names stable."""
    d = F.col("dictionary")
    return F.transform(F.slice(names, start + 1, n), lambda name, i: F.struct(
        F.get(d, name.cast("int")).alias("name"),
        i.alias("position"),
        F.get(d, F.get(F.col(values), start + i).cast("int")).alias("value")))


def _sorted(pairs: Column) -> Column:
    """Sort by name in byte order, then wire position; drop the position."""
    return F.transform(F.array_sort(pairs), lambda p: F.struct(
        p["name"].alias("name"), p["value"].alias("value")))


def resolve_tags(compat: bool = False) -> Column:
    """Request tags as sorted (name, value) strings.

    Pair arrays of unequal length give no tags. With ``compat=True`` a packet
    with more pairs than strings also loses its tags, as older collectors did.
    """
    usable = F.size("tag_name") == F.size("tag_value")
    if compat:
        usable = usable & (F.size("tag_name") <= F.size("dictionary"))
    pairs = _pairs("tag_name", "tag_value", F.lit(0), F.size("tag_name"))
    return F.when(usable, _sorted(pairs)).otherwise(_empty_tags())


def split_timer_tags(compat: bool = False) -> Column:
    """The request's timers, with metric arrays aligned and tags cut per timer.

    Timer ``j`` takes the ``timer_tag_count[j]`` pairs after the sum of the
    earlier counts. A value, utime or stime array whose length is not the
    timer count gives 0 for every timer. ``compat=True`` swaps timer utime
    and stime and applies the pair-count rule of :func:`resolve_tags`.
    """
    counts = F.col("timer_tag_count")
    n = F.size(counts)
    # Where the pairs of each timer start; the last element is where they end.
    bounds = F.aggregate(counts, F.array(F.lit(0)), lambda found, c: F.concat(
        found, F.array(F.element_at(found, -1) + c.cast("int"))))
    usable = F.size("timer_tag_name") == F.size("timer_tag_value")
    if compat:
        usable = usable & (F.size("timer_tag_name") <= F.size("dictionary"))

    def aligned(arr: str, j: Column) -> Column:
        return F.when(F.size(arr) == n, F.get(F.col(arr), j)).otherwise(F.lit(0.0).cast("float"))

    def timer(start: Column, j: Column) -> Column:
        pairs = _pairs("timer_tag_name", "timer_tag_value", start, F.get(counts, j).cast("int"))
        tags = F.when(usable, _sorted(pairs)).otherwise(_empty_tags())
        utime, stime = aligned("timer_ru_utime", j), aligned("timer_ru_stime", j)
        if compat:
            utime, stime = stime, utime
        return F.struct(
            F.get(F.col("timer_hit_count"), j).alias("hit_count"),
            aligned("timer_value", j).alias("value"),
            utime.alias("utime"),
            stime.alias("stime"),
            tags.alias("tags"))

    return F.transform(F.slice(bounds, 1, n), timer)


def with_reject_reason(wire: DataFrame) -> DataFrame:
    return wire.withColumn("reject_reason", reject_reason())


def accepted(wire: DataFrame) -> DataFrame:
    """Wire records that pass every normalization check."""
    return wire.where(reject_reason().isNull())


def normalize_columns(compat: bool = False) -> list[Column]:
    """The projection from a wire record to a request row."""
    return [
        F.col("hostname"),
        F.coalesce(F.col("schema"), F.lit("")).alias("schema"),
        narrow_status("status").alias("status"),
        F.col("server_name"),
        F.col("script_name"),
        F.col("request_count"),
        F.col("request_time"),
        F.col("document_size"),
        F.col("memory_peak"),
        F.coalesce(F.col("memory_footprint"), F.lit(0).cast("long")).alias("memory_footprint"),
        F.col("ru_utime").alias("utime"),
        F.col("ru_stime").alias("stime"),
        resolve_tags(compat).alias("tags"),
        split_timer_tags(compat).alias("timers"),
        F.date_trunc("second", F.col("received_at")).alias("timestamp"),
    ]


def normalize_requests(wire: DataFrame, compat: bool = False) -> DataFrame:
    """Request rows for every wire record that normalization accepts.

    Absent optionals become 0 or '', the status keeps its low 16 bits as a
    signed number, and the arrival time is truncated to the second.
    """
    out = accepted(wire).select(*normalize_columns(compat))
    return out.select(*REQUEST_COLUMNS)


def wire_rejects(wire: DataFrame) -> DataFrame:
    """Count of wire records that cannot be normalized, by reason."""
    return (wire.select(reject_reason().alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))
