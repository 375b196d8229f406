"""Scalar column expressions: ids, time buckets, tag lookups and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dimension_id(c: ColumnOrName) -> Column:
    """Stable 64-bit id of a string: equal strings give equal ids everywhere.

    The id needs no coordination between writers, so every batch and every
    executor computes the same key for the same name.
    """
    return F.xxhash64(_col(c))


def time_bucket(ts: ColumnOrName, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket holding ``ts``, counted from the epoch.

    Rounds down, also for timestamps carrying microseconds.
    """
    s = F.unix_seconds(_col(ts).cast("timestamp"))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def month_key(ts: ColumnOrName) -> Column:
    """``yyyymm`` as an int, in the session time zone (UTC)."""
    t = _col(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def narrow_status(status: ColumnOrName) -> Column:
    """Low 16 bits of an unsigned 32-bit status read as signed; absent is 0."""
    s = F.coalesce(_col(status).cast("long"), F.lit(0))
    return (F.pmod(s + 32768, F.lit(65536)) - 32768).cast("smallint")


def tag_value(tags: ColumnOrName, name: str) -> Column:
    """Value of the first tag named exactly ``name``, or ``''`` when absent."""
    first = F.get(F.filter(_col(tags), lambda t: t["name"] == F.lit(name)), 0)
    return F.coalesce(first["value"], F.lit(""))


# Units of a readable byte size, each 1024 times the one before.
SIZE_UNITS = ["B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB"]


def readable_size(bytes_col: ColumnOrName) -> Column:
    """Byte count as text, base 1024 with two decimals: ``2048`` is ``'2.00 KiB'``.

    The unit is the largest power of 1024 not above the value; the mantissa
    is rounded half to even.
    """
    x = _col(bytes_col).cast("double")
    exponent = F.lit(0)
    for k in range(1, len(SIZE_UNITS)):
        exponent = F.when(x >= float(1024 ** k), F.lit(k)).otherwise(exponent)
    units = F.array(*[F.lit(u) for u in SIZE_UNITS])
    mantissa = F.bround(x / F.pow(F.lit(1024.0), exponent), 2)
    return F.format_string("%.2f %s", mantissa, F.get(units, exponent))


def quantile_columns(arr: ColumnOrName, names: list[str]) -> list[Column]:
    """Split a quantile array into one column per name."""
    a = _col(arr)
    return [F.get(a, i).alias(n) for i, n in enumerate(names)]


def series_scale(interval: int, grain: int = 5) -> int:
    """Width of a series bucket: the interval when it is a multiple of the
    rollup grain, else the grain itself (62 s gives 5 s, not 60 s)."""
    return interval if interval % grain == 0 and interval > 0 else grain


def series_bucket(bucket_start: ColumnOrName, scale: int) -> Column:
    """Epoch milliseconds of the series bucket holding a rollup bucket start."""
    s = F.unix_seconds(_col(bucket_start).cast("timestamp"))
    return (F.floor(s / F.lit(scale)) * scale * 1000).cast("long")


def ratio(total: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Floating-point ratio; NULL when the divisor is zero."""
    return F.try_divide(_col(total).cast("double"), _col(divisor).cast("double"))
