"""Time ranges on bucket starts, turned into predicates on raw timestamps.

A row counts when the start ``b`` of its bucket satisfies ``start <= b <= end``.
For a raw request time that is ``ceil(start) <= ts < floor(end) + grain`` on
the bucket grid, which Parquet can use for row-group skipping.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc(t: datetime | str) -> datetime:
    """Parse ``'YYYY-MM-DD HH:MM:SS'`` (UTC) or normalize a datetime to UTC."""
    if isinstance(t, str):
        t = datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc)


def epoch_micros(t: datetime) -> int:
    d = to_utc(t) - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def from_micros(us: int) -> datetime:
    return EPOCH + timedelta(microseconds=us)


def floor_to(t: datetime, seconds: int) -> datetime:
    step = seconds * 1_000_000
    return from_micros(epoch_micros(t) // step * step)


def ceil_to(t: datetime, seconds: int) -> datetime:
    step = seconds * 1_000_000
    return from_micros(-(-epoch_micros(t) // step) * step)


def raw_range(ts: str, start, end=None, grain: int = 5) -> Column:
    """Predicate on raw timestamps equal to ``start <= bucket(ts) <= end``."""
    cond = F.col(ts) >= F.lit(ceil_to(to_utc(start), grain))
    if end is not None:
        upper = floor_to(to_utc(end), grain) + timedelta(seconds=grain)
        cond = cond & (F.col(ts) < F.lit(upper))
    return cond


def bucket_range(ts: str, start, end=None) -> Column:
    """Predicate on stored bucket starts: ``start <= ts <= end`` (end included)."""
    cond = F.col(ts) >= F.lit(to_utc(start))
    if end is not None:
        cond = cond & (F.col(ts) <= F.lit(to_utc(end)))
    return cond


def dimension_filter(schema: str | None = None, hostname: str | None = None,
                     server_name: str | None = None) -> Column:
    """Optional exact-match filters, ANDed; ``None`` turns one off."""
    cond = F.lit(True)
    for column, value in (("schema", schema), ("hostname", hostname), ("server_name", server_name)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return cond
