"""Small wire records and encoded packets built by the tests (made up for the tests)."""

from __future__ import annotations

import struct
from datetime import datetime, timezone

from perfscope.schemas import WIRE, WIRE_COLUMNS

ARRIVAL = datetime(2026, 4, 30, 12, 0, 0, 250000, tzinfo=timezone.utc)


def wire_row(**changes) -> dict:
    row = {
        "hostname": "h", "server_name": "s", "script_name": "/x.php",
        "request_count": 1, "document_size": 100, "memory_peak": 1000,
        "request_time": 0.5, "ru_utime": 0.25, "ru_stime": 0.125,
        "timer_hit_count": [], "timer_value": [], "timer_tag_count": [],
        "timer_tag_name": [], "timer_tag_value": [], "dictionary": ["a", "b", "x", "y"],
        "status": 200, "memory_footprint": 500, "schema": "https",
        "tag_name": [], "tag_value": [], "timer_ru_utime": [], "timer_ru_stime": [],
        "received_at": ARRIVAL,
    }
    row.update(changes)
    return row


def wire_frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in WIRE_COLUMNS) for r in rows], WIRE)


# Minimal protocol-buffer encoding for building test payloads.

def varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def key(number: int, wire_type: int) -> bytes:
    return varint(number << 3 | wire_type)


def f_varint(number: int, value: int) -> bytes:
    return key(number, 0) + varint(value)


def f_bytes(number: int, value: bytes) -> bytes:
    return key(number, 2) + varint(len(value)) + value


def f_float(number: int, value: float) -> bytes:
    return key(number, 5) + struct.pack("<f", value)


def f_packed(number: int, values) -> bytes:
    return f_bytes(number, b"".join(varint(v) for v in values))


def required(host=b"h", count=1) -> bytes:
    return (f_bytes(1, host) + f_bytes(2, b"s") + f_bytes(3, b"/x.php") + f_varint(4, count)
            + f_varint(5, 100) + f_varint(6, 1000) + f_float(7, 0.5) + f_float(8, 0.25) + f_float(9, 0.125))
