from datetime import datetime, timezone

from perfscope.schemas import PACKETS
from perfscope.sources import wire_format
from perfscope.sources.packets import decode_packets, decode_with_errors, packet_rejects, read_packets
from perfscope.sources.tables import table_path
from tests.wire_rows import f_bytes, f_float, f_packed, f_varint, key, required, varint

T0 = datetime(2026, 4, 30, 12, 0, 0, tzinfo=timezone.utc)

# Payloads made up for the tests, one per wire-format rule.
CASES = {
    "minimal": required(),
    "packed": required() + f_packed(10, [1, 2]) + f_packed(12, [0, 0]),
    "unpacked": required() + f_varint(10, 1) + f_varint(10, 2) + f_varint(12, 0) + f_varint(12, 0),
    "mixed": required() + f_varint(10, 1) + f_packed(10, [2]) + f_packed(12, [0]) + f_varint(12, 0),
    "unknown_field": required() + f_varint(99, 7),
    "last_wins": required() + f_varint(4, 9),
    "wide_int": required() + f_varint(16, (1 << 35) + 40000),
    "nested_ok": required() + f_bytes(18, required(b"n")),
    "bad_utf8": required(host=b"\xffok"),
    "optionals": required() + f_varint(16, 404) + f_varint(17, 77) + f_bytes(19, b"http"),
}
REJECTED = {
    "empty": b"",
    "truncated": required()[:-2],
    "missing_required": required()[: -5],
    "wrong_wire_type": required() + key(4, 5) + b"\x01\x00\x00\x00",
    "nested_invalid": required() + f_bytes(18, f_bytes(1, b"n")),
    "long_varint": required() + key(10, 0) + b"\x80" * 10 + b"\x01",
    "field_zero": required() + b"\x00\x01",
    "stray_end_group": required() + key(30, 4),
}


def _packets(spark, cases):
    return spark.createDataFrame([(v, T0) for v in cases.values()], PACKETS)


def test_valid_payloads_decode(spark):
    decoded = decode_packets(_packets(spark, CASES)).collect()
    assert len(decoded) == len(CASES)
    by_order = dict(zip(CASES, decoded))
    assert by_order["packed"].timer_hit_count == by_order["unpacked"].timer_hit_count == [1, 2]
    assert by_order["mixed"].timer_hit_count == [1, 2]
    assert by_order["last_wins"].request_count == 9
    assert by_order["wide_int"].status == 40000
    assert by_order["bad_utf8"].hostname == "�ok"
    assert by_order["minimal"].status is None and by_order["minimal"].schema is None
    assert by_order["minimal"].tag_name == [] and by_order["minimal"].dictionary == []
    o = by_order["optionals"]
    assert (o.status, o.memory_footprint, o.schema) == (404, 77, "http")
    assert abs(by_order["minimal"].request_time - 0.5) < 1e-9


def test_broken_payloads_are_rejected_with_reason(spark):
    df = decode_with_errors(_packets(spark, {**CASES, **REJECTED}))
    got = {r.reason: r.packets for r in packet_rejects(df).collect()}
    assert got == {"decode_error": len(REJECTED)}


def test_payload_order_is_irrelevant(spark):
    assert varint(300) == b"\xac\x02"
    reordered = f_float(9, 0.125) + f_varint(6, 1000) + f_bytes(3, b"/x.php") + f_bytes(1, b"h") \
        + f_bytes(2, b"s") + f_varint(4, 1) + f_varint(5, 100) + f_float(7, 0.5) + f_float(8, 0.25)
    rows = decode_packets(_packets(spark, {"a": required(), "b": reordered})).drop("received_at").collect()
    assert rows[0] == rows[1]


def test_packets_one_file_per_payload(spark, scratch):
    import os

    from perfscope.sources.packets import read_packet_files

    folder = f"{scratch}/capture"
    os.makedirs(folder)
    for i, payload in enumerate([required(), required() + f_varint(99, 1), REJECTED["truncated"]]):
        with open(f"{folder}/p{i}.bin", "wb") as f:
            f.write(payload)
    packets = read_packet_files(spark, folder)
    assert packets.count() == 3
    assert decode_packets(packets).count() == 2


def test_workers_decode_after_the_driver_has(spark, sf0001):
    packets = read_packets(spark, table_path(sf0001, "packets"))
    assert any(wire_format.decode_payload(r.payload) for r in packets.limit(20).collect())
    assert decode_packets(packets).count() > 0
