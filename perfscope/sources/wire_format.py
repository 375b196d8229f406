"""Decoding of captured request packets, run inside Python workers.

This module is shipped to the workers by value (it imports nothing from the
rest of the library), so executors need only pyarrow and protobuf.

A packet is one protocol-buffer ``Request`` message (proto2). The message
type is described in code below; strings are read as bytes so that invalid
UTF-8 never fails a task and can be replaced by U+FFFD.

A payload is rejected when the protobuf runtime reports corrupt wire format
(truncation, an over-long varint, field number 0, a stray end-group), when a
required field is missing (nested requests included), or when a known field
arrives with the wrong wire type; the runtime files such a field under its
unknown fields, so any unknown field numbered 1-23 rejects the packet.
"""

from __future__ import annotations

import pyarrow as pa

# Field layout of the request message: (name, number, type, label).
# Types: string (read as bytes), uint32, float, or the message itself.
REQUEST_FIELDS = [
    ("hostname", 1, "string", "required"),
    ("server_name", 2, "string", "required"),
    ("script_name", 3, "string", "required"),
    ("request_count", 4, "uint32", "required"),
    ("document_size", 5, "uint32", "required"),
    ("memory_peak", 6, "uint32", "required"),
    ("request_time", 7, "float", "required"),
    ("ru_utime", 8, "float", "required"),
    ("ru_stime", 9, "float", "required"),
    ("timer_hit_count", 10, "uint32", "repeated"),
    ("timer_value", 11, "float", "repeated"),
    ("timer_tag_count", 12, "uint32", "repeated"),
    ("timer_tag_name", 13, "uint32", "repeated"),
    ("timer_tag_value", 14, "uint32", "repeated"),
    ("dictionary", 15, "string", "repeated"),
    ("status", 16, "uint32", "optional"),
    ("memory_footprint", 17, "uint32", "optional"),
    ("requests", 18, "message", "repeated"),
    ("schema", 19, "string", "optional"),
    ("tag_name", 20, "uint32", "repeated"),
    ("tag_value", 21, "uint32", "repeated"),
    ("timer_ru_utime", 22, "float", "repeated"),
    ("timer_ru_stime", 23, "float", "repeated"),
]
KNOWN_NUMBERS = frozenset(number for _, number, _, _ in REQUEST_FIELDS)
OUTPUT_FIELDS = [f for f in REQUEST_FIELDS if f[2] != "message"]

_ARROW_TYPES = {"string": pa.string(), "uint32": pa.int64(), "float": pa.float32()}


def request_class():
    """The message class. Each task builds its own: one kept in this module would
    have to be sent along with the functions that Spark ships to its workers."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FieldDescriptorProto
    types = {"string": fd.TYPE_BYTES, "uint32": fd.TYPE_UINT32, "float": fd.TYPE_FLOAT,
             "message": fd.TYPE_MESSAGE}
    labels = {"required": fd.LABEL_REQUIRED, "optional": fd.LABEL_OPTIONAL,
              "repeated": fd.LABEL_REPEATED}
    proto = descriptor_pb2.FileDescriptorProto(
        name="perfscope_request.proto", package="perfscope", syntax="proto2")
    msg = proto.message_type.add(name="Request")
    for name, number, typ, label in REQUEST_FIELDS:
        field = msg.field.add(name=name, number=number, type=types[typ], label=labels[label])
        if typ == "message":
            field.type_name = ".perfscope.Request"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("perfscope.Request"))


def _wrong_wire_type(msg) -> bool:
    from google.protobuf import unknown_fields

    if any(f.field_number in KNOWN_NUMBERS for f in unknown_fields.UnknownFieldSet(msg)):
        return True
    return any(_wrong_wire_type(sub) for sub in msg.requests)


def _text(b: bytes) -> str:
    return b.decode("utf-8", errors="replace")


def decode_payload(payload: bytes | None, message_class=None):
    """The decoded top-level record as a dict, or None when the packet is rejected.
    Whoever decodes many payloads passes the message class."""
    if payload is None:
        return None
    from google.protobuf.message import DecodeError

    msg = (message_class or request_class())()
    try:
        msg.ParseFromString(payload)
    except DecodeError:
        return None
    if not msg.IsInitialized() or _wrong_wire_type(msg):
        return None
    out = {}
    for name, _, typ, label in OUTPUT_FIELDS:
        value = getattr(msg, name)
        if label == "repeated":
            value = [_text(v) for v in value] if typ == "string" else list(value)
        elif label == "optional" and not msg.HasField(name):
            value = None
        elif typ == "string":
            value = _text(value)
        out[name] = value
    return out


def _arrow_type(typ: str, label: str):
    t = _ARROW_TYPES[typ]
    return pa.list_(t) if label == "repeated" else t


def decode_batches(batches):
    """``mapInArrow`` body: (payload, received_at) batches to wire-record batches
    with a ``decode_error`` column that is NULL for accepted packets; the
    payload is passed through so that rejects can be stored with it."""
    message_class = request_class()
    for batch in batches:
        payloads = batch.column("payload").to_pylist()
        rows = [decode_payload(p, message_class) for p in payloads]
        arrays, names = [], []
        for name, _, typ, label in OUTPUT_FIELDS:
            empty = [] if label == "repeated" else None
            values = [r[name] if r is not None else empty for r in rows]
            arrays.append(pa.array(values, type=_arrow_type(typ, label)))
            names.append(name)
        arrays.append(batch.column("received_at"))
        names.append("received_at")
        arrays.append(pa.array([None if r is not None else "decode_error" for r in rows], type=pa.string()))
        names.append("decode_error")
        arrays.append(batch.column("payload"))
        names.append("payload")
        yield pa.RecordBatch.from_arrays(arrays, names=names)
