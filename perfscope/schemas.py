"""Declared schemas of every stored table. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

TAG = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])
TAGS = T.ArrayType(TAG)

TIMER = T.StructType([
    T.StructField("hit_count", T.LongType()),
    T.StructField("value", T.FloatType()),
    T.StructField("utime", T.FloatType()),
    T.StructField("stime", T.FloatType()),
    T.StructField("tags", TAGS),
])
TIMERS = T.ArrayType(TIMER)

PACKETS = T.StructType([
    T.StructField("payload", T.BinaryType()),
    T.StructField("received_at", T.TimestampType()),
])

# Decoded request message. Field numbers 1-17 and 19-23 of the wire format map
# to these columns in this order; 18 (nested requests) is validated, not kept.
WIRE = T.StructType([
    T.StructField("hostname", T.StringType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("script_name", T.StringType()),
    T.StructField("request_count", T.LongType()),
    T.StructField("document_size", T.LongType()),
    T.StructField("memory_peak", T.LongType()),
    T.StructField("request_time", T.FloatType()),
    T.StructField("ru_utime", T.FloatType()),
    T.StructField("ru_stime", T.FloatType()),
    T.StructField("timer_hit_count", T.ArrayType(T.LongType())),
    T.StructField("timer_value", T.ArrayType(T.FloatType())),
    T.StructField("timer_tag_count", T.ArrayType(T.LongType())),
    T.StructField("timer_tag_name", T.ArrayType(T.LongType())),
    T.StructField("timer_tag_value", T.ArrayType(T.LongType())),
    T.StructField("dictionary", T.ArrayType(T.StringType())),
    T.StructField("status", T.LongType()),
    T.StructField("memory_footprint", T.LongType()),
    T.StructField("schema", T.StringType()),
    T.StructField("tag_name", T.ArrayType(T.LongType())),
    T.StructField("tag_value", T.ArrayType(T.LongType())),
    T.StructField("timer_ru_utime", T.ArrayType(T.FloatType())),
    T.StructField("timer_ru_stime", T.ArrayType(T.FloatType())),
    T.StructField("received_at", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("hostname", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("status", T.ShortType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("script_name", T.StringType()),
    T.StructField("request_count", T.LongType()),
    T.StructField("request_time", T.FloatType()),
    T.StructField("document_size", T.LongType()),
    T.StructField("memory_peak", T.LongType()),
    T.StructField("memory_footprint", T.LongType()),
    T.StructField("utime", T.FloatType()),
    T.StructField("stime", T.FloatType()),
    T.StructField("tags", TAGS),
    T.StructField("timers", TIMERS),
    T.StructField("timestamp", T.TimestampType()),
])

DICTIONARY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("column_name", T.StringType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

TABLES = {
    "packets": PACKETS,
    "wire_records": WIRE,
    "requests": REQUESTS,
    "dictionary_entries": DICTIONARY,
    "metric_samples": METRIC_SAMPLES,
}

# As stored by ingest: with the keys that lay out the files.
STORED_REQUESTS = T.StructType([*REQUESTS.fields, T.StructField("hour", T.TimestampType()),
                                T.StructField("month", T.IntegerType())])

REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]
WIRE_COLUMNS = [f.name for f in WIRE.fields]
