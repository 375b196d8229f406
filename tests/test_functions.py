from datetime import datetime, timezone

from pyspark.sql import types as T

from perfscope.functions.columns import (
    narrow_status,
    readable_size,
    series_bucket,
    series_scale,
    tag_value,
    time_bucket,
)
from perfscope.schemas import TAGS


def test_readable_size(spark):
    values = [0, 1, 1023, 1024, 1152, 1160, 2048, 1536 * 1024, 5 * 1024 ** 3, 1 << 60, 4294967295]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = [r[0] for r in df.select(readable_size("x")).collect()]
    assert got == ["0.00 B", "1.00 B", "1023.00 B", "1.00 KiB", "1.12 KiB", "1.13 KiB", "2.00 KiB",
                   "1.50 MiB", "5.00 GiB", "1.00 EiB", "4.00 GiB"]


def test_narrow_status(spark):
    df = spark.createDataFrame([(200,), (40000,), (None,), (65535,), (32767,), (4294967295,)], "s long")
    got = [r[0] for r in df.select(narrow_status("s")).collect()]
    assert got == [200, -25536, 0, -1, 32767, -1]


def test_time_bucket_rounds_down(spark):
    ts = datetime(2026, 4, 30, 23, 59, 59, 999999, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    row = df.select(time_bucket("ts", 5).alias("b5"), time_bucket("ts", 3600).alias("h"),
                    series_bucket(time_bucket("ts", 5), 60).alias("t")).first()
    assert row.b5 == datetime(2026, 4, 30, 23, 59, 55)
    assert row.h == datetime(2026, 4, 30, 23, 0, 0)
    assert row.t == int(datetime(2026, 4, 30, 23, 59, tzinfo=timezone.utc).timestamp()) * 1000


def test_tag_value_first_exact_match(spark):
    schema = T.StructType([T.StructField("tags", TAGS)])
    rows = [([("Browser", "FF"), ("Browser", "Chrome"), ("os", "linux")],), ([],)]
    df = spark.createDataFrame(rows, schema)
    got = df.select(tag_value("tags", "Browser").alias("b"), tag_value("tags", "OS").alias("o")).collect()
    assert [(r.b, r.o) for r in got] == [("FF", ""), ("", "")]


def test_series_scale():
    assert [series_scale(i) for i in (62, 60, 3600, 7, 20, 3)] == [5, 60, 3600, 5, 20, 5]
