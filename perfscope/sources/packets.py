"""Reading captured packets and decoding them in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perfscope.operators.normalize import reject_reason
from perfscope.schemas import PACKETS, WIRE, WIRE_COLUMNS
from perfscope.sources import wire_format
from perfscope.sources.tables import BATCH_BYTES

DECODED = T.StructType([*WIRE.fields, T.StructField("decode_error", T.StringType()),
                        T.StructField("payload", T.BinaryType())])


def _check_columns(df: DataFrame) -> DataFrame:
    """Fail the job on rows a file with other columns would produce (NULLs)."""
    bad = F.col("payload").isNull() | F.col("received_at").isNull()
    guard = F.when(bad, F.raise_error(F.lit("packet file does not match the packets schema")))
    return df.select(F.coalesce(guard.cast("binary"), F.col("payload")).alias("payload"), "received_at")


def read_packets(spark: SparkSession, path: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured payloads with their arrival time, read with the declared schema.

    A batch read first compares the files' own schema with the declared one
    and fails on any difference; every read also fails on a row whose
    columns are missing. A micro-batch of a stream takes ``BATCH_BYTES`` of
    files, or as many files as ``max_files_per_trigger`` says.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if streaming:
        reader = spark.readStream.schema(PACKETS)
        limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
        reader = reader.option(*limit)
        return _check_columns(reader.parquet(path))
    stored = spark.read.parquet(path).schema
    declared = {f.name: f.dataType for f in PACKETS.fields}
    found = {f.name: f.dataType for f in stored.fields}
    if found != declared:
        raise ValueError(f"packet files at {path} have columns {stored.simpleString()}, "
                         f"expected {PACKETS.simpleString()}")
    return _check_columns(spark.read.schema(PACKETS).parquet(path))


def read_packet_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Packets captured one file per payload, with the file time as arrival.

    Uses Spark's ``binaryFile`` source; any DataFrame with ``payload`` and
    ``received_at`` columns feeds the decoder the same way.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if streaming:
        schema = "path string, modificationTime timestamp, length long, content binary"
        files = spark.readStream.format("binaryFile").schema(schema).load(path)
    else:
        files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("content").alias("payload"), F.col("modificationTime").alias("received_at"))


def _ship_decoder() -> None:
    """Send the decoder module to Python workers by value."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(wire_format)


def decode_with_errors(packets: DataFrame) -> DataFrame:
    """Every packet as a wire record plus ``decode_error`` (NULL when decoded).

    Decoding is the only step that runs in Python: Arrow batches of payloads
    go to the workers and come back as columnar wire records, with no shuffle.
    """
    _ship_decoder()
    return packets.select("payload", "received_at").mapInArrow(wire_format.decode_batches, DECODED)


def decode_packets(packets: DataFrame) -> DataFrame:
    """Wire records of the packets that decode; broken payloads are dropped."""
    return decode_with_errors(packets).where(F.col("decode_error").isNull()).select(*WIRE_COLUMNS)


def packet_reason() -> F.Column:
    """Reject reason of a decoded packet: the decode error, else the wire check."""
    return F.coalesce(F.col("decode_error"), reject_reason())


def packet_rejects(decoded: DataFrame) -> DataFrame:
    """Rejected packets by reason: ``decode_error`` or a normalization reason."""
    return (decoded.select(packet_reason().alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("packets")))
