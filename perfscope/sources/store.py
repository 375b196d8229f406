"""Stored tables on a shared file system: append-once batches and
replaceable month partitions.

Parquet has no transactions, so every write goes to a hidden staging folder
first and becomes visible by one atomic rename through the Hadoop
``FileSystem`` API (works on HDFS, object-store connectors with rename
support, and local disks). Nothing is ever deleted. Files that were replaced
are left for the owner of the folder to remove once no reader uses them:

* **Append tables** (requests, dictionary entries, rejects, rollup deltas)
  keep each batch under ``batch_id=<id>``. A batch that is already committed
  is skipped, so a retried or replayed batch is stored exactly once. Each run
  takes an id of its own and only a retry uses one again; a stream's ids join
  the identity of its checkpoint with the number of the micro-batch.
  Upkeep adds a folder that *replaces* partitions of earlier ones and names them
  in a list inside it, so the rename that shows the new files hides the old
  ones at the same instant. Replacements are numbered; of two that start from
  the same state the second fails instead of doubling rows.
* **Month tables** (materialized rollups) keep each month under
  ``month=<yyyymm>/version=<n>``. Replacing a month commits version ``n+1``;
  readers take the newest committed version of each month they need, so they
  never see a half-written month and never list months they do not read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perfscope.functions.columns import month_key

STAGING = "_staging"
REPLACEMENT = "batch_id=replacement-"
REPLACED = "_replaced"  # in a replacement: the partition folders that it retires


class FileSystem:
    """Thin access to the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path(src), self._path(dst)))

    def write_lines(self, p: str, lines: list[str]) -> None:
        out = self._fs.create(self._path(p))
        out.write(bytearray("\n".join(lines).encode()))
        out.close()

    def read_lines(self, p: str) -> list[str]:
        stream = self._fs.open(self._path(p))
        text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return text.splitlines()

    def data_files(self, folder: str) -> list[tuple[str, int, int]]:
        """Path, bytes and modification time of each data file in a folder, or of
        the file itself."""
        found = self._fs.globStatus(self._path(folder)) or []
        listed = [s for f in found for s in (self._fs.listStatus(f.getPath()) if f.isDirectory() else [f])]
        return sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in listed
                      if s.isFile() and s.getPath().getName()[0] not in "_.")

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(p)) if s.isDirectory()]


def new_batch_id() -> str:
    """Id of a new batch. Whoever retries the batch passes the same id again."""
    return uuid.uuid4().hex


def files_batch_id(spark: SparkSession, path: str) -> str:
    """Id of the batch that the files at ``path`` are: another run over the same
    files has the same id, and changed files have a new one."""
    return hashlib.sha256(repr(FileSystem(spark, path).data_files(path)).encode()).hexdigest()[:32]


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """An id that lives in the checkpoint folder: the same after a restart, and
    another for a new checkpoint, whose micro-batches count from 0 again."""
    fs = FileSystem(spark, checkpoint)
    found = [d for d in fs.list_dirs(checkpoint) if d.startswith("stream_id=")]
    if not found:
        found = [f"stream_id={uuid.uuid4().hex}"]
        fs.mkdirs(f"{checkpoint}/{found[0]}")
    return min(found).split("=", 1)[1]


def _commit(spark: SparkSession, staged: str, target: str) -> bool:
    fs = FileSystem(spark, target)
    parent = target.rsplit("/", 1)[0]
    fs.mkdirs(parent)
    if fs.exists(target):
        return False
    if not fs.rename(staged, target):
        raise OSError(f"could not commit {staged} as {target}")
    return True


def _stage_dir(root: str) -> str:
    return f"{root}/{STAGING}/{uuid.uuid4().hex}"


def batch_committed(spark: SparkSession, root: str, batch_id: str | int) -> bool:
    return FileSystem(spark, root).exists(f"{root}/batch_id={batch_id}")


def append_batch(df: DataFrame, root: str, batch_id: str | int, partition_by=(),
                 sort_within=(), spread_by=()) -> bool:
    """Store ``df`` as batch ``batch_id`` of the append table at ``root``.

    Returns False, writing nothing, when the batch is already committed.
    Rows are sorted within files so that Parquet min/max statistics can skip
    row groups on range scans. With ``spread_by`` each file holds one range of
    those columns, so that scans skip whole files; this costs a shuffle.
    """
    spark = df.sparkSession
    target = f"{root}/batch_id={batch_id}"
    if FileSystem(spark, root).exists(target):
        return False
    staged = _stage_dir(root)
    out = df.repartitionByRange(*spread_by) if spread_by else df
    if partition_by or sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    return _commit(spark, staged, target)


def live_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders below ``root`` that hold the table's present rows: whole batches,
    and single partitions of those that were replaced in part."""
    fs = FileSystem(spark, root)
    batches = sorted(d for d in fs.list_dirs(root) if d.startswith("batch_id="))
    retired: dict[str, set[str]] = {}
    for batch in batches:
        if batch.startswith(REPLACEMENT):
            for line in fs.read_lines(f"{root}/{batch}/{REPLACED}"):
                of, _, partition = line.partition("/")
                retired.setdefault(of, set()).add(partition)
    live = [b for b in batches if b not in retired]
    for batch in retired:
        live += [f"{batch}/{p}" for p in fs.list_dirs(f"{root}/{batch}") if "=" in p and p not in retired[batch]]
    return live


def read_appended(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All rows of an append table (``batch_id`` as a column), or None when
    nothing is stored yet.

    Partitioned tables need their ``schema``: a batch without rows leaves no
    file that it could be read from.
    """
    live = live_folders(spark, root)
    if not live:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.StringType())]))
    return reader.option("basePath", root).parquet(*[f"{root}/{folder}" for folder in live])


def partition_files(spark: SparkSession, root: str) -> dict[str, dict[str, list[int]]]:
    """For each partition (``name=value``) of an append table, the live folders
    that hold it and the sizes of their data files."""
    fs = FileSystem(spark, root)
    found: dict[str, dict[str, list[int]]] = {}
    for folder in live_folders(spark, root):
        batch, _, partition = folder.partition("/")
        for name in [partition] if partition else [d for d in fs.list_dirs(f"{root}/{batch}") if "=" in d]:
            sizes = [size for _, size, _ in fs.data_files(f"{root}/{batch}/{name}")]
            found.setdefault(name, {})[f"{batch}/{name}"] = sizes
    return found


def replace_partitions(spark: SparkSession, root: str, partitions: dict[str, Callable[[str], None]],
                       retired: list[str]) -> None:
    """Replace folders of an append table in one visible step.

    ``partitions`` maps each new partition to a function that writes its files to
    the folder it is given; ``retired`` lists the live folders that go. A run that
    stops before the end changes nothing for readers.
    """
    fs = FileSystem(spark, root)
    number = sum(d.startswith(REPLACEMENT) for d in fs.list_dirs(root))
    staged = _stage_dir(root)
    fs.mkdirs(staged)
    for partition, write in partitions.items():
        write(f"{staged}/{partition}")
    fs.write_lines(f"{staged}/{REPLACED}", retired)
    if not _commit(spark, staged, f"{root}/{REPLACEMENT}{number:08d}"):
        raise RuntimeError(f"{root} was changed by another run; start again")


def write_months(df: DataFrame, root: str, month_col: str = "month", sort_within=(),
                 months: list[int] | None = None) -> list[int]:
    """Commit a new version of every month present in ``df`` (or of ``months``).

    Every task writes its own files into a staging folder partitioned by
    month, so no month is funnelled through one task; each staged month
    folder is then renamed to ``month=<m>/version=<n+1>``. The months written
    are read from the staging folder's listing, so the data is computed once.
    Requested months without rows are committed as empty versions.
    """
    spark = df.sparkSession
    staged = _stage_dir(root)
    out = df.where(F.col(month_col).isin(months)) if months else df
    (out.sortWithinPartitions(month_col, *sort_within)
        .write.partitionBy(month_col).parquet(staged))
    fs = FileSystem(spark, root)
    written = sorted(int(d.split("=", 1)[1]) for d in fs.list_dirs(staged) if d.startswith(f"{month_col}="))
    targets = sorted(set(written) | set(months or []))
    for m in targets:
        src = f"{staged}/{month_col}={m}"
        if not fs.exists(src):
            fs.mkdirs(src)
        version = _latest_version(fs, f"{root}/{month_col}={m}") + 1
        _commit(spark, src, f"{root}/{month_col}={m}/version={version}")
    return targets


def _latest_version(fs: FileSystem, month_dir: str) -> int:
    versions = [int(d.split("=", 1)[1]) for d in fs.list_dirs(month_dir) if d.startswith("version=")]
    return max(versions, default=0)


def current_month_paths(spark: SparkSession, root: str, months: list[int] | None = None,
                        month_col: str = "month") -> list[str]:
    """Folders of the newest committed version of each stored (or requested) month."""
    fs = FileSystem(spark, root)
    if months is None:
        months = sorted(int(d.split("=", 1)[1]) for d in fs.list_dirs(root)
                        if d.startswith(f"{month_col}="))
    paths = []
    for m in months:
        v = _latest_version(fs, f"{root}/{month_col}={m}")
        if v:
            paths.append(f"{root}/{month_col}={m}/version={v}")
    return paths


def read_months(spark: SparkSession, root: str, schema, months: list[int] | None = None,
                month_col: str = "month") -> DataFrame:
    """Rows of the newest version of each month, with ``month`` as a column.

    Only the folders of the requested months are listed and read.
    """
    paths = current_month_paths(spark, root, months, month_col)
    if not paths:
        return spark.createDataFrame([], schema).withColumn(month_col, F.lit(None).cast("int"))
    df = spark.read.schema(schema).parquet(*paths)
    return df.withColumn(month_col, month_key("timestamp"))


def months_between(start, end) -> list[int]:
    """``yyyymm`` of every month that a closed time range overlaps."""
    from perfscope.plans.timerange import to_utc

    a, b = to_utc(start), to_utc(end)
    out, y, m = [], a.year, a.month
    while (y, m) <= (b.year, b.month):
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
