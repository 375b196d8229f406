"""Token ids of a corpus as searchable files in document order."""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perfscope.llm.tables import saved
from perfscope.llm.wavelet import WaveletMatrix, write_matrix
from perfscope.llm.word_bpe import byte_letters
from perfscope.llm.word_sets import parts_of
from perfscope.session import new_work_dir

SHARD_TOKENS = 1 << 22
END = 0
MAX_CACHED = 800_000
MAX_READERS = 20_000  # tasks, each of one file or more
# The split pattern of byte-level BPE: contractions, letters, digits, marks and white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class _Words(dict):
    """Ids by word, made on demand."""

    def __init__(self, make: Callable[[str], bytes]):
        self._make = make

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self._make(word)
        return found


class PieceEncoder:
    """A byte-level BPE tokenizer that encodes each different word once.

    BPE never merges across the pieces into which the split pattern cuts a text,
    and a space or line break before a letter always starts a piece. So the ids
    of ordinary text are those of its words, each with the space or line break
    before it. Texts with other white space, or that spell out a special token,
    go to the tokenizer whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._model, self._letters = self._tokenizer.model, dict(enumerate(byte_letters()))
        self._space = self._letters[ord(" ")]
        self._known = _Words(self._word)

    def _word(self, word: str) -> bytes:
        """Ids of a word with what stands before it."""
        if word.isascii() and word.isalpha():  # one piece, the space included
            return array("I", [token.id for token in self._model.tokenize(self._space + word)]).tobytes()
        pieces = PIECES.findall(word if word[0] == "\n" else " " + word)
        return array("I", [token.id for piece in pieces for token in self._model.tokenize(
            piece.encode().decode("latin-1").translate(self._letters))]).tobytes()

    def _text(self, text: str) -> np.ndarray:
        if " ".join(text.split()) != text.replace("\n", " ") or any(s in text for s in self._special):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        words = ("\n" + text).replace("\n", " \n").split(" ")[1:]
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.uint32)[1:]  # without the first line break

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        if len(self._known) > MAX_CACHED:
            self._known.clear()
        return [self._text(text) if text else np.empty(0, np.uint32) for text in texts]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return PieceEncoder(definition)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/")
                                  and not folder.startswith("file://") else folder)


def write_token_files(docs: DataFrame, definition: str, shard_tokens: int = SHARD_TOKENS) -> tuple[str, DataFrame]:
    """Encode ``docs`` (doc_id long, text) and write wavelet-matrix files.

    ``definition`` is the JSON text of a tokenizer. Each document's ids end with
    id 0. Ids run in ascending order of ``doc_id`` (null first, equal ids by a
    hash of the text). Null and empty texts have only the end id. Returns the
    folder and the table of files: ``part``, ``shard``, ``file``, ``tokens`` and
    ``start``, the number of ids before the file. A repeated task writes a file of a new
    name; only files in the table count.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "tokens")
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), encoder_of(shared.value)
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        shard = held = 0

        def flush() -> pa.RecordBatch:
            name = f"part-{part:06d}-{shard:06d}-{uuid.uuid4().hex}.wm"
            columns = {"doc_id": np.array([i or 0 for i in ids], np.int64),
                       "known": np.array([i is not None for i in ids], np.uint8),
                       "n_tokens": np.array([len(t) for t in tokens], np.int64)}
            with store.open_output_stream(f"{root}/{name}") as out:
                write_matrix(out, np.concatenate(tokens), columns)
            return pa.RecordBatch.from_pydict({"part": [part], "shard": [shard], "file": [name], "tokens": [held]})

        for batch in batches:
            at = 0
            numbers = batch.column(0).to_pylist()
            for texts in parts_of(batch.column(1).to_pylist(), 4_000_000):
                for found in encoder.encode(texts):
                    ids.append(numbers[at])
                    tokens.append(np.append(found, np.uint32(END)))
                    held, at = held + len(found) + 1, at + 1
                    if held >= shard_tokens:
                        yield flush()
                        ids, tokens, held, shard = [], [], 0, shard + 1
        if ids:
            yield flush()

    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    files = saved(ordered.mapInArrow(write, "part long, shard long, file string, tokens long"), "token-files")
    parts = files.groupBy("part").agg(F.sum("tokens").alias("n"))  # one row for each task that wrote
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("tokens")
    return folder, files.withColumn("within", within).join(before, "part").select(
        "part", "shard", "file", "tokens", (F.col("before") + F.col("within")).alias("start"))


def read_token_files(folder: str, files: DataFrame, describe: Callable[[np.ndarray], int]) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``described``, a number made of its ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{root}/{name}") as source:
                    matrix = WaveletMatrix(source)
                    tokens, sizes = matrix.tokens(), matrix.column("n_tokens")
                    known, ids = matrix.column("known").astype(bool), matrix.column("doc_id")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=~known), pa.array(start + ends - sizes), pa.array(sizes),
                     pa.array([describe(tokens[end - n:end]) for n, end in zip(sizes, ends)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "described"])

    tasks = min(max(1, files.count()), MAX_READERS)  # rows are few, so Spark would put them into one task
    return (files.select("file", "start").repartition(tasks, "file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, described long"))


def ids_crc32(ids: np.ndarray) -> int:
    """crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
