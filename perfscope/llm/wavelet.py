"""Wavelet matrix: a sequence of token ids as compressed bit planes.

Plane 0 holds the highest bit of every id in order. Below each plane the ids
with a 0 come first and those with a 1 after them, each in their old order, and
the next plane holds their next bit. With the number of set bits before each
block (rank), one reaches any position in one block per plane, so a single id,
the count of an id or its k-th place never needs the whole file.

File: the magic bytes, the length of the header (4 bytes), a JSON header, then
blocks of ``BLOCK`` bits, each compressed on its own, and any extra columns.
"""

from __future__ import annotations

import io
import json
from itertools import accumulate
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"WMTOKEN1"
BLOCK = 1 << 17


def write_matrix(out: BinaryIO, tokens: np.ndarray, columns: dict[str, np.ndarray] | None = None) -> None:
    """Write ``tokens`` and named arrays that belong to the file (such as where
    documents end)."""
    press = zstandard.ZstdCompressor(level=1)
    bits = max(1, int(tokens.max(initial=0)).bit_length())
    now = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
    header: dict = {"n": len(tokens), "bits": bits, "planes": [], "columns": {}}
    parts, at = [], 0

    def add(data: bytes) -> list[int]:
        nonlocal at
        parts.append(packed := press.compress(data))
        at += len(packed)
        return [at - len(packed), len(packed)]

    for bit in reversed(range(bits)):
        ones = (now & (1 << bit)) != 0
        blocks = [add(np.packbits(ones[i:i + BLOCK]).tobytes()) for i in range(0, len(ones), BLOCK)]
        before = [0, *accumulate(int(ones[i:i + BLOCK].sum()) for i in range(0, len(ones), BLOCK))]
        header["planes"].append({"blocks": blocks, "ones_before": before})
        now = np.concatenate([np.compress(~ones, now), np.compress(ones, now)])
    for name, values in (columns or {}).items():
        header["columns"][name] = [*add(values.tobytes()), values.dtype.str]
    head = json.dumps(header, separators=(",", ":")).encode()
    out.write(MAGIC + len(head).to_bytes(4, "little") + head)
    for part in parts:
        out.write(part)


class WaveletMatrix:
    """Reads a file of ``write_matrix`` piece by piece from a seekable stream."""

    def __init__(self, source: BinaryIO | bytes):
        self._file = io.BytesIO(source) if isinstance(source, bytes) else source
        self._file.seek(0)
        if self._file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(self._file.read(4), "little")
        header = json.loads(self._file.read(size))
        self._start = len(MAGIC) + 4 + size
        self.n, self.bits, self._planes, self._columns = (header[k] for k in ("n", "bits", "planes", "columns"))
        self._last: dict[int, tuple[int, np.ndarray]] = {}

    def __len__(self) -> int:
        return self.n

    def _bytes(self, place: list) -> bytes:
        self._file.seek(self._start + place[0])
        return zstandard.ZstdDecompressor().decompress(self._file.read(place[1]))

    def column(self, name: str) -> np.ndarray:
        return np.frombuffer(self._bytes(self._columns[name]), self._columns[name][2])

    def _block(self, plane: int, i: int) -> np.ndarray:
        """Bits of one block; the last block of each plane is kept."""
        if self._last.get(plane, (-1,))[0] != i:
            size = min(BLOCK, self.n - i * BLOCK)
            self._last[plane] = i, np.unpackbits(np.frombuffer(self._bytes(self._planes[plane]["blocks"][i]), np.uint8), count=size)
        return self._last[plane][1]

    def _zeros(self, plane: int) -> int:
        return self.n - self._planes[plane]["ones_before"][-1]

    def _ones(self, plane: int, i: int) -> int:
        """Set bits before position i."""
        block, rest = divmod(i, BLOCK)
        return self._planes[plane]["ones_before"][block] + (int(self._block(plane, block)[:rest].sum()) if rest else 0)

    def _nth(self, plane: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) bit of this value."""
        before = np.array(self._planes[plane]["ones_before"])
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.n) - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        return block * BLOCK + int(np.flatnonzero(self._block(plane, block) == bit)[k - before[block]])

    def access(self, i: int) -> int:
        """The id at position i."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for plane in range(self.bits):
            bit = int(self._block(plane, i // BLOCK)[i % BLOCK])
            ones = self._ones(plane, i)
            i = self._zeros(plane) + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences before ``end`` lie below the last plane."""
        if token >> self.bits:
            return 0, 0
        low = 0
        for plane in range(self.bits):
            first, last = self._ones(plane, low), self._ones(plane, end)
            if token >> (self.bits - 1 - plane) & 1:
                low, end = self._zeros(plane) + first, self._zeros(plane) + last
            else:
                low, end = low - first, end - last
        return low, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the id occurs before position ``end``."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of the id."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for plane in reversed(range(self.bits)):
            bit = token >> (self.bits - 1 - plane) & 1
            i = self._nth(plane, bit, i - self._zeros(plane) if bit else i)
        return i

    def tokens(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane upwards."""
        now = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for plane in reversed(range(self.bits)):
            blocks = [np.frombuffer(self._bytes(b), np.uint8) for b in self._planes[plane]["blocks"]]
            ones = np.unpackbits(np.concatenate([*blocks, np.empty(0, np.uint8)]), count=self.n).astype(bool)
            now[self._zeros(plane):] |= 1 << (self.bits - 1 - plane)
            above = np.empty_like(now)
            above[np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)])] = now
            now = above
        return now
