"""Whole texts as numpy arrays of bytes and words, taken straight from Arrow columns.

The functions here run inside Spark tasks. They cut an Arrow batch into pieces of a quarter
megabyte (one longer text is a piece of its own), so the memory of a task follows its longest
text and not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18

#: ASCII white space that separates words: space and U+0009 to U+000D.
SPACES = b" \t\n\v\f\r"


class Piece(NamedTuple):
    """Consecutive texts of a batch: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a piece: bounds in its bytes, the text each lies in, and a 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    per_row: np.ndarray


def pieces(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces of whole texts; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Piece(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


#: Marks a separator in a byte map; no UTF-8 text holds this byte.
GAP = 0xFF


def byte_map(lower: bool = True, separators: bytes = SPACES) -> np.ndarray:
    """A table of 256 bytes: ``GAP`` for a separator, else the byte itself (A-Z lower-cased if asked)."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = GAP
    return table


#: Every ASCII character that is neither a letter nor a digit; bytes of other characters belong to words.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


@lru_cache(1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


_powers: dict[str, np.ndarray] = {}


def _powers_of(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, for ``n`` positions."""
    if len(_powers.get("up", ())) < n:
        size = 1 << (max(n, PIECE_BYTES + 1) - 1).bit_length()
        factor = 0x9E3779B97F4A7C15
        for name, f in (("up", factor), ("down", pow(factor, -1, 2**64))):
            steps = np.full(size, f, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any byte range follows in constant time."""
    up, _ = _powers_of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * up[: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, end)``, equal for equal bytes."""
    _, down = _powers_of(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


def all_range_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all byte ranges of one size, by start."""
    _, down = _powers_of(len(sums))
    h = (sums[size:] - sums[:-size]) * down[: len(sums) - size]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h


def words_of(piece: Piece, table: np.ndarray) -> Words:
    """The words of each text: maximal runs of bytes that ``table`` does not map to ``GAP``."""
    mapped = table[piece.data]
    inside = mapped != GAP
    bounds = piece.offsets
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(inside)]] = False
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    ends = bounds[1:][bounds[1:] > 0] - 1
    after[ends] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    per_row = np.diff(np.searchsorted(start, bounds))
    row = np.repeat(np.arange(piece.size), per_row)
    return Words(start, end, row, range_hashes(prefix_hashes(mapped), start, end), per_row)


def per_row_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds (0 for an empty range)."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the index of each run's first word."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hash[:count].copy()
    for i in range(1, n):
        h = h * np.uint64(0x9FB21C651E98DF25) + words.hash[i : i + count]
    first = np.flatnonzero(words.row[:count] == words.row[n - 1 :])
    return mix(h[first]), first
