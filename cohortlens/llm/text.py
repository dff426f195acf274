"""Text columns as numpy arrays: bytes, words and word shingles of whole batches.

Spark hands a task its rows as Arrow batches.  The helpers here view a text column
of such a batch as one array of UTF-8 bytes with the offsets of its rows, and hash
all words and word shingles of the batch with a few array operations instead of a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text handled at once in a task; the arrays of one piece take about 40 times this, in each of an executor's workers.
PIECE_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Bijective mix of 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A random 64-bit code per byte value.
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)


def lowered_codes() -> np.ndarray:
    """``BYTE_CODES`` with A to Z coded as a to z."""
    codes = BYTE_CODES.copy()
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def white_space() -> np.ndarray:
    """Byte values that separate words: space, tab, line feed to carriage return."""
    table = np.zeros(256, dtype=bool)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
    return table


def non_alphanumeric() -> np.ndarray:
    """ASCII byte values other than letters and digits; bytes of other scripts are word bytes."""
    table = np.ones(256, dtype=bool)
    for first, last in ("09", "AZ", "az"):
        table[ord(first) : ord(last) + 1] = False
    table[0x80:] = False
    return table


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up = np.full(length, _BASE, dtype=np.uint64)
        down = np.full(length, _INVERSE, dtype=np.uint64)
        up[0] = down[0] = 1
        return np.cumprod(up), np.cumprod(down)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``length`` of them."""
    size = 1 << max(PIECE_BYTES.bit_length(), int(length).bit_length())
    return _powers(size)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes in ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def runs(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest runs of bytes without separators begin and end; none spans two rows."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def run_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of ordered runs of bytes, computed for ``PIECE_BYTES`` at a time."""
    hashes = np.zeros(len(begins), dtype=np.uint64)
    first = 0
    while first < len(begins):
        start = int(begins[first])
        last = int(np.searchsorted(ends, start + PIECE_BYTES, side="right"))
        if last > first:
            part = data[start : ends[last - 1]]
            up, down = powers(len(part))
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(codes[part] * up[: len(part)], out=sums[1:])
            b = begins[first:last] - start
            hashes[first:last] = (sums[ends[first:last] - start] - sums[b]) * down[b]
        else:  # one run longer than a piece: its pieces' sums are shifted to their places
            last, total = first + 1, 0
            up, _ = powers(PIECE_BYTES)
            for at in range(start, int(ends[first]), PIECE_BYTES):
                part = data[at : min(at + PIECE_BYTES, int(ends[first]))]
                total += int((codes[part] * up[: len(part)]).sum()) * pow(_BASE, at - start, 1 << 64)
            hashes[first] = total % (1 << 64)
        first = last
    return mixed(hashes + (ends - begins).astype(np.uint64) * _ODD)


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in row order, and the offsets of each row's words.

    A word is a longest run of bytes without separators; it never spans two rows.
    """
    begins, ends = runs(data, offsets, separators)
    return run_hashes(data, begins, ends, codes), np.searchsorted(begins, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words per row, repeats included, and their offsets.

    A row with fewer words is one shingle of all its words, or none without
    ``whole_if_short``.
    """
    counts = np.diff(offsets)
    full = np.maximum(counts - length + 1, 0)
    short = (counts > 0) & (counts < length) if whole_if_short else np.zeros(len(counts), dtype=bool)
    out = np.zeros(len(offsets), dtype=np.int64)
    np.cumsum(full + short, out=out[1:])
    shingles = np.zeros(out[-1], dtype=np.uint64)
    if full.any():
        runs = max(len(words) - length + 1, 0)
        rolled = np.zeros(runs, dtype=np.uint64)
        for k in range(length):
            rolled = rolled * np.uint64(_BASE) + words[k : k + runs]
        rows = np.repeat(np.arange(len(counts)), full)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(full) - full, full)
        shingles[out[rows] + within] = mixed(rolled[offsets[rows] + within])
    for row in np.flatnonzero(short):
        value = counts[row : row + 1].astype(np.uint64)
        for k in range(offsets[row], offsets[row + 1]):
            value = value * np.uint64(_BASE) + words[k : k + 1]
        shingles[out[row]] = mixed(value)[0]
    return shingles, out


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of every row, and their offsets."""
    values = values.copy()
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[begin:end].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[:-1][offsets[:-1] < len(values)]] = True
    kept = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(keep, out=kept[1:])
    return values[keep], kept[offsets]
