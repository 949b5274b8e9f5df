"""Numpy views of text columns inside Arrow batches.

Operators that work on bytes or words take Arrow batches in slices of bounded
size and handle all texts of a slice at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
GOLDEN = U64(0x9E3779B97F4A7C15)
# Bytes of text that are handled at once in a task.
SLICE_BYTES = 1 << 20

# Bytes that end a word: space, tab, line feed, vertical tab, form feed, return.
SPACE_BYTES = np.zeros(256, bool)
SPACE_BYTES[[0x20, *range(0x09, 0x0E)]] = True
# A-Z as a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# One fixed random number for each byte value.
BYTE_CODES = np.random.default_rng(2718).integers(1, 1 << 63, 256, dtype=np.uint64) | U64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts (null: empty)."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text (one row at least)."""
    ends = text_bytes(batch.column(column))[1][1:]
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_slices(column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch]):
    """A function for ``mapInArrow`` that applies ``work`` to slices of bounded size."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, column):
                yield work(part)
    return run


class Words(NamedTuple):
    """Words of several texts: one hash each, the text they are in, and their byte ranges."""
    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray = SPACE_BYTES,
          fold: np.ndarray = LOWER) -> Words:
    """Runs of bytes that aren't spaces, never across two texts, with 64-bit hashes."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, U64), none, none, none)
    inside = ~is_space[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | first[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | first[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, U64), none, none, none)
    size = end - start
    kept = np.flatnonzero(inside)
    place = np.arange(len(kept)) - np.repeat(np.cumsum(size) - size, size)
    powers = np.cumprod(np.full(int(size.max()), GOLDEN | U64(1), U64))
    values = BYTE_CODES[fold[data[kept]]] * powers[place]
    hashes = mix(np.add.reduceat(values, np.cumsum(size) - size) + size.astype(U64))
    return Words(hashes, np.searchsorted(offsets, start, "right") - 1, start, end)


def shingles(found: Words, n_docs: int, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words gives one hash for its whole sequence, a text
    without words an empty array.
    """
    out, bounds = [], np.searchsorted(found.doc, np.arange(n_docs + 1))
    hashes, n = found.hashes, len(found.hashes)
    runs = np.zeros(max(0, n - size + 1), U64)
    for k in range(size):
        runs = mix(runs * GOLDEN + hashes[k:n - size + 1 + k]) if len(runs) else runs
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            whole = np.full(1, b - a, U64)
            for h in hashes[a:b]:
                whole = mix(whole * GOLDEN + h)
            out.append(whole if b > a else whole[:0])
    return out
