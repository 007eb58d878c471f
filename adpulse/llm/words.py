"""Texts as numpy arrays: word boundaries, rolling hashes and size-bounded slices.

Texts travel as Arrow string columns and are joined into one byte buffer, so
that words, windows and their hashes come from array operations, not from a
loop over words. A word is a run of bytes outside space and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_RADIX = 0x9E3779B97F4A7C15
_UNRADIX = pow(_RADIX, -1, 1 << 64)
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=U64) * U64(2) + U64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    return _powers(base, 1 << max(16, int(size - 1).bit_length()))[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(29))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values of ``x`` in order; by sorting, which is faster here than numpy's hashing."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])[: len(x)]]


class Rolling:
    """Polynomial (Rabin-Karp) hashes of any stretch of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * powers(_RADIX, max(len(values), 1))[: len(values)], out=self.sums[1:])
        self.undo = powers(_UNRADIX, len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.undo[start]

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` values, by first value."""
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.undo[:n] if n > 0 else np.zeros(0, U64)


@dataclass
class Texts:
    """Texts joined into one buffer, each one followed (and the first preceded) by a line feed."""

    buffer: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def __len__(self) -> int:
        return len(self.first)


@dataclass
class Words:
    """Words of some texts: byte offsets in the buffer, the text each is in, and counts per text."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return mix(Rolling(_LETTERS[self.texts.buffer]).of(self.start, self.end))

    def first_word(self) -> np.ndarray:
        """The index of each text's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def letter_values(buffer: np.ndarray) -> np.ndarray:
    return _LETTERS[buffer]


def join_texts(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Texts:
    """``column`` (strings, null is empty) as one buffer; ``lower`` maps A-Z to a-z."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary())
    n = len(column)
    if column.null_count:
        column = column.fill_null(b"")
    if not n:
        return Texts(np.full(1, 10, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    ends = offsets - offsets[0] + np.arange(n + 1)
    keep = np.ones(len(data) + n + 1, bool)
    keep[ends] = False
    buffer = np.full(len(keep), 10, np.uint8)
    buffer[keep] = _LOWER[data] if lower else data
    return Texts(buffer, ends[:-1] + 1, ends[1:])


def split_words(texts: Texts, breaks: np.ndarray = _SPACE) -> Words:
    """The words of ``texts``; ``breaks`` marks the byte values that part words."""
    space = breaks[texts.buffer]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    counts = np.diff(np.searchsorted(start, np.append(texts.first, len(texts.buffer))))
    return Words(texts, start, end, np.repeat(np.arange(len(texts)), counts), counts)


def windows_within(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every ``width``-word window that lies inside one text."""
    keys = Rolling(words).windows(width)
    whole = np.ones(len(words), bool)
    ends = np.cumsum(counts)
    for back in range(1, width):
        whole[(ends - back)[counts >= back]] = False
    at = np.flatnonzero(whole[: len(keys)])
    return mix(keys[at]), at


def covered(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` items lie in a run of ``width`` that begins at one of the distinct ``starts``."""
    edge = np.zeros(size + width + 1, np.int8)
    edge[starts] += 1
    edge[starts + width] -= 1
    return np.cumsum(edge, dtype=np.int32)[:size] > 0


def text_slices(column: pa.Array | pa.ChunkedArray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most_bytes`` of text each; a longer text stands alone."""
    sizes = np.zeros(len(column), np.int64)
    at = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        sizes[at : at + len(chunk)] = pc.fill_null(pc.binary_length(chunk), 0).to_numpy(zero_copy_only=False)
        at += len(chunk)
    total = np.cumsum(sizes)
    low = 0
    while low < len(sizes):
        before = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield low, high
        low = high


def small_batches(batches: Iterable[pa.RecordBatch], most_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that ``column`` holds about ``most_bytes`` in each."""
    for batch in batches:
        for low, high in text_slices(batch.column(column), most_bytes):
            yield batch.slice(low, high - low)
