"""Words and word windows of whole text columns, as numpy arrays.

A word is a run of bytes other than ASCII white space (0x20, 0x09 to 0x0D).
Texts arrive as Arrow arrays inside Spark tasks; all work here is on their
UTF-8 buffers at once, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
WINDOW_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where(np.isin(np.arange(256), np.arange(65, 91)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    up, down = np.full(n, BASE), np.full(n, BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Words:
    """Words of several texts: byte positions, 64-bit hashes, and the first word of each text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of `size` consecutive words, and for each word whether a window starts there."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(n, bool)
        total = np.zeros(n - size + 1, np.uint64)
        for j in range(size):
            total *= WINDOW_BASE
            total += self.hashes[j : n - size + 1 + j]
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n) >= size
        return mix(total[room[: n - size + 1]]), room


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ranges of bytes."""
    up, down = _powers(max(22, (len(data)).bit_length()))
    # In place: these arrays are eight times as large as the texts.
    sums = np.zeros(len(data) + 1, np.uint64)
    sums[1:] = BYTE_CODES[data]
    sums[1:] *= up[: len(data)]
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def read_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of an Arrow string array; null counts as an empty text. `lower` lower-cases A-Z first."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or at[-1] == at[0]:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64), none, none, none.view(np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    if lower:
        data = LOWER[data]
    inside = ~IS_SPACE[data]
    before = np.r_[False, inside[:-1]]
    before[at[:-1][at[:-1] < len(data)]] = False
    after = np.r_[inside[1:], False]
    after[at[1:][at[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, at, starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, at))


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold about `most_bytes`; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            done = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, done + most_bytes, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
