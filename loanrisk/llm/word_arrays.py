"""Words of many texts as NumPy arrays: places, fingerprints, and fingerprints of any run of words.

A fingerprint is a polynomial in a fixed odd base, modulo 2^64, over random values of its
elements.  It depends on nothing but the words, so every task names equal words alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(29).integers(1, 2**64, 256, dtype=np.uint64)
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class RunPrints:
    """Fingerprints of any run ``[start, end)`` of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        size = 1 << max(16, int(len(values)).bit_length())
        self.inverse = _powers(pow(base, -1, 1 << 64), size)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(base, size)[:len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class TextWords:
    """The words of an Arrow array of texts; null is taken as empty.

    ``start, end`` are places of each word in ``data``, the texts' joined UTF-8 bytes.  The
    words of text k are ``first[k]`` up to ``first[k + 1]``.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        places = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8))[places[0]:places[-1]]
        places = places - places[0]
        size = len(self.data)
        inside = np.zeros(size + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[self.data]
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        starts[places] = inside[places + 1]  # a text ends its last word even if the next one starts with a word
        ends[places] = inside[places]
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, places)

    def prints(self) -> np.ndarray:
        return RunPrints(_BYTE_VALUES[self.data]).of(self.start, self.end)


def in_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``CHUNK_BYTES`` of text, and whole texts always."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.cumsum(np.diff(np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
