"""Hashed words and shingles of Arrow text batches, computed with NumPy.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Every word gets a 64-bit hash; two different
words or shingles share a hash with a chance of about 2^-64, which the
operators accept as equality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
_CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_FORWARD = _powers(_BASE, _CHUNK + 1)
_BACK = _powers(_BASE_INVERSE, _CHUNK + 1)


@dataclass
class Words:
    """Words of a run of texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's words where ``keep`` is true, joined by single spaces."""
        starts, lengths = self.starts[keep], (self.ends - self.starts)[keep]
        bounds = np.concatenate([[0], np.cumsum(keep)])[self.bounds]
        last = np.zeros(len(starts), bool)
        last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
        lengths = lengths + ~last
        to = np.concatenate([[0], np.cumsum(lengths)])
        # Every word is copied with the byte after it, which becomes the space.
        source = np.arange(to[-1]) + np.repeat(starts - to[:-1], lengths)
        out = np.append(self.data, np.uint8(32))[source]
        out[to[1:][~last] - 1] = 32
        offsets = to[bounds].astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(out))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and the offsets of each text; null texts count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, lower: bool = False) -> Words:
    """Word hashes of ``texts``; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_buffers(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    change = inside[1:] != inside[:-1]
    starts = change[:-1] & inside[1:-1]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]
    starts[cut] = True
    starts = np.flatnonzero(starts)
    ends = change[1:] & inside[1:-1]
    ends[cut - 1] = True
    ends = np.flatnonzero(ends) + 1
    table = _LOWER_VALUES if lower else _BYTE_VALUES
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # Words up to the chunk size; one longer word is hashed on its own.
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _CHUNK, "right")))
        first, last = int(starts[at]), int(ends[to - 1])
        if last - first > _CHUNK:
            hashes[at] = _long_word(table[data[first:last]])
        else:
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum(table[data[first:last]] * _FORWARD[:last - first], out=sums[1:])
            a, b = starts[at:to] - first, ends[at:to] - first
            hashes[at:to] = (sums[b] - sums[a]) * _BACK[a]
        at = to
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data)


def _long_word(values: np.ndarray) -> np.uint64:
    total, scale = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for i in range(0, len(values), _CHUNK):
        part = values[i:i + _CHUNK]
        total += scale * np.sum(part * _FORWARD[:len(part)], dtype=np.uint64)
        scale = scale * _FORWARD[_CHUNK]
    return total[0]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, span, at = np.zeros(n, np.uint64), 1, 0
    block = hashes
    left = size
    # Runs of 1, 2, 4, ... words are combined by the binary digits of size.
    while left:
        if left & 1:
            total = total * _power(span) + block[at:at + n]
            at += span
        left >>= 1
        if left:
            block = block[:-span] * _power(span) + block[span:]
            span *= 2
    return mix(total + np.uint64(size))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_SHINGLE_BASE), n, 1 << 64))


def shingle_set(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingle hashes of one text's words.

    Fewer than ``size`` words form a single shingle; no words, none.
    """
    if not len(hashes):
        return hashes
    return _distinct(windows(hashes, min(size, len(hashes))))


def _distinct(values: np.ndarray) -> np.ndarray:
    out = np.sort(values)
    new = out[1:] != out[:-1]
    return out if new.all() else np.append(out[:1], out[1:][new])


def shingle_sets(words: Words, size: int = SHINGLE) -> list[np.ndarray]:
    """The :func:`shingle_set` of every text of ``words``."""
    # One pass hashes the runs of all texts; those that reach into the next text are left out.
    runs = windows(words.hashes, size)
    bounds = words.bounds.tolist()
    return [_distinct(runs[a:b - size + 1]) if b - a >= size else shingle_set(words.hashes[a:b], size)
            for a, b in zip(bounds, bounds[1:], strict=False)]


def sliced(batches: Iterator[pa.RecordBatch], text: str, budget: int = 4 << 20, row_bytes: int = 0
           ) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``budget`` bytes of text or one row.

    ``row_bytes`` is what a row takes besides its text, so that many short texts stay within the budget too.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64) + row_bytes * np.arange(1, len(sizes) + 1)
        at, done = 0, 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, done + budget, "right")))
            yield batch.slice(at, to - at)
            at, done = to, int(total[to - 1])
