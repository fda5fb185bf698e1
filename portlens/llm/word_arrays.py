"""Words of a batch of texts as flat numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A batch of texts becomes one byte buffer; words are
rows of flat arrays, and each text owns one contiguous range of them. Hashes
are 64-bit and depend on a word's bytes alone, so every task computes the same
ones. A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time: bounds working memory to some 50 times this.
SEGMENT_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MULTIPLIER = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio, odd


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _PowerTable:
    """Powers of the multiplier and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_MULTIPLIER, n)
            self.down = _powers(pow(_MULTIPLIER, -1, 1 << 64), n)
        return self.up, self.down


_TABLE = _PowerTable()


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of 64-bit values; runs are in order and do not overlap."""
    up, down = _TABLE.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, up[: len(values)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + SEGMENT_BYTES, "right")))
        size = int(ends[last - 1]) - base
        up, down = _TABLE.upto(max(size + 1, SEGMENT_BYTES if len(data) > SEGMENT_BYTES else 1))
        sums = np.zeros(size + 1, np.uint64)
        np.multiply(_BYTE_VALUES[data[base : base + size]], up[:size], out=sums[1:])
        np.cumsum(sums, out=sums)
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out)


def small_batches(batches: Iterable[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a few MB of ``column``'s text, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < batch.num_rows:
            done = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + SEGMENT_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset of each text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of several texts: text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and each text's range of them.

        A text with fewer words, but at least one, has its whole word sequence
        as its only run.
        """
        counts = np.diff(self.bounds)
        runs = np.maximum(counts - (n - 1), np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(runs)])
        first = np.repeat(self.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
        length = np.repeat(np.minimum(counts, n), runs)
        out = np.zeros(len(first), np.uint64)
        for k in range(n):
            there = k < length
            word = self.hashes[np.minimum(first + k, max(len(self.hashes) - 1, 0))] if len(self.hashes) else out
            out = np.where(there, mix(out * np.uint64(_MULTIPLIER) + word), out)
        return out, bounds


def split_words(texts: pa.Array, lower: bool) -> Words:
    """Split texts into words; ``lower`` turns A-Z into a-z and leaves other letters."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    word = ~_SPACE[data]
    outside = np.ones(len(data) + 1, bool)
    outside[1:] = ~word
    starts = np.flatnonzero(word & (outside[:-1] | edge[:-1]))
    outside[:-1] = ~word
    outside[-1] = True
    ends = np.flatnonzero(word & (outside[1:] | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, at), span_hashes(data, starts, ends))
