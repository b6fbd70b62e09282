"""Words and n-grams of Arrow text columns as numpy arrays, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_RANDOM = np.random.default_rng(20240229)
_RAW_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_BYTES = _RAW_BYTES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(_BASE, -1, 2**64)
_SEGMENT = 1 << 18  # bytes hashed at once; bounds the working memory


def powers(count: int, base: int = _BASE) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = powers(_SEGMENT)
_DOWN = powers(_SEGMENT, INVERSE_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a column: byte ranges in ``data``; row i holds words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z lower-cased unless told otherwise."""
        values = _FOLDED_BYTES if fold_case else _RAW_BYTES
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + _SEGMENT, "right")))
            out[at:to] = self._hash_range(at, to, low, values)
            at = to
        return mix(out)

    def _hash_range(self, at: int, to: int, low: int, byte_values: np.ndarray) -> np.ndarray:
        size = int(self.ends[to - 1] - low)
        values = byte_values[self.data[low:low + size]]
        if size > _SEGMENT:  # a single word longer than a segment
            return np.add.reduce(values * powers(size), keepdims=True)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * _UP[:size], out=sums[1:])
        starts = self.starts[at:to] - low
        return (sums[self.ends[at:to] - low] - sums[starts]) * _DOWN[starts]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row; null counts as empty."""
    binary = column.cast(pa.string()).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find the words of each row: maximal runs of bytes that are not separators."""
    data, offsets = text_bytes(column)
    inside = ~separators[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], finishes[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per row, and the offset of each row.

    A row with fewer words has its whole sequence as one shingle; a row without words has none.
    """
    hashes, first = words.hashes(), words.first
    count = len(hashes)
    last = np.repeat(first[1:], np.diff(first))  # end of the row that each word is in
    chain = np.full(count, 1, np.uint64)
    position = np.arange(count)
    for step in range(size):
        at = position + step
        chain = mix(chain + np.where(at < last, hashes[np.minimum(at, count - 1)] if count else 0, 0)
                    .astype(np.uint64)) * np.uint64(_BASE)
    keep = position + size <= last
    short = (np.diff(first) > 0) & (np.diff(first) < size)
    keep[first[:-1][short]] = True
    sets, offsets = [], np.zeros(len(first), np.int64)
    for row in range(len(first) - 1):
        span = slice(first[row], first[row + 1])
        own = np.unique(chain[span][keep[span]])
        sets.append(own)
        offsets[row + 1] = offsets[row] + len(own)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), offsets


def byte_gram_counts(data: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Share of each hashed run of ``size`` bytes in the ranges of ``data``, as (ranges, 2**bits).

    ``offsets`` are ascending; range i is ``offsets[i]:offsets[i + 1]``.  Runs at the end of a
    range reach into the next bytes; a range shorter than ``size`` at the very end counts none.
    """
    rows, dims = len(offsets) - 1, 1 << bits
    code = np.zeros(max(len(data) - size + 1, 0), np.uint32)
    for step in range(size):
        code = (code + data[step:step + len(code)]) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
    code = (code * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)
    row = np.repeat(np.arange(rows), np.diff(offsets))[:len(code)]
    counts = np.bincount(row * dims + code, minlength=rows * dims).reshape(rows, dims)
    return (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)
