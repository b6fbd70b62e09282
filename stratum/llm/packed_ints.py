"""Patched frame-of-reference coding of integers in blocks of 128.

Each block stores its minimum and, bit-packed, the low bits of every value's distance from it.  The width
is the one that 90 percent of the block's values fit into; the high bits of the others go to an exception
list.  ``starts`` holds the byte at which each block begins, so any range is read without the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 128
FITTING = 0.9


@dataclass
class Packed:
    """Coded integers; every field but ``count`` is a numpy array."""

    count: int
    minima: np.ndarray  # uint32 per block
    starts: np.ndarray  # uint32 per block and one more: the end of the last
    bits: np.ndarray  # uint8, the packed blocks one after the other
    exceptions: np.ndarray  # uint32, ascending positions of values with high bits
    high: np.ndarray  # uint32, those high bits


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)


def pack(values: np.ndarray) -> Packed:
    """Code unsigned 32-bit integers; the last block is filled up with its last value."""
    count = len(values)
    blocks = -(-count // BLOCK)
    padded = np.empty(blocks * BLOCK, np.uint32)
    padded[:count] = values
    padded[count:] = values[-1] if count else 0
    rows = padded.reshape(blocks, BLOCK)
    minima = rows.min(1) if blocks else np.zeros(0, np.uint32)
    rows = rows - minima[:, None]
    widths = _bit_length(np.partition(rows, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)])
    high = (rows.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype(np.uint32).ravel()
    exceptions = np.flatnonzero(high[:count]).astype(np.uint32)
    starts = np.zeros(blocks + 1, np.uint32)
    np.cumsum(widths * (BLOCK // 8), out=starts[1:])
    bits = np.empty(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        for part in np.array_split(own, -(-len(own) // 1024)):
            planes = (rows[part][:, None, :] >> np.arange(width, dtype=np.uint32)[None, :, None]) & np.uint32(1)
            packed = np.packbits(planes.astype(np.uint8).reshape(len(part), -1), axis=1)
            bits[starts[part][:, None] + np.arange(packed.shape[1])] = packed
    return Packed(count, minima, starts, bits, exceptions, high[exceptions])


def unpack(packed: Packed, first: int = 0, last: int | None = None) -> np.ndarray:
    """The integers at positions ``first`` to ``last`` (excluded), read from their blocks only."""
    last = packed.count if last is None else min(last, packed.count)
    if first >= last:
        return np.zeros(0, np.uint32)
    low, end = first // BLOCK, -(-last // BLOCK)
    starts = packed.starts[low:end + 1].astype(np.int64)
    widths = np.diff(starts) // (BLOCK // 8)
    out = np.zeros((end - low, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        for part in np.array_split(own, -(-len(own) // 1024)):
            coded = packed.bits[starts[part][:, None] + np.arange(width * (BLOCK // 8))]
            planes = np.unpackbits(coded, axis=1).reshape(len(part), width, BLOCK)
            for plane in range(width):
                out[part] |= planes[:, plane].astype(np.uint32) << np.uint32(plane)
    flat = out.ravel()
    span = slice(*np.searchsorted(packed.exceptions, [low * BLOCK, end * BLOCK]))
    at = packed.exceptions[span].astype(np.int64) - low * BLOCK
    flat[at] |= packed.high[span] << widths[at // BLOCK].astype(np.uint32)
    flat += np.repeat(packed.minima[low:end], BLOCK)
    return flat[first - low * BLOCK:last - low * BLOCK]
