"""Patched frame-of-reference coding of integer ids, in blocks that can be read one by one.

Layout, little-endian: the header ``n_ids, n_blocks, n_outliers`` (uint32), then
the arrays block minimum (uint32), bit width (uint8), start of the block's packed
bits in bytes (uint32), number of outliers before the block (uint32), the packed
bits, the outliers' places in their blocks (uint8) and their full differences
(uint32).  A block holds 128 ids; the last one is filled up with its last id.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
HEADER = 12


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack(ids: np.ndarray, percentile: int = 90) -> bytes:
    """Code uint32 ids.  A block's width fits ``percentile`` per cent of its differences from its minimum."""
    n = len(ids)
    if not n:
        return np.zeros(3, "<u4").tobytes()
    blocks = -(-n // BLOCK)
    grid = np.concatenate([ids, np.full(blocks * BLOCK - n, ids[-1], ids.dtype)]).astype(np.uint32)
    grid = grid.reshape(blocks, BLOCK)
    low = grid.min(axis=1)
    grid = grid - low[:, None]
    place = min(BLOCK - 1, BLOCK * percentile // 100)
    width = _bit_length(np.partition(grid, place, axis=1)[:, place])
    outlier = (grid.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    row, at = np.nonzero(outlier)
    before = np.concatenate([[0], np.cumsum(outlier.sum(axis=1))[:-1]])
    taken = width.astype(np.int64) * (BLOCK // 8)
    start = np.concatenate([[0], np.cumsum(taken)[:-1]])
    bits = np.zeros(int(taken.sum()), np.uint8)
    for w in map(int, np.unique(width)):
        if w:
            rows = np.flatnonzero(width == w)
            size = -(-w // 8)
            part = grid[rows].astype(">u4").view(np.uint8).reshape(len(rows), BLOCK, 4)[:, :, 4 - size:]
            part = np.unpackbits(part, axis=2)[:, :, 8 * size - w:]
            packed = np.packbits(part.reshape(len(rows), BLOCK * w), axis=1)
            bits[start[rows][:, None] + np.arange(packed.shape[1])] = packed
    return b"".join(x.tobytes() for x in (
        np.array([n, blocks, len(at)], "<u4"), low.astype("<u4"), width, start.astype("<u4"), before.astype("<u4"),
        bits, at.astype(np.uint8), grid[row, at].astype("<u4")))


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from position ``first`` up to ``last``; only the blocks that hold them are decoded."""
    n, blocks, outliers = map(int, np.frombuffer(data, "<u4", 3))
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    at = HEADER
    fields = []
    for kind, size in (("<u4", 4), ("u1", 1), ("<u4", 4), ("<u4", 4)):
        fields.append(np.frombuffer(data, kind, blocks, at))
        at += size * blocks
    low, width, start, before = fields
    bits_at = at
    tail = len(data) - 5 * outliers
    places = np.frombuffer(data, "u1", outliers, tail)
    values = np.frombuffer(data, "<u4", outliers, tail + outliers)
    a, b = first // BLOCK, -(-last // BLOCK)
    grid = np.zeros((b - a, BLOCK), np.uint32)
    bits = np.frombuffer(data, "u1", tail - bits_at, bits_at)
    for w in map(int, np.unique(width[a:b])):
        if w:
            rows = np.flatnonzero(width[a:b] == w)
            packed = bits[start[a:b][rows].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)]
            size = -(-w // 8)
            part = np.zeros((len(rows), BLOCK, 8 * size), np.uint8)
            part[:, :, 8 * size - w:] = np.unpackbits(packed, axis=1).reshape(len(rows), BLOCK, w)
            full = np.zeros((len(rows), BLOCK, 4), np.uint8)
            full[:, :, 4 - size:] = np.packbits(part, axis=2)
            grid[rows] = full.view(">u4")[:, :, 0]
    lo = int(before[a])
    hi = int(before[b]) if b < blocks else outliers
    counts = np.diff(np.append(before[a:b].astype(np.int64), hi))
    grid[np.repeat(np.arange(b - a), counts), places[lo:hi]] = values[lo:hi]
    return (grid + low[a:b, None]).reshape(-1)[first - a * BLOCK:last - a * BLOCK]
