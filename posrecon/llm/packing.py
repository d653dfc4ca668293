"""Compact forms of sorted numbers and small counts, for messages between blocks and shards."""

from __future__ import annotations

import numpy as np


def _low_bits(size: int, top: int) -> int:
    return (top // max(size, 1)).bit_length() - 1 if size < top else 0


def pack(numbers: np.ndarray, top: int) -> bytes:
    """Ascending numbers below ``top`` in little more than log2(top / count) bits each.

    The low bits stand as they are; the high ones are the gaps between set bits.
    """
    numbers = numbers.astype(np.uint64)
    low = _low_bits(len(numbers), top)
    high = np.zeros((int(numbers[-1]) >> low) + len(numbers) if len(numbers) else 0, np.uint8)
    high[(numbers >> np.uint64(low)).astype(np.int64) + np.arange(len(numbers))] = 1
    lows = np.unpackbits(numbers.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low]
    return np.packbits(np.concatenate([lows.ravel(), high])).tobytes()


def unpack(packed: bytes, size: int, top: int) -> np.ndarray:
    low = _low_bits(size, top)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8))
    lows = np.zeros((size, 64), np.uint8)
    lows[:, :low] = bits[:size * low].reshape(size, low)
    high = np.flatnonzero(bits[size * low:])[:size] - np.arange(size)
    return (high << low) + np.packbits(lows, axis=1, bitorder="little").view(np.int64).ravel()


def planes(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: the upper ones are mostly alike and compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()
