"""Document fingerprints from closed syncmers.

A run of ``K`` characters is a closed syncmer when the smallest of its inner
runs of ``S`` characters, by hash, is the first or the last of them.  Whether
it is chosen depends on its own characters alone, so the same passage gives
the same anchors in any document, wherever it stands.

A fingerprint holds every different anchor of the whole text with its first
position, about one for six characters, so it is about as long as the text.

Two fingerprints are compared by position: of the anchors that both hold, the
longest series that stands in the same order in both texts counts.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

K, S = 16, 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _FACTOR
    return (x ^ (x >> _SHIFT)) * _FACTOR


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of the closed syncmers of one text.

    A text shorter than ``K`` characters is one anchor; an empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    if len(codes) < K:
        codes = np.concatenate([codes, np.zeros(K - len(codes), np.uint64)])
    n = len(codes) - S + 1
    inner = codes[:n].copy()
    for j in range(1, S):
        inner *= _FACTOR
        inner += codes[j:n + j]
    inner = _mix(inner)
    width = K - S + 1
    low, have = inner, 1
    while have < width:
        step = min(have, width - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    at = np.flatnonzero((inner[:len(low)] == low) | (inner[width - 1:] == low))
    if not len(at):
        at = np.zeros(1, np.int64)
    value = inner[at]
    for j in (S, 2 * S, K - S):
        value = _mix(value ^ inner[at + j])
    return at, (value >> np.uint64(32)).astype(np.uint32)


@lru_cache(4)  # for rows that compare a text with their neighbours' texts
def fingerprint_of(text: str | None) -> str:
    """All different anchors of a text in the order of their first places, packed as text; '' for no text."""
    at, hashes = anchors(text or "")
    if not len(at):
        return ""
    first = np.sort(np.unique(hashes, return_index=True)[1])
    gaps = np.diff(at[first], prepend=0)
    width = next(w for w in (1, 2, 4, 8) if gaps.max() < 1 << 8 * w)
    packed = bytes([width]) + hashes[first].astype("<u4").tobytes() + gaps.astype(f"<u{width}").tobytes()
    return b64encode(packed).decode()


def anchors_of(fingerprint: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, hashes and positions of a fingerprint's anchors, in the order of the text."""
    if not fingerprint:
        return 0, np.empty(0, np.uint32), np.empty(0, np.int64)
    packed = b64decode(fingerprint)
    width = packed[0]
    count = (len(packed) - 1) // (4 + width)
    gaps = np.frombuffer(packed, f"<u{width}", count, 1 + 4 * count)
    return count, np.frombuffer(packed, "<u4", count, 1), np.cumsum(gaps.astype(np.int64))


def in_order(positions: np.ndarray) -> int:
    """Length of the longest rising series among ``positions``."""
    if (positions[1:] > positions[:-1]).all():
        return len(positions)
    ends: list[int] = []
    for p in positions.tolist():
        at = bisect_left(ends, p)
        ends[at:at + 1] = [p]
    return len(ends)


def likeness_of(one: str, other: str) -> float:
    """Share of anchors that two texts have in the same order, from 0 to 1.

    Twice the common ones over the sum of both, so texts that share half of their
    length come out near 0.5.  Two empty texts are alike.
    """
    if one == other:
        return 1.0
    (n, x, x_at), (m, y, y_at) = anchors_of(one), anchors_of(other)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return 2 * in_order(y_at[j[np.argsort(i)]]) / max(n + m, 1)


def _likeness(one: str | None, other: str | None) -> float | None:
    return None if one is None or other is None else likeness_of(one, other)


# Texts go to Python a hundred at a time; Arrow would gather up to 64 MB of them, and as much again of fingerprints.
def fingerprint(text: Column | str) -> Column:
    """Fingerprint of each whole text; '' for a null or empty one."""
    return F.udf(fingerprint_of, "string", useArrow=False)(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Likeness of two fingerprints, null where either is null."""
    return F.udf(_likeness, "double", useArrow=False)(one, other)
