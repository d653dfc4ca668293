"""Packed numbers return as they were."""

import numpy as np
import pytest

from posrecon.llm.packing import from_planes, pack, planes, unpack


@pytest.mark.parametrize("top", [1 << 12, 1 << 24, 1 << 40])
@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_sorted_numbers(size, top):
    numbers = np.sort(np.random.default_rng(size).integers(0, top, size).astype(np.uint64))
    packed = pack(numbers, top)
    assert (unpack(packed, size, top) == numbers).all() and 8 * len(packed) <= size * (np.log2(top / max(size, 1)) + 3) + 80


def test_planes():
    numbers = np.array([0, 7, -1, 1 << 40])
    assert (from_planes(planes(numbers), np.int64) == numbers).all() and len(from_planes(b"", np.uint32)) == 0
