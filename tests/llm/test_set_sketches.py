"""Sketches of shingle sets never overstate how much two sets differ."""

import numpy as np
import pytest

from fundlake.llm.jaccard import _least_difference, _sketch


@pytest.mark.parametrize("size, other", [(0, 0), (0, 5), (1, 1), (40, 44), (300, 290), (500, 5000)])
@pytest.mark.parametrize("shared", [0, 0.5, 1])
def test_difference_is_bounded_from_below(size, other, shared):
    values = np.unique(np.random.default_rng(size + other).integers(0, 1 << 63, 6000).astype(np.uint64))
    start = size - int(shared * min(size, other))
    x, y = values[:size], values[start : start + other]
    bound = _least_difference(_sketch(x), _sketch(y))
    assert bound == _least_difference(_sketch(y), _sketch(x))
    assert bound <= len(np.setxor1d(x, y))


def test_disjoint_sets_are_told_apart():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 800).astype(np.uint64))
    assert _least_difference(_sketch(values[:400]), _sketch(values[400:])) > 200
