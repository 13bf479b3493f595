"""SetSketch (Ertl, 2021): summarize a set in a fixed number of 16-bit registers.

For each register, every element has an exponentially distributed hash. The register stores the
minimum hash on a logarithmic scale, truncated to 16 bits. The sketch of a union is the element-wise
maximum of the input sketches. A register's collision probability is at least the Jaccard
similarity of the two sets, so registers can be banded for locality-sensitive hashing.
"""

import math
from functools import cached_property

import numpy as np

from blotter.llm.batches import mix_bits

# The paper's parameters for 16-bit registers, which cover cardinalities from 1 to 10 ** 18.
_BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max

# The SplitMix64 increment. Each element seeds its own stream of random numbers.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_REGISTER_BITS = 20
_DRAWS_PER_BATCH = 1 << 19


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, registers: int
) -> np.ndarray:
    """Build one row of registers per set from the sets' concatenated 64-bit elements.

    Each element generates ascending points with exponential spacings, each assigned to a random
    register. It stops once its points exceed all of its set's minima, usually after one or two.
    """
    minima = np.full((len(offsets) - 1, registers), np.inf)
    set_ids = np.repeat(np.arange(len(minima)), np.diff(offsets))
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        steps = max(1, min(num_drawn // 2, _DRAWS_PER_BATCH // len(elements)))
        counters = np.arange(num_drawn + 1, num_drawn + steps + 1, dtype=np.uint64)
        draws = mix_bits(elements + (counters * _GAMMA)[:, None])
        points = -np.log(((draws >> _REGISTER_BITS) + 0.5) / (1 << 64 - _REGISTER_BITS))
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        register = (draws & (1 << _REGISTER_BITS) - 1).view(
            np.int64
        ) * registers >> _REGISTER_BITS
        np.minimum.at(
            minima.ravel(), (set_ids * registers + register).ravel(), points.ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        num_drawn += steps
    levels = np.floor(1 - np.log(minima / (_RATE * registers)) / math.log(_BASE))
    return np.clip(levels, 0, _MAX_REGISTER_VALUE).astype(np.uint16)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union for each pair of sketches."""
    return np.maximum(left, right)


class JointLikelihood:
    """The likelihood of a Jaccard similarity for pairs of sketches with known set cardinalities."""

    def __init__(self, left: np.ndarray, right: np.ndarray, left_size, right_size):
        self._greater = np.count_nonzero(left > right, axis=1)
        self._less = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._greater - self._less
        self._left_share = left_size / (left_size + right_size)
        self._most = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        left = self._left_share
        right = 1 - self._left_share
        p_greater = _greater_register_probability(left - right * similarity)
        p_less = _greater_register_probability(right - left * similarity)
        unequal_terms = self._greater * np.log(p_greater) + self._less * np.log(p_less)
        return unequal_terms + self._equal * np.log1p(-p_greater - p_less)

    @cached_property
    def estimate(self) -> np.ndarray:
        """The maximum-likelihood similarity, to within about 0.001.

        Uses bisection, which is valid because the log-likelihood is concave.
        """
        midpoint, step = self._most / 2, self._most / 2
        for _ in range(10):
            step = step / 2
            is_increasing = self.log_likelihood(midpoint + 1e-6) > self.log_likelihood(
                midpoint
            )
            midpoint = midpoint + np.where(is_increasing, step, -step)
        return midpoint

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rejects a similarity of `threshold` or more.

        By the Chernoff bound, the false negative rate is at most `miss_rate`.
        """
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(self.estimate)
        plausible = (self.estimate >= threshold) | (log_ratio > math.log(miss_rate))
        return plausible & (self._most >= threshold)


def _greater_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a register is greater in one set's sketch than in the other's.

    `exclusive_share` is the fraction of the union that belongs only to the first set.
    """
    return -np.log1p(-np.maximum(exclusive_share, 1e-12) * (1 - 1 / _BASE)) / math.log(
        _BASE
    )
