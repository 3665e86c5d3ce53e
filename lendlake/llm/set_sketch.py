"""SetSketch (Ertl, 2021): compact registers that are mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element seeds an ascending sequence of points with exponentially distributed gaps, and each point is
assigned to a random register. A register stores its minimum point x across all elements, quantized to the
integer floor(1 - log_BASE(x)).
"""

import math
from itertools import count

import numpy as np

from lendlake.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices

REGISTER = np.dtype("<u2")
REGISTERS = 192
# These values let 16 bits cover sets of 1 to 10^18 elements. RATE is one element's point density per register.
BASE = 1.001
RATE = 20.0

_GRID = np.linspace(0, 1, 33)


def sketch(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes. An empty set yields all zeros.

    An element stops generating points once they exceed every register minimum of its set, so most elements
    of a large set generate only one.
    """
    minima = np.full((len(offsets) - 1, REGISTERS), np.inf)
    set_ids = parent_indices(np.diff(offsets))
    last_points = np.zeros(len(elements))
    n_generated = 0
    for iteration in count():
        steps = min(2 ** (iteration // 2), 64)
        bits = mix64(
            elements
            + np.arange(n_generated + 1, n_generated + steps + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_RATIO_64
        )
        gaps = np.log(((bits >> 20) + 0.5) * 2.0**-44) * (-1 / (RATE * REGISTERS))
        points = last_points + (gaps.cumsum(axis=0) if steps > 1 else gaps)
        register_indices = set_ids * REGISTERS + (
            (bits & 0xFFFFF) * REGISTERS >> 20
        ).view(np.int64)
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())

        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        if not len(active):
            return (
                np.floor(1 - np.log(minima) / math.log(BASE))
                .clip(0, np.iinfo(REGISTER).max)
                .astype(REGISTER)
            )
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_generated = n_generated + steps


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width, in registers, whose false negative rate at `similarity` is <= `miss_rate`."""
    for width in range(REGISTERS, 0, -1):
        if (1 - similarity**width) ** (REGISTERS // width) <= miss_rate:
            return width
    raise ValueError(
        f"{REGISTERS} registers cannot find sets with a similarity as low as {similarity}"
    )


class JointEstimate:
    """Maximum-likelihood estimate of the Jaccard similarity between one non-empty set and each of several others.

    Combines the counts of greater, smaller and equal registers with both set sizes, which is more
    precise than the fraction of equal registers alone.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(registers > other_registers, axis=1)
        self._smaller = np.count_nonzero(registers < other_registers, axis=1)
        self._own_share = size / (size + other_sizes)
        candidates = _GRID[:, None] * (
            np.minimum(size, other_sizes) / np.maximum(size, other_sizes)
        )
        best_indices = self._log_likelihood(candidates).argmax(axis=0)
        self.similarity = candidates[best_indices, np.arange(len(other_sizes))]

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return true where a likelihood-ratio test cannot rule out a similarity of at least `threshold`."""
        log_ratio = self._log_likelihood(self.similarity) - self._log_likelihood(
            threshold
        )
        return (self.similarity >= threshold) | (log_ratio <= -math.log(miss_rate))

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        share = self._own_share
        other_share = 1 - self._own_share
        p_greater = _exceedance_probability(share - other_share * similarity)
        p_smaller = _exceedance_probability(other_share - share * similarity)
        equal_count = REGISTERS - self._greater - self._smaller
        unequal_term = self._greater * np.log(p_greater) + self._smaller * np.log(
            p_smaller
        )
        return unequal_term + equal_count * np.log(
            np.maximum(1 - p_greater - p_smaller, 1e-300)
        )


def _exceedance_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the greater register, given the fraction of the union exclusive to it."""
    return np.maximum(
        -np.log1p(-exclusive_share * (BASE - 1) / BASE) / math.log(BASE), 1e-300
    )
