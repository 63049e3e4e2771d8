"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each set element is hashed to one exponentially distributed value per register. A register stores
its minimum value ``x`` as ``floor(1 - log(x) / log(BASE))``, clipped to 16 bits. The sketch of a
union is therefore the register-wise maximum, and two sets match in a register with a probability
of at least their Jaccard similarity.
"""

import numpy as np

from meterflow.llm.ragged import Ragged
from meterflow.llm.shingles import GOLDEN_GAMMA, mix64

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_EPSILON = 1e-12


def sketch_sets(sets: Ragged, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of well-mixed 64-bit hashes. Empty sets get zeros."""
    elements = sets.values.astype(np.uint32)
    non_empty = sets.lengths > 0
    starts = sets.offsets[:-1][non_empty]
    seeds = mix64(np.arange(1, n_registers + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    multipliers = (seeds >> 32).astype(np.uint32) | 1
    increments = seeds.astype(np.uint32)

    # The uniform-to-exponential transform preserves order, so apply it after taking the minimum.
    min_hashes = np.empty((n_registers, len(starts)), np.uint32)
    hashes = np.empty_like(elements)
    for register in range(n_registers):
        np.multiply(elements, multipliers[register], out=hashes)
        hashes += increments[register]
        min_hashes[register] = np.minimum.reduceat(hashes, starts)
    exponential = -np.log1p(-(min_hashes.T + 0.5) / 2**32) / RATE

    sketches = np.zeros((len(sets), n_registers), REGISTER_DTYPE)
    levels = np.floor(1 - np.log(exponential) / np.log(BASE))
    sketches[non_empty] = levels.clip(0, np.iinfo(REGISTER_DTYPE).max)
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union for each pair of sketches."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sketches with known set sizes.

    Based on the number of registers where the left sketch is above, below or equal to the right.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(left > right, axis=1)
        self._less = np.count_nonzero(left < right, axis=1)
        self._registers = left.shape[1]
        self._equal = self._registers - self._greater - self._less
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._right_share = 1 - self._left_share

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity``, up to a per-pair constant."""
        p_greater = _greater_register_probability(
            self._left_share - self._right_share * similarity
        )
        p_less = _greater_register_probability(
            self._right_share - self._left_share * similarity
        )
        outcomes = [
            (self._greater, p_greater),
            (self._less, p_less),
            (self._equal, 1 - p_greater - p_less),
        ]
        return sum(
            count * np.log(np.maximum(prob, _EPSILON)) for count, prob in outcomes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form for a base close to 1."""
        u, v = self._left_share, self._right_share
        left = u**2 * (self._equal + self._less)
        right = v**2 * (self._equal + self._greater)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._less * self._greater * (u * v) ** 2
        )
        return (left + right - root) / (2 * self._registers * u * v)

    def may_reach(self, threshold: float, log_odds: float) -> np.ndarray:
        """Return whether each pair's similarity could reach ``threshold``.

        The set sizes must allow it, and no lower similarity may be more than ``exp(log_odds)``
        times as likely.
        """
        min_share = np.minimum(self._left_share, self._right_share)
        is_feasible = min_share / (1 - min_share) >= threshold - _EPSILON
        capped_estimate = np.minimum(self.estimate(), threshold)
        return is_feasible & (
            self.log_at(capped_estimate) - self.log_at(threshold) <= log_odds
        )


def _greater_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater than the other set's.

    ``exclusive_share`` is the fraction of the union found only in this set.
    """
    return -np.log1p(-np.maximum(exclusive_share, 0) * (BASE - 1) / BASE) / np.log(BASE)
