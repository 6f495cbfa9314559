"""A keyed permutation of any range of integers (Black and Rogaway, 2002).

A Feistel network permutes all integers of a given bit width. Cycle-walking reapplies it until the
result is in range, which takes fewer than two passes on average. Each index is mapped
independently, so no lookup table or sort is needed.
"""

from dataclasses import dataclass

import numpy as np

from holdfast.llm.texts import derive_keys, splitmix64_mix

_NUM_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A deterministic permutation of 0 to ``size - 1``, seeded by ``key``."""

    size: int
    key: int

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted slot."""
        return self._walk(indices, range(_NUM_ROUNDS))

    def inverse(self, slots: np.ndarray) -> np.ndarray:
        """Map each slot back to its original index."""
        return self._walk(slots, range(_NUM_ROUNDS)[::-1])

    def _walk(self, values: np.ndarray, rounds: range) -> np.ndarray:
        values = np.array(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Expected numbers from 0 to {self.size - 1}")
        pending = np.arange(len(values))
        while pending.size:
            values[pending] = self._network(values[pending], rounds)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        """Apply self-inverse rounds that each XOR one half with a keyed hash of the other."""
        bits = max((self.size - 1).bit_length(), 2)
        low_mask = (1 << bits // 2) - 1
        masks = low_mask, (1 << bits) - 1 - low_mask
        keys = derive_keys(self.key, _NUM_ROUNDS)
        for i in rounds:
            source_mask = masks[i % 2]
            target_mask = masks[1 - i % 2]
            values = (
                values ^ splitmix64_mix(values & source_mask ^ keys[i]) & target_mask
            )
        return values
