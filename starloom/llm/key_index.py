"""An immutable integer hash table with linear probing and vectorized lookups."""

import numpy as np

from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Maps distinct, non-negative keys to their array indices. Missing keys map to ``absent``."""

    def __init__(self, keys: np.ndarray) -> None:
        self.absent = len(keys)
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys = np.append(keys, -1)
        self._slots = np.full(1 << self._bits, self.absent, np.int32)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            is_empty = self._slots[slots] == self.absent
            self._slots[slots[is_empty]] = pending[is_empty]
            has_collision = self._slots[slots] != pending
            pending = pending[has_collision]
            slots = slots[has_collision] - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = self._first_slots(keys)
        indices = self._slots[slots].astype(np.intp)
        pending = np.flatnonzero(self._holds_another(indices, keys))
        while len(pending):
            slots[pending] -= 1
            indices[pending] = self._slots[slots[pending]]
            pending = pending[self._holds_another(indices[pending], keys[pending])]
        return indices

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_MULTIPLIER >> 64 - self._bits).view(
            np.int64
        )

    def _holds_another(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (indices != self.absent) & (self._keys[indices] != keys)
