"""Deterministic, vectorised 64-bit feature hashing."""

from functools import reduce

import numpy as np

from reelkin.llm.common.ragged import Ragged

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(*arrays: np.ndarray, salt: int = 0) -> np.ndarray:
    """Combine integer arrays element-wise into 64-bit hashes."""

    def mix(state: np.ndarray, values: np.ndarray) -> np.ndarray:
        state = (state ^ values.astype(np.uint64)) * _MULTIPLIER
        return state ^ (state >> np.uint64(29))

    return reduce(mix, arrays, np.uint64((salt + 1) << 48))


def hash_words(words: Ragged) -> np.ndarray:
    """Hash each row of code points, ignoring the case of Latin letters."""
    position = np.arange(len(words.values)) - np.repeat(
        words.bounds[:-1], words.lengths
    )
    return words.sums(
        combine_hashes(combine_hashes(position << 21 | words.values | 0x20)), np.uint64
    )
