"""Vectorised 64-bit hashing. All arithmetic is modulo 2**64."""

from functools import lru_cache

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PrefixHashes:
    """Polynomial rolling hashes of every prefix of a sequence, for constant-time substring hashing."""

    def __init__(self, symbols: np.ndarray, seed: int = 0):
        self._powers, inverse_powers = _power_tables(seed)
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        # Horner's rule as a cumulative sum: divide each symbol by its power of the base, sum, then multiply back.
        for start in range(0, len(symbols), _BLOCK_SIZE):
            block = symbols[start : start + _BLOCK_SIZE]
            terms = block * inverse_powers[1 : len(block) + 1]
            terms[:1] += self._prefixes[start]
            self._prefixes[start + 1 : start + 1 + len(block)] = (
                np.cumsum(terms) * self._powers[1 : len(block) + 1]
            )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the substrings with the given start offsets and lengths."""
        if np.max(lengths, initial=0) <= _BLOCK_SIZE:
            powers = self._powers[lengths]
        else:
            powers = np.power(self._powers[1], np.asarray(lengths, np.uint64))
        return self._prefixes[starts + lengths] - self._prefixes[starts] * powers

    def sliding(self, length: int) -> np.ndarray:
        """Hash every sliding window of ``length`` symbols, in order. ``length`` must not exceed ``_BLOCK_SIZE``."""
        return self._prefixes[length:] - self._prefixes[:-length] * self._powers[length]


@lru_cache(maxsize=8)
def _power_tables(seed: int) -> tuple[np.ndarray, np.ndarray]:
    # A base congruent to 3 modulo 8 is invertible and has the longest possible period.
    base = int(mix64(np.array([seed + 1], np.uint64) * GOLDEN_RATIO)[0]) & ~7 | 3
    exponents = np.arange(_BLOCK_SIZE + 1, dtype=np.uint64)
    return np.power(np.uint64(base), exponents), np.power(
        np.uint64(pow(base, -1, 1 << 64)), exponents
    )
