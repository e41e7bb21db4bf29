"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl 2020)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from tallyhouse.llm.common.hashing import GOLDEN_RATIO, PrefixHashes, mix64
from tallyhouse.llm.common.words import split_words

_HALF_BITS = np.uint64(32)


class Shingles(NamedTuple):
    """The distinct shingles of each text, in flat arrays delimited by ``offsets``. Weights sum to 1 per text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of_text(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of the text at ``index``."""
        text_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Extract weighted shingles of ``shingle_size`` words. A shorter text yields one shingle, or none if it has no words.

    A shingle that occurs ``n`` times has a weight proportional to ``1 + ln n``, so repeated phrases do not dominate.
    """
    words = split_words(texts)
    counts = np.where(
        words.counts >= shingle_size, words.counts - shingle_size + 1, words.counts > 0
    )
    text_ids = counts_to_group_ids(counts)
    lengths = np.minimum(words.counts, shingle_size)[text_ids]
    hashes = mix64(
        PrefixHashes(words.hashes).of(
            concat_ranges(words.offsets[:-1], counts), lengths
        )
    )
    # Dictionary ids are assigned in order of first occurrence, which keeps each text's shingles contiguous.
    shingle_ids = (
        pa.array(hashes + text_ids.astype(np.uint64) * GOLDEN_RATIO)
        .dictionary_encode()
        .indices.to_numpy()
    )
    first_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(shingle_ids), prepend=-1)
    )
    text_ids = text_ids[first_indices]
    weights = 1 + np.log(np.bincount(shingle_ids))
    weights /= np.bincount(text_ids, weights)[text_ids]
    return Shingles(
        hashes[first_indices],
        weights,
        counts_to_offsets(np.bincount(text_ids, minlength=len(texts))),
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Return ``size`` shingle hashes per text. Two texts match at each position with probability equal to their similarity.

    Every shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a random register,
    which stores the shingle with the earliest arrival. A shingle stops once its arrival time exceeds that of every
    register of its text, so a long text costs little more than one arrival per shingle. Texts without shingles get zeros.
    """
    counts = np.diff(shingles.offsets)
    min_times = np.full(len(counts) * size, np.inf)
    signatures = np.zeros(len(counts) * size, np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    text_ids = counts_to_group_ids(counts)
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        # Draw more arrivals on each pass, so a text with few shingles fills its registers in few passes.
        draws = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        bits = mix64(hashes + draws[:, None] * GOLDEN_RATIO)
        wait_times = -np.log((bits.astype(np.uint32) + 0.5) / 2**32)
        times = last_times + np.cumsum(wait_times, axis=0) / weights
        registers = text_ids * size + (
            (bits >> _HALF_BITS) * np.uint64(size) >> _HALF_BITS
        ).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[registers] == times)
        signatures[registers.ravel()[min_indices]] = hashes[min_indices % len(hashes)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_ids = text_ids[active]
        last_times = times[-1][active]
        num_draws += len(draws)
    return signatures.reshape(-1, size)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the exact similarity of two ``(hashes, weights)`` pairs; with uniform weights it is the Jaccard index.

    It is the sum over common shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` (Moulton and Jiang 2018).
    After sorting by ``x / y``, the maximum is the ``y`` term for ``j < i`` and the ``x`` term for ``j >= i``.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = 1 - (np.cumsum(x) - x)
    y_prefix_sum = 1 - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_bounds(shingles: Shingles, columns: int = 2048) -> np.ndarray:
    """Return a matrix of upper bounds on pairwise text similarity. The bound is tight for uniform weights.

    If the common shingles have total weight ``a`` in one text and ``b`` in the other, it is ``1 / (1 / a + 1 / b - 1)``.
    """
    counts = np.diff(shingles.offsets)
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    column_ids = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    text_ids = counts_to_group_ids(counts)[is_shared]
    weights = shingles.weights[is_shared]
    overlap = np.zeros((len(counts), len(counts)))
    num_shared = int((doc_freqs > 1).sum())
    for start in range(0, num_shared, columns):
        in_block = (column_ids >= start) & (column_ids < start + columns)
        matrix = np.zeros((len(counts), min(columns, num_shared - start)), np.float32)
        matrix[text_ids[in_block], column_ids[in_block] - start] = weights[in_block]
        overlap += matrix @ np.sign(matrix).T
    overlap_product = overlap * overlap.T
    # The margin allows for rounding error in the single-precision sums.
    return (
        overlap_product / np.maximum(overlap + overlap.T - overlap_product, 1e-30)
        + 1e-3
    )
