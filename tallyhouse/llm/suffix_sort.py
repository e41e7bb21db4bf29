"""Suffix sorting using mergesort with prefix-hash comparisons.

The longest common prefix (LCP) of two suffixes is found by binary search over substring hashes, and the next byte
determines their order. The result is verified against the raw bytes and retried with a new seed on a hash collision.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.common.arrays import counts_to_group_ids, concat_ranges, find_runs
from tallyhouse.llm.common.hashing import PrefixHashes

MIN_DEPTH = 16
# At 1024 bytes and above, some strings collide under every polynomial hash modulo 2**64.
MAX_DEPTH = 512
_MAX_ATTEMPTS = 8
_VERIFY_BATCH_SIZE = 1 << 15


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sorted positions and a mask of the suffixes whose first ``depth`` bytes match the previous suffix.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), ">u8", padded, strides=(1,))
    prefix_keys = [
        uint64_view[positions + offset].astype(np.uint64)
        for offset in range(0, MIN_DEPTH, 8)
    ]
    # Presort on the leading bytes as integers, so only buckets of suffixes with a long common prefix need mergesort.
    presorted = np.lexsort(prefix_keys[::-1])
    starts, sizes = find_runs(*(key[presorted] for key in prefix_keys))
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    tie_indices = concat_ranges(starts + 1, sizes - 1)
    for seed in range(_MAX_ATTEMPTS):
        comparator = _SuffixComparator(padded, depth, seed)
        order = positions[presorted]
        _mergesort(order, starts, sizes, comparator)
        matches_previous = np.zeros(len(order), bool)
        matches_previous[tie_indices] = comparator.agree(
            order[tie_indices - 1], order[tie_indices], depth
        )
        if _verify_order(
            data,
            depth,
            order[tie_indices - 1],
            order[tie_indices],
            matches_previous[tie_indices],
        ):
            return order, matches_previous
    raise RuntimeError(f"suffix hashes collided under {_MAX_ATTEMPTS} different bases")


class _SuffixComparator:
    """Vectorized suffix comparator that takes logarithmic time per pair."""

    def __init__(self, data: np.ndarray, depth: int, seed: int):
        self._data = data
        self._depth = depth
        self._hashes = PrefixHashes(data, seed)

    def agree(
        self, first: np.ndarray, second: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        return self._hashes.of(first, lengths) == self._hashes.of(second, lengths)

    def less(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        result = np.zeros(len(first), bool)
        differing = np.flatnonzero(~self.agree(first, second, self._depth))
        first = first[differing]
        second = second[differing]
        lcp = np.zeros(len(first), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), self._depth)
            lcp = np.where(self.agree(first, second, candidate_lcp), candidate_lcp, lcp)
        result[differing] = self._data[first + lcp] < self._data[second + lcp]
        return result


def _mergesort(
    order: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    comparator: _SuffixComparator,
) -> None:
    """Sort all buckets of ``order`` in place, bottom-up. An already ordered pair of runs costs one comparison."""
    width = 1
    while len(starts):
        merge_counts = (sizes + width - 1) // (2 * width)
        left = np.repeat(starts, merge_counts) + 2 * width * concat_ranges(
            0, merge_counts
        )
        middle = left + width
        right_sizes = np.minimum(
            width, np.repeat(starts + sizes, merge_counts) - middle
        )
        needs_merge = comparator.less(order[middle], order[middle - 1])
        _merge_runs(
            order, left[needs_merge], width, right_sizes[needs_merge], comparator
        )
        width *= 2
        starts = starts[sizes > width]
        sizes = sizes[sizes > width]


def _merge_runs(
    order: np.ndarray,
    left: np.ndarray,
    width: int,
    right_sizes: np.ndarray,
    comparator: _SuffixComparator,
) -> None:
    """Merge each left run of ``width`` suffixes with its right run, finding insertion points by binary search."""
    run_ids = counts_to_group_ids(right_sizes)
    run_offsets = concat_ranges(0, right_sizes)
    right_suffixes = order[left[run_ids] + width + run_offsets]
    left_suffixes = order[concat_ranges(left, np.full(len(left), width))]
    insertion_points = left[run_ids]
    for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
        insertion_points += step * ~comparator.less(
            right_suffixes, order[insertion_points + step - 1]
        )
    # The running maximum is a no-op unless hashes collided, in which case it keeps the result a valid permutation.
    targets = np.maximum.accumulate(insertion_points) + run_offsets
    slots = concat_ranges(left, width + right_sizes)
    order[np.delete(slots, np.searchsorted(slots, targets))] = left_suffixes
    order[targets] = right_suffixes


def _verify_order(
    data: np.ndarray,
    depth: int,
    previous: np.ndarray,
    current: np.ndarray,
    hashes_match: np.ndarray,
) -> bool:
    """Return whether adjacent suffixes are bytewise equal where their hashes match, and ascending otherwise."""
    for start in range(0, len(previous), _VERIFY_BATCH_SIZE):
        batch = slice(start, start + _VERIFY_BATCH_SIZE)
        first, second = (
            sliding_window_view(data, depth)[positions[batch]]
            for positions in (previous, current)
        )
        rows = np.arange(len(first))
        columns = (first != second).argmax(axis=1)
        first_bytes = first[rows, columns]
        second_bytes = second[rows, columns]
        if not np.where(
            hashes_match[batch], first_bytes == second_bytes, first_bytes < second_bytes
        ).all():
            return False
    return True
