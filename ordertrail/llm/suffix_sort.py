"""Suffix sorting with hash-based comparisons.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over
lengths finds the longest common prefix (LCP) of two suffixes, and the next byte determines their
order, so a comparison takes logarithmic time. Merge sort vectorizes these comparisons. The result
is verified against the raw bytes, so hash collisions affect performance but not correctness.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordertrail.llm.arrays import concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_COMPARISON_BATCH_BYTES = 1 << 19

# Returns the element-wise LCP lengths, in bytes, of two arrays of suffixes.
Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class PrefixHashes:
    """Polynomial substring hashes of a byte array, modulo 2**64. `base` must be odd."""

    def __init__(self, data: np.ndarray, base: int = _HASH_BASE):
        count = max(1 << 19, 1 << len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _powers(base, count)[: len(data)], out=self._sums[1:])
        # Makes hashes position-independent; the extra factor ensures the first byte is mixed too.
        self._to_origin = _powers(pow(base, -1, 1 << 64), count)[
            : len(data)
        ] * np.uint64(_HASH_BASE)

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hashes of the given substrings."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._to_origin[
            starts
        ]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of `length` bytes."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._to_origin[: len(differences)]


class SuffixSorter:
    """Sorts suffixes of `data`, given as start offsets, by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. Suffixes are grouped into contiguous buckets
    of the given sizes, and each bucket is sorted independently.
    """

    def __init__(self, data: np.ndarray, depth: int, base: int = _HASH_BASE):
        self._data, self._depth = data, depth
        self._hashes = PrefixHashes(data, base)

    def sort(
        self, suffixes: np.ndarray, bucket_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and each entry's LCP with its predecessor in the same bucket."""
        non_first = np.flatnonzero(concat_ranges(0, bucket_sizes))
        for lcp_func in (self._hashed_extension, self._exact_extension):
            suffix_array = self._merge_sort(suffixes, bucket_sizes, lcp_func)
            lcp = np.zeros(len(suffix_array), np.int64)
            lcp[non_first] = self._exact_extension(
                suffix_array[non_first], suffix_array[non_first - 1]
            )
            if not self._precedes(
                suffix_array[non_first], suffix_array[non_first - 1], lcp[non_first]
            ).any():
                break
        return suffix_array, lcp

    def _hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), self._depth)
            is_match = self._hashes.of(left, candidate_lcp) == self._hashes.of(
                right, candidate_lcp
            )
            lcp = np.maximum(lcp, candidate_lcp * is_match)
        return lcp

    def _exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefixes = sliding_window_view(self._data, self._depth)
        lcp = np.empty(len(left), np.int64)
        chunk_size = max(1, _COMPARISON_BATCH_BYTES // self._depth)
        for start in range(0, len(left), chunk_size):
            chunk = slice(start, start + chunk_size)
            lcp[chunk] = (prefixes[left[chunk]] != prefixes[right[chunk]]).argmax(
                axis=1
            )
        is_full_match = self._data[left + lcp] == self._data[right + lcp]
        return np.where(is_full_match, self._depth, lcp)

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        compare_offset = np.minimum(lcp, self._depth - 1)
        return self._data[left + compare_offset] < self._data[right + compare_offset]

    def _merge_sort(
        self, suffixes: np.ndarray, bucket_sizes: np.ndarray, lcp_func: Extension
    ) -> np.ndarray:
        """Merge sort bottom-up, binary searching the left run for each suffix of the right run."""
        suffix_array = suffixes.copy()
        indices = np.arange(len(suffixes))
        bucket_pos = concat_ranges(0, bucket_sizes)
        bucket_size = np.repeat(bucket_sizes, bucket_sizes)
        for level in range(int(bucket_sizes.max(initial=1) - 1).bit_length()):
            width = 1 << level
            unsorted = bucket_size > width
            indices = indices[unsorted]
            bucket_pos = bucket_pos[unsorted]
            bucket_size = bucket_size[unsorted]
            runs = suffix_array[indices]
            right_idx = np.flatnonzero(bucket_pos & width)
            right = runs[right_idx]
            left_start = right_idx - bucket_pos[right_idx] % (2 * width)
            rank = np.zeros(len(right_idx), np.int64)
            for step in (*(1 << bit for bit in reversed(range(level))), 1):
                pivot = runs[left_start + rank + step - 1]
                rank += step * ~self._precedes(right, pivot, lcp_func(right, pivot))
            # Hash collisions can break rank order; force it to be monotonic so no suffix is lost.
            target = (
                right_idx
                - width
                + np.maximum.accumulate(left_start + rank)
                - left_start
            )
            suffix_array[indices[target]] = right
            suffix_array[np.delete(indices, target)] = np.delete(runs, right_idx)
        return suffix_array
