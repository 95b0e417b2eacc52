"""MinHash signatures of word shingles, and a sequential Bayesian test for comparing them.

The test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search" (2012). Two signatures match at each position with probability equal to the
Jaccard similarity of their sets. Positions are compared in batches, and a pair is pruned as soon
as its similarity is very unlikely to reach the threshold.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, sequence, substring, transform, xxhash64

from ordertrail.llm.arrays import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    row_indices,
    run_start_mask,
)
from ordertrail.llm.words import NON_WHITESPACE, TokenizedTexts, scramble
from ordertrail.llm.workers import Columns

# Signatures keep the low 16 bits of each minimum. Collisions never cause a pair to be pruned.
_SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the MinHash LSH settings used to find candidate pairs.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text's shingle set holds its
    distinct runs of `shingle_words` words, or one shingle of all its words if it has fewer. Two
    texts are near duplicates if their sets' Jaccard similarity is at least `min_percent` percent.

    With the defaults, the probability that a pair shares no band is about 2e-6 at the threshold
    and about 5e-9 at 80% similarity. A candidate is pruned when its posterior probability of
    reaching the threshold falls below `miss_probability`.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows: int = 5
    batch: int = 30
    miss_probability: float = 1e-6

    @property
    def size(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.rows

    def sign(self, texts: pa.Array) -> Columns:
        """Return the distinct shingle count and MinHash signature of each binary text."""
        hashes, offsets = self.hashed_sets(texts)
        counts = np.diff(offsets)
        values = (hashes >> 32).astype(np.uint32)
        starts = offsets[:-1][counts > 0]
        minima = np.empty((self.size, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for position, multiplier in enumerate(self._multipliers):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima[position])
        signatures = np.zeros((len(texts), self.size), _SIGNATURE_DTYPE)
        signatures[counts > 0] = minima.T
        byte_offsets = np.arange(len(texts) + 1) * self.size * _SIGNATURE_DTYPE.itemsize
        return [counts, binary_array(signatures.ravel(), byte_offsets)]

    def buckets(self, signature_col: str) -> Column:
        """Return an array column with one LSH bucket hash per signature band."""
        band_bytes = self.rows * _SIGNATURE_DTYPE.itemsize
        return transform(
            sequence(lit(0), lit(self.bands - 1)),
            lambda band: xxhash64(
                band, substring(signature_col, band * band_bytes + 1, band_bytes)
            ),
        )

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert a signature column to a matrix with one row per signature."""
        return (
            flatten_binary(signatures)[0].view(_SIGNATURE_DTYPE).reshape(-1, self.size)
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and hash match counts of row pairs that pass the sequential test."""
        pair_idx = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for start, min_matches in self.agreements_needed.items():
            batch = signatures[:, start : start + self.batch]
            matches = matches + (batch[left[pair_idx]] == batch[right[pair_idx]]).sum(
                axis=1
            )
            pair_idx = pair_idx[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pair_idx, matches

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first matching band of each signature pair, assuming there is one."""
        return (
            (left == right)
            .reshape(-1, self.bands, self.rows)
            .all(axis=2)
            .argmax(axis=1)
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each binary text's distinct shingles and per-text offsets."""
        hashes, counts = TokenizedTexts.of(texts, NON_WHITESPACE).shingles(
            self.shingle_words
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes, row_indices(counts))
        return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]

    def hashes_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Like `linked`, but compare two sets from `hashed_sets`, which is much faster."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return self._enough(overlap, len(left) + len(right))

    def linked(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether two texts are near duplicates, using their full, unhashed shingle sets."""
        left = self._shingles(left_text)
        right = self._shingles(right_text)
        return self._enough(len(left & right), len(left) + len(right))

    @cached_property
    def agreements_needed(self) -> dict[int, int]:
        """Minimum cumulative matches needed to avoid pruning, keyed by batch start position.

        With a uniform prior and m matches in n positions, the posterior is Beta(m + 1, n - m + 1).
        Its mass above the threshold t is the CDF of Binomial(n + 1, t) at m.
        """
        threshold = self.min_percent / 100
        min_matches = {}
        for start in range(0, self.size, self.batch):
            trials = min(start + self.batch, self.size) + 1
            posteriors = accumulate(
                comb(trials, matches)
                * threshold**matches
                * (1 - threshold) ** (trials - matches)
                for matches in range(trials - 1)
            )
            min_matches[start] = sum(
                posterior < self.miss_probability for posterior in posteriors
            )
        return min_matches

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            scramble(np.arange(1, self.size + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

    def _enough(self, overlap: int, total_size: int) -> bool:
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            total_size - overlap
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )
