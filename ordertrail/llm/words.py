"""Vectorized word tokenization and hashing for batches of texts."""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from ordertrail.llm.arrays import (
    flatten_binary,
    lengths_to_offsets,
    row_indices,
    row_indices_at,
    concat_ranges,
)

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte table that lowercases A-Z and maps `separator_pattern` matches to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Words are runs of anything but ASCII whitespace.
NON_WHITESPACE = build_translation_table(rb"[\x20\x09-\x0D]")
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` hashes. Trailing zero padding does not affect a hash."""
    ngram_hashes = hashes[size - 1 :].copy()
    for shift in reversed(range(size - 1)):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += hashes[shift : shift + len(ngram_hashes)]
    return ngram_hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, concatenated in `data` with separators replaced by spaces."""

    data: bytes
    # Text boundaries, as byte offsets into `data` and as word offsets.
    byte_offsets: np.ndarray
    offsets: np.ndarray
    # Start and end byte offsets of each word in `data`.
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> Self:
        """Tokenize binary texts using a table from `build_translation_table`."""
        raw, byte_offsets = flatten_binary(texts)
        data = raw.tobytes().translate(table)
        in_word = np.zeros(len(data) + 2, bool)
        np.not_equal(np.frombuffer(data, np.uint8), _SPACE, out=in_word[1:-1])
        boundary = in_word[1:] != in_word[:-1]
        boundary[byte_offsets] = True
        starts = np.flatnonzero(boundary & in_word[1:])
        ends = np.flatnonzero(boundary & in_word[:-1])
        return cls(
            data, byte_offsets, np.searchsorted(starts, byte_offsets), starts, ends
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        lanes = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts

        def hash_lanes(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            content = lanes[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return scramble(content + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO)

        hashes = hash_lanes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_lanes = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_lanes)
        lane_offsets = 8 * concat_ranges(1, extra_lanes)
        np.add.at(
            hashes,
            word_idx,
            hash_lanes(
                self.starts[word_idx] + lane_offsets, lengths[word_idx] - lane_offsets
            ),
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles and the shingle count per text.

        A shorter text produces one shingle of all its words. A text with no words produces none.
        """
        counts = self.counts
        padded_offsets = lengths_to_offsets(counts + size - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes
        shingle_counts = np.maximum(counts - size + 1, counts > 0)
        return (
            hash_ngrams(padded, size)[
                concat_ranges(padded_offsets[:-1], shingle_counts)
            ],
            shingle_counts,
        )

    def phrase(self, start_word: int, size: int) -> bytes:
        """Return the slice of `data` spanning `size` words from word index `start_word`."""
        return self.data[self.starts[start_word] : self.ends[start_word + size - 1]]


class HashIndex:
    """A compact multimap from n-gram hashes to their positions in the input array."""

    def __init__(self, hashes: np.ndarray):
        self._places = np.argsort(hashes).astype(np.int32)
        self._sorted = hashes[self._places]
        # A sparse occupancy table keyed on the leading bits quickly filters out most misses.
        bits = max(16, len(hashes).bit_length() + 3)
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self._slots(hashes)] = True

    def probe(
        self, words: TokenizedTexts, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find `size`-word n-grams with an indexed hash, excluding any that cross text boundaries.

        Returns each n-gram's starting word index, first index entry and number of entries.
        """
        hashes = hash_ngrams(words.hashes, size)
        starts = np.flatnonzero(self._occupied[self._slots(hashes)])
        entries = np.searchsorted(self._sorted, hashes[starts], side="left")
        counts = np.searchsorted(self._sorted, hashes[starts], side="right") - entries
        is_match = (counts > 0) & (
            starts + size <= words.offsets[row_indices_at(words.offsets, starts) + 1]
        )
        return starts[is_match], entries[is_match], counts[is_match]

    def places(self, entry: int, count: int) -> np.ndarray:
        """Return the input positions for the entries that `probe` found for one n-gram."""
        return self._places[entry : entry + count]

    def matches(
        self, words: TokenizedTexts, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram's starting word index and the input position for every hash match."""
        starts, entries, counts = self.probe(words, size)
        return starts[row_indices(counts)], self._places[concat_ranges(entries, counts)]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
