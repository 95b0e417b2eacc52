"""Byte-pair encoding (BPE) merges with forced boundaries.

If two bytes are never adjacent in a vocabulary token, no merge can join them. Words are split at
all such pairs, the fragments are merged independently, and their token ids are concatenated.
Because fragments are independent, merging can be vectorized across all of them.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from ordertrail.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    run_offsets,
    run_start_mask,
)

# Byte-level vocabularies map these bytes to themselves, and the rest in order starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SHIFTED = [byte for byte in range(256) if byte not in _PRINTABLE]
_CHAR_TO_BYTE = np.array([*range(256), *_SHIFTED], np.uint8)
BYTE_TO_CHAR = [
    chr(256 + _SHIFTED.index(byte) if byte in _SHIFTED else byte) for byte in range(256)
]

# A symbol is a byte value, plus this offset if it is the last byte of its word.
_WORD_END = 256
_DELETED = -1
# Vectorized merging takes one pass per merge, so longer fragments use a heap instead.
_MAX_VECTORIZED_LENGTH = 48


def chars_to_bytes(chars: str) -> np.ndarray:
    """Convert byte-level vocabulary characters to the bytes they represent."""
    return _CHAR_TO_BYTE[np.frombuffer(chars.encode("utf-16-le"), "<u2")]


class MergeTable:
    """BPE merge rules for a byte-level vocabulary with an optional end-of-word `suffix`."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str = "",
    ):
        base_tokens = [char + end for end in ("", suffix) for char in BYTE_TO_CHAR]
        if not vocabulary.keys() >= set(base_tokens):
            raise ValueError("The vocabulary must have a token for every byte")
        self._first_ids = np.array(
            [vocabulary[token] for token in base_tokens], np.int64
        )

        ids = [vocabulary[token] for a, b in merges for token in (a, b, a + b)]
        left, right, merged = np.array(ids, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        # Deduplicate merges, keeping the rank of the last occurrence.
        keep_mask = ~pairs.duplicated(keep="last")
        self._pairs = pairs[keep_mask]
        self._merged = merged[keep_mask]
        self._rank_of = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

        self._joinable = np.zeros((2 * _WORD_END, 2 * _WORD_END), bool)
        tokens = list(filter(set(BYTE_TO_CHAR).issuperset, vocabulary))
        end_tokens = [
            token.removesuffix(suffix) for token in tokens if token.endswith(suffix)
        ]
        # A token with the suffix always ends a word, unless merges can build the suffix from bytes.
        if suffix and all(
            b.endswith(suffix) for a, b in merges if (a + b).endswith(suffix)
        ):
            tokens = [token for token in tokens if not token.endswith(suffix)]
        for token_group, end_marker in (
            (tokens, 0),
            (list(filter(None, end_tokens)), _WORD_END),
        ):
            symbols, offsets = _words_to_symbols(token_group, end_marker)
            right_idx = np.delete(np.arange(len(symbols)), offsets[:-1])
            self._joinable[symbols[right_idx - 1], symbols[right_idx]] = True

    def fragments(self, words: Sequence[str]) -> np.ndarray:
        """Split at forced boundaries and return fragment offsets into the concatenated bytes."""
        return self._cut(_words_to_symbols(words, _WORD_END)[0])

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words in the `BYTE_TO_CHAR` alphabet as token ids and word offsets."""
        symbols, word_offsets = _words_to_symbols(words, _WORD_END)
        fragment_offsets = self._cut(symbols)
        lengths = np.diff(fragment_offsets)
        # Each token is stored in the slot of its first byte.
        slots = self._first_ids[symbols]
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        positions = np.flatnonzero(np.repeat(is_short & (lengths > 1), lengths))
        self._merge_side_by_side(slots, positions, row_indices(lengths)[positions])
        for start, end in zip(
            fragment_offsets[:-1][~is_short], fragment_offsets[1:][~is_short]
        ):
            slots[start:end] = self._merge_by_heap(slots[start:end].tolist())
        has_token = slots != _DELETED
        return (
            slots[has_token].astype(np.int32),
            lengths_to_offsets(has_token)[word_offsets],
        )

    def _cut(self, symbols: np.ndarray) -> np.ndarray:
        # A word's last symbol never joins the next symbol, so this also splits between words.
        is_boundary = np.ones(len(symbols), bool)
        is_boundary[1:] = ~self._joinable[symbols[:-1], symbols[1:]]
        return run_offsets(is_boundary)

    def _merge_side_by_side(
        self, slots: np.ndarray, positions: np.ndarray, fragment_idx: np.ndarray
    ) -> None:
        """Apply each fragment's lowest-rank merge per pass, taking the leftmost on ties."""
        no_merge = len(self._pairs)
        while len(positions):
            ids = slots[positions]
            runs = run_offsets(run_start_mask(fragment_idx))
            rank = self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            rank[rank < 0] = no_merge
            rank[runs[1:] - 1] = no_merge
            best = np.minimum.reduceat(
                rank << 32 | np.arange(len(positions)), runs[:-1]
            )
            has_merge = best >> 32 < no_merge
            left = best[has_merge] & 0xFFFFFFFF
            slots[positions[left]], slots[positions[left + 1]] = (
                self._merged[rank[left]],
                _DELETED,
            )
            active = np.repeat(has_merge, np.diff(runs))
            active[left + 1] = False
            positions = positions[active]
            fragment_idx = fragment_idx[active]

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        size = len(ids)
        next_idx = list(range(1, size + 1))
        prev_idx = list(range(-1, size))

        def get_rank(left: int) -> int | None:
            if left < 0 or ids[left] == _DELETED or next_idx[left] == size:
                return None
            return self._rank_of.get(ids[left] << 32 | ids[next_idx[left]])

        heap = [
            rank * size + left
            for left in range(size)
            if (rank := get_rank(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), size)
            if get_rank(left) != rank:
                continue
            right = next_idx[left]
            ids[left], ids[right] = int(self._merged[rank]), _DELETED
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for neighbour in (prev_idx[left], left):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, rank * size + neighbour)
        return ids


def _words_to_symbols(
    words: Sequence[str], end_marker: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
    symbols = chars_to_bytes("".join(words)).astype(np.int64)
    symbols[offsets[1:] - 1] += end_marker
    return symbols, offsets
