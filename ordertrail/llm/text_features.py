"""Language-agnostic text statistics for distinguishing prose from low-quality text."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ordertrail.llm.arrays import (
    flatten_binary,
    lengths_to_offsets,
    row_indices,
    row_indices_at,
    run_offsets,
    run_start_mask,
)
from ordertrail.llm.words import NON_WHITESPACE, TokenizedTexts, scramble

# Character classes whose byte ratios are features. Non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = {
    "small_letters": rb"[a-z\x80-\xff]",
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "line_breaks": rb"\n",
    "blanks": rb"\s",
    "punctuation": rb"""[.,;:'"()-]""",
    "exclamations": rb"[!?]",
    "symbols": rb"[!-~]",
    "control_bytes": rb"(?s).",
}
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(_CHAR_CLASSES.values())
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_NUM_LETTER_CLASSES = 2

FEATURES = (
    *_CHAR_CLASSES,
    "short_words",
    "long_words",
    "words_without_leading_letter",
    "commonest_word",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
    "log_words",
    "log_word_length",
    "log_words_per_line",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per full binary text; an empty text gives all zeros.

    Ratios are square-root transformed so that even a small amount of noise has an effect.
    """
    data, offsets = flatten_binary(texts)
    text_lengths = np.diff(offsets)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    bins = (
        np.repeat(np.arange(len(texts)) * len(_CHAR_CLASSES), text_lengths) + class_ids
    )
    class_counts = np.bincount(bins, minlength=len(texts) * len(_CHAR_CLASSES)).reshape(
        len(texts), -1
    )

    words = TokenizedTexts.of(texts, NON_WHITESPACE)
    word_counts = words.counts
    word_lengths = words.ends - words.starts

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.offsets]) / np.maximum(
            word_counts, 1
        )

    line_hashes, line_counts = _hash_lines(words, np.flatnonzero(data == ord("\n")))
    repeated_word_ratio, top_word_ratio = _repetition_ratios(
        words.hashes.copy(), word_counts
    )
    ratios = [
        *(class_counts.T / np.maximum(text_lengths, 1)),
        mean_over_words(word_lengths <= 3),
        mean_over_words(word_lengths > 20),
        mean_over_words(class_ids[words.starts] >= _NUM_LETTER_CLASSES),
        top_word_ratio,
        repeated_word_ratio,
        _repetition_ratios(*words.shingles(3))[0],
        _repetition_ratios(line_hashes, line_counts)[0],
    ]
    size_features = [
        word_counts,
        mean_over_words(word_lengths),
        word_counts / np.maximum(line_counts, 1),
    ]
    return np.column_stack([*np.sqrt(ratios), *np.log1p(size_features)])


def _hash_lines(
    words: TokenizedTexts, newline_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each non-blank line's words and the non-blank line count per text."""
    boundaries = np.union1d(
        np.searchsorted(words.starts, newline_offsets), words.offsets
    )
    hashes = scramble(np.add.reduceat(words.hashes, boundaries[:-1]))
    return hashes, np.diff(np.searchsorted(boundaries, words.offsets))


def _repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio, overall and for its most frequent item."""
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    runs = run_offsets(run_start_mask(hashes, row_indices(counts)))
    distinct_counts = np.diff(np.searchsorted(runs, offsets))
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, row_indices_at(offsets, runs[:-1]), np.diff(runs) - 1)
    return (counts - distinct_counts) / np.maximum(counts, 1), max_repeats / np.maximum(
        counts, 1
    )
