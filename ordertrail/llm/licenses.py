"""Detect license statements in documents.

Each template's word bigrams are reduced to fingerprints by winnowing (Schleimer, Wilkerson and
Aiken, 2003) and stored in an inverted index. Fingerprints that occur in a document with roughly
the template's spacing form a candidate, and a banded local alignment around them determines the
template coverage and match location. The corpus is read once and never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ordertrail.llm.arrays import (
    row_indices,
    row_indices_at,
    run_offsets,
    run_start_mask,
    sliding_minimum,
)
from ordertrail.llm.license_templates import Template, standard_templates
from ordertrail.llm.words import ALPHANUMERIC, HashIndex, TokenizedTexts, hash_ngrams
from ordertrail.llm.workers import Columns, encode_utf8, with_arrow_columns

_GRAM_WORDS = 2
# Any run of _GRAM_WORDS + _WINNOW_WIDTH - 1 template words contains at least one fingerprint.
_WINNOW_WIDTH = 3
_MIN_FINGERPRINT_SHARE = 0.25
# Alignment score for a matching word. A substitution, deletion or insertion costs 1.
_MATCH_REWARD = 2
_MAX_DIAGONALS = 256
_MATCHES_SCHEMA = (
    "licenses array<struct<license: string, coverage: double, matched_words: int,"
    " start: int, end: int>>"
)


class Match(NamedTuple):
    """A detected license, with the fraction of template words matched and its UTF-8 byte span."""

    license: str
    coverage: float
    matched_words: int
    start: int
    end: int


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions of each sliding window's minimum hash, taking the rightmost on ties."""
    positions = np.arange(len(hashes), dtype=np.uint64)
    minima = sliding_minimum(
        hashes >> 32 << 32 | positions[::-1], min(window_size, len(hashes))
    )
    return np.unique(len(hashes) - 1 - (minima & 0xFFFFFFFF).astype(np.int64))


def align(
    template: np.ndarray, words: np.ndarray, low: int, high: int
) -> tuple[int, list]:
    """Find the best local alignment with word position minus template position in [low, high].

    Return its score and the (template position, word position) pairs that match.
    """
    positions = np.arange(low, high + len(template))
    in_bounds = (positions >= 0) & (positions < len(words))
    padded = np.where(in_bounds, words.take(positions, mode="clip"), 0)
    offsets = np.arange(high - low + 1)
    is_match = sliding_window_view(padded, len(offsets)) == template[:, None]
    pair_scores = np.where(
        is_match & sliding_window_view(in_bounds, len(offsets)), _MATCH_REWARD, -1
    )
    # One row per template word and one column per diagonal, zero-padded on the top and right.
    scores = np.zeros((len(template) + 1, len(offsets) + 1), np.int64)
    for row, row_scores in enumerate(pair_scores):
        best_scores = np.maximum(
            np.maximum(scores[row, :-1] + row_scores, scores[row, 1:] - 1), 0
        )
        scores[row + 1, :-1] = np.maximum.accumulate(best_scores + offsets) - offsets

    row, column = map(int, np.unravel_index(scores.argmax(), scores.shape))
    pairs = []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + pair_scores[row - 1, column]:
            row -= 1
            if pair_scores[row, column] > 0:
                pairs.append((row, row + low + column))
        elif score == scores[row - 1, column + 1] - 1:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), pairs[::-1]


class LicenseIndex:
    """Matches texts against license templates using an inverted index of fingerprints."""

    def __init__(self, templates: Sequence[Template], min_coverage: float, band: int):
        self._min_coverage = min_coverage
        self._band = band
        self._licenses = [template.license for template in templates]
        self._words = [_hash_words(template.text) for template in templates]
        self._keywords = [
            set(_hash_words(template.keywords).tolist()) for template in templates
        ]
        self._lengths = np.array([len(words) for words in self._words])
        if not templates or self._lengths.min() < _GRAM_WORDS:
            raise ValueError(
                f"There must be templates, each of at least {_GRAM_WORDS} words"
            )
        ngrams = [hash_ngrams(words, _GRAM_WORDS) for words in self._words]
        positions = [winnow(hashes, _WINNOW_WIDTH) for hashes in ngrams]
        self._counts = np.array([len(idx) for idx in positions])
        self._template_of = row_indices(self._counts)
        self._place_of = np.concatenate(positions)
        self._index = HashIndex(
            np.concatenate([hashes[idx] for hashes, idx in zip(ngrams, positions)])
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Return the list of license matches for each binary text."""
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        matches_by_text = defaultdict(list)
        for text_idx, *candidate in self._candidates(words):
            if scored_match := self._match(words, text_idx, *candidate):
                matches_by_text[text_idx].append(scored_match)
        return [
            [
                _remove_overlaps(matches_by_text[text_idx])
                for text_idx in range(len(texts))
            ]
        ]

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Return the text index, template index and diagonal range of each dense hit cluster."""
        word_idx, fingerprint_idx = self._index.matches(words, _GRAM_WORDS)
        text_idx = row_indices_at(words.offsets, word_idx)
        template_idx = self._template_of[fingerprint_idx]
        diagonal = word_idx - words.offsets[text_idx] - self._place_of[fingerprint_idx]
        order = np.lexsort((diagonal, template_idx, text_idx))
        text_idx = text_idx[order]
        template_idx = template_idx[order]
        diagonal = diagonal[order]
        band = np.minimum(self._band, self._lengths[template_idx] // 2)
        is_start = run_start_mask(text_idx, template_idx) | (
            np.diff(diagonal, prepend=0) > band
        )
        runs = run_offsets(is_start)
        spread = diagonal - np.repeat(diagonal[runs[:-1]], np.diff(runs))
        runs = run_offsets(is_start | run_start_mask(spread // _MAX_DIAGONALS))
        is_dense = (
            np.diff(runs)
            >= _MIN_FINGERPRINT_SHARE * self._counts[template_idx[runs[:-1]]]
        )
        first = runs[:-1][is_dense]
        last = runs[1:][is_dense] - 1
        low = diagonal[first] - band[first]
        high = diagonal[last] + band[last]
        return zip(
            text_idx[first].tolist(),
            template_idx[first].tolist(),
            low.tolist(),
            high.tolist(),
        )

    def _match(
        self,
        words: TokenizedTexts,
        text_idx: int,
        template_idx: int,
        low: int,
        high: int,
    ) -> tuple[int, Match] | None:
        template_hashes = self._words[template_idx]
        keywords = self._keywords[template_idx]
        word_offset = words.offsets[text_idx]
        text_hashes = words.hashes[word_offset : words.offsets[text_idx + 1]]
        if not keywords.issubset(
            text_hashes[max(low, 0) : high + len(template_hashes)].tolist()
        ):
            return None
        score, pairs = align(template_hashes, text_hashes, low, high)
        coverage = len(pairs) / len(template_hashes)
        matched_hashes = {int(template_hashes[position]) for position, _ in pairs}
        if not pairs or coverage < self._min_coverage or not keywords <= matched_hashes:
            return None
        start = words.starts[word_offset + pairs[0][1]] - words.byte_offsets[text_idx]
        end = words.ends[word_offset + pairs[-1][1]] - words.byte_offsets[text_idx]
        return score, Match(
            self._licenses[template_idx], coverage, len(pairs), int(start), int(end)
        )


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    min_coverage: float = 0.8,
    band: int = 16,
    text: str = "text",
) -> DataFrame:
    """Add a `licenses` column with one `Match` per statement in the full text, in text order.

    Matching ignores case, punctuation and line breaks. A match must contain at least `min_coverage`
    of its template's words in order, and may deviate up to `band` words from its fingerprints.
    Overlapping matches are resolved by highest alignment score, then highest coverage, then
    license name. Texts that are null or have no license statement get an empty list.
    """
    templates = standard_templates() if templates is None else templates
    index = LicenseIndex(templates, min_coverage, band)
    broadcast_index = documents_df.sparkSession.sparkContext.broadcast(index)
    return with_arrow_columns(
        documents_df,
        lambda texts: broadcast_index.value.scan(texts),
        [encode_utf8(text)],
        _MATCHES_SCHEMA,
    )


def _hash_words(text: str) -> np.ndarray:
    return TokenizedTexts.of(pa.array([text.encode()]), ALPHANUMERIC).hashes


def _remove_overlaps(scored_matches: list[tuple[int, Match]]) -> list[Match]:
    covered = np.zeros(max((match.end for _, match in scored_matches), default=0), bool)
    selected = []
    for _, match in sorted(
        scored_matches, key=lambda entry: (-entry[0], -entry[1].coverage, entry[1])
    ):
        if not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)
