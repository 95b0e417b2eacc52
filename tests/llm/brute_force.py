"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.support import merge_overlapping_sets


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by repeated substrings of `length` bytes."""
    contents = list(map(encode_utf8, texts))
    counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    result = []
    for content in contents:
        spans = []
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + length))
        result.append(spans)
    return result


def without(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    content = bytearray(encode_utf8(text))
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", encode_utf8(text).lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_near_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int = 75
) -> list[tuple]:
    """Return (id, shingle count, minimum id in its connected component, kept) per document."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and 100 * overlap
        >= threshold_pct
        * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    ]
    component_ids = {
        doc_id: min(group)
        for group in merge_overlapping_sets(edges)
        for doc_id in group
    }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id in shingle_sets
    ]


def find_benchmark_matches(
    texts: Sequence[str | None], items: Sequence[tuple], window: int = 13
) -> list[tuple[int, int, list]]:
    """Return (word count, matched word count, matched benchmark item ids) for each text."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_utf8(text).lower()
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[i : i + window])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + size])):
                    matched_positions.update(range(i, i + size))
                    matched_ids |= item_ids
        result.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return result


def quantise_vectors(
    rows: Sequence[tuple], scale: float
) -> list[tuple[int, list[int]]]:
    return [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def top_k_by_inner_product(
    vectors: Sequence[tuple], queries: Sequence[tuple], k: int
) -> list[tuple]:
    """Return the top `k` (query id, rank, vector id, score) per query, excluding self-matches."""
    result = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        result += [
            (query_id, rank, neighbour_id, -neg_score)
            for rank, (neg_score, neighbour_id) in enumerate(scored[:k], 1)
        ]
    return result


def build_archive_listing(
    pages: dict[int, str | None], min_revisit_bytes: int = 1000
) -> list[tuple]:
    """Return (id, payload size, SHA-1, record type, referenced page id) for each page."""
    result = []
    by_payload = sorted(
        ((encode_utf8(html), page_id) for page_id, html in pages.items()), reverse=True
    )
    for payload, group in groupby(by_payload, key=lambda entry: entry[0]):
        page_ids = [page_id for _, page_id in group]
        for page_id in page_ids:
            is_revisit = page_id != page_ids[0] and len(payload) >= min_revisit_bytes
            record_fields = (
                ("revisit", page_ids[0]) if is_revisit else ("response", None)
            )
            result.append(
                (
                    page_id,
                    len(payload),
                    hashlib.sha1(payload).hexdigest(),
                    *record_fields,
                )
            )
    return result
