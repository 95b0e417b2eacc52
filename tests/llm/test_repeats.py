"""Tests for suffix sorting and exact substring deduplication against a brute-force reference."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from ordertrail.llm import repeats
from ordertrail.llm.repeats import remove_repeats
from ordertrail.llm.suffix_sort import SuffixSorter
from tests.llm import brute_force, samples
from tests.llm.samples import generate_text
from tests.support import assert_same_rows


def assert_matches_brute_force(spark, rows: list[tuple], min_length: int) -> list:
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, rows), "kept", "spans"
    )
    result = remove_repeats(docs_df, length=min_length).collect()
    expected, texts = [], [text for _, text in rows]
    for (doc_id, text), spans in zip(
        rows, brute_force.find_repeated_spans(texts, min_length)
    ):
        n_bytes = len(brute_force.encode_utf8(text))
        kept_bytes = brute_force.without(text, spans)
        expected.append((doc_id, n_bytes, n_bytes - len(kept_bytes), spans, kept_bytes))
    assert_same_rows(
        [
            (
                r.doc_id,
                r.n_bytes,
                r.n_removed,
                list(map(tuple, r.removed_spans)),
                r.kept,
            )
            for r in result
        ],
        expected,
    )
    samples.assert_extra_columns_preserved(result)
    return result


@pytest.mark.parametrize(
    "base", [0x9E3779B97F4A7C15, 1], ids=["sound hash", "colliding hash"]
)
@pytest.mark.parametrize("depth", [1, 7, 16, 200])
def test_buckets_are_sorted_even_if_hashes_collide(base, depth):
    rng = np.random.default_rng(depth)
    data = np.tile((rng.random(300) < 0.2).astype(np.uint8) * 255, 4)
    bucket_sizes = np.array([1, 2, 3, 64, 65, 500, 1])
    suffixes = rng.permutation(len(data) - depth + 1)[: bucket_sizes.sum()]

    order, lcp = SuffixSorter(data, depth, base).sort(suffixes, bucket_sizes)

    def get_prefixes(positions):
        return [data[pos : pos + depth].tobytes() for pos in positions]

    by_bucket = (
        np.split(array, np.cumsum(bucket_sizes)[:-1])
        for array in (suffixes, order, lcp)
    )
    for bucket, sorted_bucket, bucket_lcp in zip(*by_bucket):
        prefixes = get_prefixes(sorted_bucket)
        assert sorted(sorted_bucket) == sorted(bucket) and prefixes == sorted(
            get_prefixes(bucket)
        )
        assert bucket_lcp.tolist() == [
            0,
            *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
        ]


def test_removes_only_repeats_of_at_least_min_length(spark):
    long, short, halves = (
        generate_text(name, 99)[:200] for name in ("long", "short", "halves")
    )
    inner = generate_text("inner", 60)
    texts = [
        *(f"A{long}B", f"C{long}D", long),
        *(f"A{short[1:]}B", f"C{short[1:]}D"),
        *(
            halves,
            generate_text(1, 50) + halves[:100],
            halves[100:] + generate_text(2, 50),
        ),
        *("x" * 200, "y" * 201, "ab" * 100 + "a", "abc" * 500, f"{inner}|{inner}"),
    ]
    result = assert_matches_brute_force(spark, list(enumerate(texts)), 200)
    removed_counts = [
        row.n_removed for row in sorted(result, key=lambda row: row.doc_id)
    ]
    assert removed_counts == [
        200,
        200,
        200,
        0,
        0,
        0,
        0,
        0,
        0,
        201,
        0,
        1500,
        2 * len(inner),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = samples.make_edge_case_rows()
    long_text = dict(rows)[4]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (7, long_text[131_000:131_300]),
            (8, long_text[-250:] + long_text[:250]),
        ],
        200,
    )
    assert_matches_brute_force(spark, [], 200)


@pytest.mark.parametrize("length", [1, 12])
def test_random_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    assert_matches_brute_force(spark, list(enumerate([*texts, "c"])), length)


def test_skewed_anchor_groups_are_split_by_longer_anchors(spark, monkeypatch):
    passage = generate_text("passage", 50)
    line = generate_text("line", 99)[:190]
    texts = [
        f"{generate_text(n, 25)}{(passage, line)[n % 2]}{generate_text(-n - 1, 25)}"
        for n in range(3000)
    ]
    may_split_calls = []
    original_with_shared_anchor = repeats._with_shared_anchor

    def spy_with_shared_anchor(segments, may_split):
        may_split_calls.append(may_split)
        return original_with_shared_anchor(segments, may_split)

    monkeypatch.setattr(repeats, "_with_shared_anchor", spy_with_shared_anchor)
    assert_matches_brute_force(
        spark, list(enumerate([*texts, *[generate_text("copy", 90)] * 1500])), 200
    )
    assert may_split_calls == [True, True, False]


def test_whole_characters_option_preserves_valid_utf8(spark):
    # In UTF-8, é and è share their first byte; é and ĩ share their last byte.
    docs_df = samples.documents(spark, [(1, "aé-shared-éb"), (2, "cĩ-shared-èd")])
    deduped_df = remove_repeats(docs_df, length=8, whole_characters=True)
    assert_same_rows(deduped_df.select("kept", "n_removed"), [(b"ab", 12), (b"cd", 12)])
