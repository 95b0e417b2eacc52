"""Test MinHash, sequential candidate pruning and near-duplicate grouping against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ordertrail.llm import tiles
from ordertrail.llm.minhash import MinHash
from ordertrail.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ordertrail.llm.tiles import find_cross_group_links
from ordertrail.session import create_local_dataframe
from tests.llm import brute_force, samples
from tests.llm.samples import generate_text
from tests.support import assert_same_rows

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"
BUCKET_MEMBERS_SCHEMA = "bucket long, band int, node long, group long, n_shingles long, signature binary, text binary"


def make_numbered_text(prefix: object, start: int, stop: int) -> str:
    return " ".join(f"{prefix}.{number}" for number in range(start, stop))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def compute_signatures(minhash: MinHash, texts: list[str]) -> np.ndarray:
    return minhash.matrix(minhash.sign(pa.array([text.encode() for text in texts]))[1])


def test_retains_pairs_at_threshold_and_prunes_dissimilar_pairs():
    minhash, pair_ids = MinHash(), np.arange(2000)
    # Each text has 70 shingles. Offsets 0 and 10 share 60 (Jaccard 0.75); 0 and 30 share 40.
    signatures = compute_signatures(
        minhash,
        [
            make_numbered_text(n, offset, offset + 74)
            for offset in (0, 10, 30)
            for n in pair_ids
        ],
    )
    candidates, match_counts = minhash.survivors(signatures, pair_ids, pair_ids + 2000)

    assert len(candidates) == 2000
    assert match_counts.mean() == pytest.approx(0.75 * minhash.size, abs=1)
    assert match_counts.var() == pytest.approx(0.75 * 0.25 * minhash.size, rel=0.2)
    hash_matches = (signatures[:2000] == signatures[2000:4000]).reshape(
        2000, minhash.bands, minhash.rows
    )
    assert hash_matches.all(axis=2).any(axis=1).all()
    assert len(minhash.survivors(signatures, pair_ids, pair_ids + 4000)[0]) == 0


def test_prunes_when_posterior_falls_below_miss_probability():
    minhash = MinHash(miss_probability=1e-4)
    similarity = (np.arange(200_000) + 0.5) / 200_000

    def compute_posterior(n_matches: int, n_compared: int) -> float:
        density = similarity**n_matches * (1 - similarity) ** (n_compared - n_matches)
        return density[similarity >= 0.75].sum() / density.sum()

    for start, min_matches in minhash.agreements_needed.items():
        n_compared = start + minhash.batch
        assert (
            compute_posterior(min_matches - 1, n_compared)
            < 1e-4
            <= compute_posterior(min_matches, n_compared)
        )


def test_groups_near_threshold_match_reference_with_small_block_size(spark):
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    texts = [
        *(make_numbered_text("at", offset, offset + 74) for offset in (0, 10)),
        *(make_numbered_text("below", offset, offset + 73) for offset in (0, 10)),
        *(
            make_numbered_text("chain", offset, offset + 74)
            for offset in range(0, 300, 10)
        ),
        *(
            apply_random_edits(generate_text(n % 3, 150), rng.randint(1, 4), rng)
            for n in range(240)
        ),
        *(f"{passage} {generate_text(n, rng.randint(5, 30))}" for n in range(120)),
        *[generate_text("copy", 40)] * 200,
        *("One two", "ONE\t two\n", "one two one", "É b", "é b", "a\xa0b", "a b"),
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        samples.documents(spark, enumerate(texts)), block_size=8
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        brute_force.find_near_duplicate_groups(dict(enumerate(texts))),
    )


@pytest.mark.parametrize(
    ("groups", "own_words", "links"),
    [([0] * 200 + [1, 2], 0, 3), (range(200), 0, 199 + 198), (range(200), 11, 0)],
    ids=["two strangers", "all linked", "all just too far apart"],
)
def test_bucket_is_not_expanded_into_all_pairs(spark, groups, own_words, links):
    minhash = MinHash()
    texts = [
        f"{make_numbered_text('all', 0, 64)} {make_numbered_text(node, 0, own_words)}"
        for node in range(len(groups))
    ]
    signature = compute_signatures(minhash, texts[:1]).tobytes()
    rows = [
        (1, 0, n, group, 60, signature, texts[n].encode())
        for n, group in enumerate(groups)
    ]
    members_df = create_local_dataframe(spark, rows, BUCKET_MEMBERS_SCHEMA)
    # Two tiles: one compares the largest group with the rest, the other self-joins the rest.
    assert find_cross_group_links(members_df, members_df, minhash, 256).count() == links


def test_shared_boilerplate_does_not_trigger_pairwise_comparisons(spark, monkeypatch):
    minhash = MinHash()
    passage = make_numbered_text("passage", 0, 44)
    texts = [
        f"{passage} {make_numbered_text(max(node, 1), 0, 20)} end{node}"
        for node in range(3000)
    ]
    signature = compute_signatures(minhash, [passage]).tobytes()
    rows = [
        (1, 0, node, node, 61, signature, text.encode())
        for node, text in enumerate(texts)
    ]
    members_df = create_local_dataframe(spark, rows, BUCKET_MEMBERS_SCHEMA)
    original_tiled = tiles._tiled
    tiled_row_counts = []
    monkeypatch.setattr(
        tiles,
        "_tiled",
        lambda df: tiled_row_counts.append(df.count()) or original_tiled(df),
    )

    (link,) = find_cross_group_links(members_df, members_df, minhash, 256).collect()

    assert sorted(link) == [0, 1] and tiled_row_counts == [2]


def test_handles_edge_case_rows(spark):
    rows = samples.make_edge_case_rows()
    long_text = dict(rows)[4]
    null_id_text = generate_text("no id", 60, "bb")
    rows += [
        (9, f"{long_text} more"),
        (10, f"{null_id_text} more"),
        (None, "only without an id"),
    ]
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, rows), "component_id", "chosen"
    )

    result = find_near_duplicates(docs_df).collect()

    expected_component_ids = [1, 2, 3, 4, 5, 5, 5, 10, None, -6, 4, 10, None]
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in result],
        [
            (
                doc_id,
                len(brute_force.shingles(text)),
                component_id,
                doc_id == component_id,
            )
            for (doc_id, text), component_id in zip(rows, expected_component_ids)
        ],
    )
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated], {row[:2] for row in result if row.kept}
    )
    samples.assert_extra_columns_preserved(result + deduplicated)


def test_handles_empty_input(spark):
    assert find_near_duplicates(samples.documents(spark, [])).collect() == []
