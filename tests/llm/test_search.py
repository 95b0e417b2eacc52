"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from ordertrail.llm import search
from ordertrail.llm.impact_index import ImpactIndex
from ordertrail.llm.search import build_index, quantise, top_k
from ordertrail.session import create_local_dataframe
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, get_final_plan, get_physical_plan


def make_embeddings_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return quantise(samples.with_conflicting_columns(df, "vector", "score", "rank"), 64)


@pytest.mark.parametrize(
    "spread", [0.4, 8, 2**27], ids=["many ties", "typical", "huge"]
)
@pytest.mark.parametrize("k", [1, 20, 500])
def test_shard_search_returns_exact_top_k(spread, k):
    rng = np.random.default_rng(k)
    vectors = np.rint(rng.normal(0, spread, (400, 16))).astype(np.int64)
    ids = rng.permutation(400)
    vectors[::3] = vectors[0] + rng.integers(0, 2, (134, 16))
    rows = list(zip(ids.tolist(), vectors.tolist()))

    query_indices, hit_ids, scores = ImpactIndex.of(ids, vectors).search(
        vectors[:25], k, ids[:25]
    )

    expected = [
        (query_id, *rest)
        for query_id, _, *rest in brute_force.top_k_by_inner_product(rows, rows[:25], k)
    ]
    assert (
        list(zip(ids[query_indices].tolist(), hit_ids.tolist(), scores.tolist()))
        == expected
    )


def test_segments_are_scanned_by_descending_impact_with_early_termination():
    vectors = np.rint(np.random.default_rng(0).standard_t(2, (3000, 32)) * 5).astype(
        np.int64
    )
    index = ImpactIndex.of(np.arange(3000), vectors)
    candidate_mask, postings_read = index.possible_members(
        vectors[:10], 5, np.ones((10, 3000), bool)
    )
    assert (np.diff(np.abs(index.impacts)) <= 0).all()
    assert postings_read < 0.7 * len(index.postings) and candidate_mask.sum() < 300


def test_search_raises_if_scores_could_overflow():
    vectors = np.full((2, 4), 2**31)
    with pytest.raises(OverflowError):
        ImpactIndex.of(np.arange(2), vectors).search(vectors, 1)


def test_handles_edge_case_rows_across_shards_and_blocks(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(0)
    rows = [(n, rng.normal(0, 0.125, 8).tolist()) for n in range(-20, 180)]
    rows += [(n, rows[0][1]) for n in range(180, 280)] + [
        rows[10],
        rows[10],
        (None, rows[0][1]),
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [1.0],
        [2.0] * 9,
        [None] * 8,
        [math.nan] * 8,
        [0.1, -math.inf],
    ]
    rows += [(300 + 10 * n, vector) for n, vector in enumerate(edge_cases)]
    vectors_df = make_embeddings_df(spark, rows)

    hits_df = top_k(
        build_index(vectors_df, 400),
        vectors_df.filter("vec_id % 10 = 0"),
        7,
        block_components=80,
    )

    quantised = brute_force.quantise_vectors(rows, 64)
    queries = {vec_id: vector for vec_id, vector in quantised if vec_id % 10 == 0}
    assert_same_rows(
        hits_df, brute_force.top_k_by_inner_product(quantised, queries.items(), 7)
    )
    assert not any(
        operator in get_physical_plan(hits_df)
        for operator in ("Cartesian", "Broadcast")
    )


def test_replicated_join_side_is_not_broadcast_despite_small_size_estimate(spark):
    vectors_df = make_embeddings_df(spark, [(n, [n / 64, 1.0]) for n in range(200)])
    hits_df = top_k(
        build_index(vectors_df, 20), vectors_df.filter("vec_id % 20 = 0"), 3
    )
    assert "Broadcast" not in get_final_plan(hits_df)


@pytest.mark.parametrize("most_tasks", [1, 3, 100])
def test_tiling_shards_and_blocks_preserves_all_hits(spark, monkeypatch, most_tasks):
    monkeypatch.setattr(search, "_BLOCK_LANE_HITS", 100)
    monkeypatch.setattr(search, "_MOST_TASKS", most_tasks)
    rows = list(enumerate(np.random.default_rng(1).normal(0, 0.02, (400, 4)).tolist()))
    vectors_df = make_embeddings_df(spark, rows)

    hits_df = top_k(
        build_index(vectors_df, 24),
        vectors_df.filter("vec_id < 40"),
        7,
        block_components=16,
    )

    quantised = brute_force.quantise_vectors(rows, 64)
    assert_same_rows(
        hits_df, brute_force.top_k_by_inner_product(quantised, quantised[:40], 7)
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [1.0])], []), ([(1, []), (2, [])], [(1, 1, 2, 0), (2, 1, 1, 0)])],
)
def test_handles_fewer_than_k_candidates(spark, rows, expected):
    vectors_df = make_embeddings_df(spark, rows)
    assert_same_rows(top_k(build_index(vectors_df), vectors_df, 20), expected)
