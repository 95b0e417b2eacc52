"""Test decontamination against a brute-force reference, using a synthetic benchmark."""

import random

import pyarrow as pa
import pytest

from ordertrail.llm import words
from ordertrail.llm.decontamination import (
    BenchmarkWindows,
    drop_contaminated,
    find_benchmark_text,
    remove_hit_spans,
)
from ordertrail.session import create_local_dataframe
from tests.llm import brute_force, samples
from tests.llm.samples import generate_text
from tests.support import assert_same_rows, get_physical_plan


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 400], ids=["at once", "in parts"]
)
def test_handles_edge_case_documents_and_benchmark_items(spark, max_broadcast_bytes):
    rng = random.Random(0)
    passage = generate_text("repeated", 60)
    items = [(10, passage), (10, passage), (2, passage[:150].upper()), (None, "nul 📦")]
    items += [
        (3, None),
        (4, "?!"),
        (5, "B, a; b"),
        (6, " ".join(rng.choices("ab", k=40))),
    ]
    rows = samples.make_edge_case_rows() + [
        (n, "-".join(rng.choices("ab", k=n * 20))) for n in range(10, 30)
    ]
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, rows), "item_ids", "n_hit"
    )

    result = find_benchmark_text(
        docs_df,
        samples.with_conflicting_columns(make_benchmark_df(spark, items)),
        max_broadcast_bytes=max_broadcast_bytes,
    ).collect()

    expected_stats = brute_force.find_benchmark_matches(
        [text for _, text in rows], items
    )
    assert_same_rows(
        [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in result],
        [(doc_id, *stats) for (doc_id, _), stats in zip(rows, expected_stats)],
    )
    assert {item_id for row in result for item_id in row.item_ids} == {2, 5, 6, 10}
    samples.assert_extra_columns_preserved(result)


def test_removes_contaminated_documents_or_matched_spans(spark):
    texts = [
        "w " * 38 + "Test-Item!",
        "w " * 39 + "test item",
        "é test",
        "item test items",
        None,
    ]
    docs_df = create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    )
    scanned_df = find_benchmark_text(
        docs_df, make_benchmark_df(spark, [(1, "test item")])
    )

    assert sorted(row.doc_id for row in drop_contaminated(scanned_df).collect()) == [
        1,
        2,
        3,
        4,
    ]
    cleaned_df = remove_hit_spans(scanned_df).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, enumerate(["w " * 38 + "!", "w " * 39, *texts[2:4], ""])
    )
    plan = get_physical_plan(drop_contaminated(scanned_df))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(words, "scramble", lambda values: values * 0)
    windows = BenchmarkWindows([7], pa.array([b"one two"]), 13)
    spans, items = windows.find(
        words.TokenizedTexts.of(pa.array([b"two one two"]), words.ALPHANUMERIC)
    )
    assert [column.tolist() for column in spans[0]] == [[0], [4], [11]] and items == {
        0: {7}
    }


def test_handles_empty_inputs(spark):
    docs_df = samples.documents(spark, [(1, "some words")])
    (row,) = find_benchmark_text(docs_df, make_benchmark_df(spark, [])).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
    assert (
        find_benchmark_text(
            docs_df.limit(0), make_benchmark_df(spark, [(1, "some")])
        ).collect()
        == []
    )
