"""Test the string kernel against brute force and language identification on held-out texts."""

import re

import numpy as np
import pyarrow as pa
import pytest

from ordertrail.llm.language import (
    Landmarks,
    fit_language_model,
    extract_ngram_sets,
    identify_language,
)
from ordertrail.session import create_local_dataframe
from tests.llm import samples
from tests.llm.samples import SYLLABLES, generate_text
from tests.support import assert_same_rows, get_physical_plan


def make_labelled_df(spark, rows):
    return samples.with_conflicting_columns(
        create_local_dataframe(spark, rows, "lang string, text string"), "draw"
    )


def compute_ngram_sets(texts: list[str]) -> pa.Array:
    return extract_ngram_sets(pa.array([text.encode() for text in texts]), 4)


def compute_exact_kernel(texts: list[str], landmarks: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        cleaned = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {
            cleaned[i : i + n] for n in range(1, 5) for i in range(len(cleaned) - n + 1)
        }

    landmark_ngrams = list(map(extract_ngrams, landmarks))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in landmark_ngrams]
            for a in map(extract_ngrams, texts)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 5 + n % 90, lang))
        for lang in SYLLABLES
        for n in range(150)
    ]
    rows += [("aa", generate_text("copy", 50))] * 900 + [
        (None, "unlabelled"),
        ("dd", None),
        ("dd", "123"),
    ]
    return fit_language_model(
        make_labelled_df(spark, rows), landmarks=24, max_texts_per_language=60
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = [
        "Ab, ab!",
        "ab",
        "É",
        *(generate_text(n, n, lang) for lang in SYLLABLES for n in range(1, 15)),
    ]
    kernel = Landmarks.of(compute_ngram_sets(texts[:11])).kernel(
        compute_ngram_sets(texts)
    )
    # N-grams are compared by hash, and two of the 2,001 n-grams in these texts collide.
    errors = np.abs(kernel - compute_exact_kernel(texts, texts[:11]))
    assert np.count_nonzero(errors > 1e-6) <= 3 and errors.max() < 0.01


def test_model_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [(lang, generate_text(n, 12, lang)) for lang in SYLLABLES for n in range(5)]
    train_texts = [text for _, text in rows]
    test_texts = [generate_text("new", 9, lang) for lang in SYLLABLES]
    model = fit_language_model(make_labelled_df(spark, rows), ridge=0.5)
    targets = np.repeat(np.eye(3), 5, axis=0)
    dual_coefs = np.linalg.solve(
        compute_exact_kernel(train_texts, train_texts) + 0.5 * np.eye(15), targets
    )
    np.testing.assert_allclose(
        model.outputs(compute_ngram_sets(test_texts)),
        compute_exact_kernel(test_texts, train_texts) @ dual_coefs,
        atol=1e-3,
    )


def test_classifies_held_out_texts_without_shuffle(spark, model):
    rows = [
        (lang, generate_text(-n, 3 + n, lang).upper())
        for lang in SYLLABLES
        for n in range(1, 60)
    ]
    predictions_df = identify_language(make_labelled_df(spark, rows), model)
    assert model.languages == tuple(SYLLABLES) and "Exchange" not in get_physical_plan(
        predictions_df
    )
    assert all(
        row.lang_pred == row.lang and 0.5 < row.lang_score <= 1
        for row in predictions_df.collect()
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *samples.make_edge_case_rows()[:-1],
        (7, "12 ½ 📦 _"),
        (8, "1 " * 100_000 + generate_text(0, 20, "cc")),
    ]
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, rows), "lang_pred"
    )
    result = identify_language(docs_df, model).collect()
    expected = ["und", "und", "und", "aa", "aa", "aa", "cc", "bb", "und", "und", "cc"]
    assert_same_rows(
        [(row.doc_id, row.lang_pred) for row in result],
        zip((doc_id for doc_id, _ in rows), expected),
    )
    assert all((row.lang_score == 0) == (row.lang_pred == "und") for row in result)
    samples.assert_extra_columns_preserved(result)
    assert identify_language(docs_df.limit(0), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    (row,) = identify_language(
        samples.documents(spark, [(1, "words")]), model
    ).collect()
    assert (row.lang_pred, row.lang_score) == ("und", 0)


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(
            make_labelled_df(spark, [(lang, "words") for lang in SYLLABLES]),
            landmarks=2,
        )
