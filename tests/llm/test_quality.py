"""Test the quality classifier using synthetic low-quality texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, xxhash64

from ordertrail.llm import quality
from ordertrail.llm.text_features import FEATURES, text_features
from ordertrail.session import create_local_dataframe
from tests.llm import samples
from tests.llm.samples import generate_text

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: "buy now " * text.count(" "),
]


def make_examples_df(spark, seeds):
    rows = [(1, generate_text(seed, 20 + seed % 200)) for seed in seeds]
    rows += [
        (0, TEXT_CORRUPTIONS[n % 3](text)) for n, (_, text) in enumerate(rows[::4])
    ]
    return quality.with_features(
        create_local_dataframe(spark, rows, "good int, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit_labels(
        make_examples_df(spark, range(400)), "good", max_rows_per_label=80, pairs=2000
    )


def test_features_match_hand_computed_values():
    feature_matrix = text_features(pa.array([b"", b"Aa bb 12!\naa bb 12!\n#", b"aa"]))
    features = dict(zip(FEATURES, feature_matrix[1]))
    expected_ratios = {
        "small_letters": 7 / 21,
        "capitals": 1 / 21,
        "digits": 4 / 21,
        "symbols": 1 / 21,
        "words_without_leading_letter": 3 / 7,
        "commonest_word": 1 / 7,
        "repeated_words": 3 / 7,
        "repeated_phrases": 1 / 5,
        "repeated_lines": 1 / 3,
    }
    assert {name: features[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )
    assert (
        features["log_words"] == pytest.approx(np.log(8))
        and not feature_matrix[0].any()
    )


def test_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    weights, (left, right) = rng.normal(0, 0.5, len(FEATURES)), rng.normal(
        size=(2, 8000, len(FEATURES))
    )
    prefers_left = (rng.random(8000) < 1 / (1 + np.exp((right - left) @ weights)))[
        :, None
    ]
    rows = [
        *zip(
            np.where(prefers_left, left, right).tolist(),
            np.where(prefers_left, right, left).tolist(),
        ),
        (None, []),
    ]
    pairs_df = create_local_dataframe(
        spark, rows, "preferred array<float>, other array<float>"
    )
    np.testing.assert_allclose(
        quality.fit_preferences(pairs_df).weights, weights, atol=0.1
    )


@pytest.mark.parametrize("size", [1, 50, 5000])
def test_training_samples_distinct_pairs_by_lowest_hash_despite_many_duplicates(
    spark, size
):
    pairs = np.random.default_rng(1).normal(size=(1000, 2, len(FEATURES))).tolist()
    schema = "preferred array<float>, other array<float>"
    pair_hash = xxhash64(concat("preferred", "other"))
    lowest_hash_df = (
        create_local_dataframe(spark, pairs, schema).orderBy(pair_hash).limit(size)
    )
    duplicated_df = create_local_dataframe(spark, pairs + pairs[:1] * 3000, schema)
    assert quality.fit_preferences(
        duplicated_df, max_pairs=size
    ) == quality.fit_preferences(lowest_hash_df)


def test_classifies_held_out_texts(spark, model):
    scored = quality.score_quality(
        make_examples_df(spark, range(400, 600)), model, pass_mark=0.3
    ).collect()
    assert all(row.passes == (row.score >= 0.3) == bool(row.good) for row in scored)


@pytest.mark.parametrize(
    ("share", "passing"), [(0, 100), (0.25, 75), (0.85, 20), (1, 0)]
)
def test_threshold_is_global_quantile_and_does_not_split_ties(spark, share, passing):
    df = create_local_dataframe(
        spark, [([min(n, 80) / 10],) for n in range(100)], "features array<float>"
    )
    model = quality.QualityModel((1.0,)).rejecting(df, share)
    assert quality.score_quality(df, model).filter("passes").count() == passing


def test_handles_edge_case_rows(spark, model):
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, samples.make_edge_case_rows()), "features", "score"
    )
    scored = quality.score_quality(quality.with_features(docs_df), model).collect()
    assert len(scored) == 10 and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )
    samples.assert_extra_columns_preserved(scored)
    assert (
        quality.score_quality(quality.with_features(docs_df.limit(0)), model).collect()
        == []
    )


@pytest.mark.parametrize(
    ("labels", "passes"), [([], True), ([None, 1], True), ([0, 7], False)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, passes):
    df = create_local_dataframe(
        spark, [(label, "words") for label in labels], "good int, text string"
    )
    model = quality.fit_labels(quality.with_features(df), "good")
    assert {
        row.passes
        for row in quality.score_quality(
            make_examples_df(spark, range(9)), model
        ).collect()
    } == {passes}
