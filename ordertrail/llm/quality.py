"""Text quality scoring with a Bradley-Terry model.

A text's strength is a linear function of its features, and the probability that one text is
preferred to another is the logistic function of the difference of their strengths. The weights
are fitted on preference pairs. Pairs only determine a relative ranking, so the decision threshold
is calibrated afterwards, at a quantile of the strengths.
"""

from dataclasses import dataclass, replace
from math import log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    collect_list,
    concat,
    exp,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    xxhash64,
)

from ordertrail.llm.arrays import list_array
from ordertrail.llm.text_features import FEATURES, text_features
from ordertrail.llm.workers import Columns, encode_utf8, with_arrow_columns

# Quantiles use a histogram of all strengths. The next two constants bound its number of bins.
_BINS_PER_UNIT = 256
_MAX_STRENGTH = 128.0
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class QualityModel:
    """Linear model with feature weights and the minimum strength required to pass."""

    weights: tuple[float, ...]
    intercept: float = 0.0
    threshold: float = 0.0

    def strength(self) -> Column:
        """Compute the Bradley-Terry strength from the `features` column."""
        terms = (col("features")[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))

    def rejecting(self, features_df: DataFrame, reject_fraction: float) -> Self:
        """Return a model whose threshold rejects the lowest-scoring `reject_fraction` of rows.

        The threshold is midway between the last rejected row and the first accepted row. Rows in
        the same 1/256-wide strength bin get the same result. Empty input leaves the model as is.
        """
        clipped = greatest(
            lit(-_MAX_STRENGTH), least(self.strength(), lit(_MAX_STRENGTH))
        )
        histogram = sorted(
            features_df.groupBy(floor(clipped * _BINS_PER_UNIT)).count().collect()
        )
        if not histogram:
            return self
        bins, counts = np.array(histogram).T
        cumulative_counts = np.append(0, np.cumsum(counts))
        cutoff = np.abs(
            cumulative_counts - reject_fraction * cumulative_counts[-1]
        ).argmin()
        padded_bins = np.concatenate(
            [bins[:1] - _BINS_PER_UNIT, bins, bins[-1:] + _BINS_PER_UNIT]
        )
        return replace(
            self,
            threshold=float(padded_bins[cutoff : cutoff + 2].mean() + 0.5)
            / _BINS_PER_UNIT,
        )


def with_features(
    documents: DataFrame, text: str = "text", name: str = "features"
) -> DataFrame:
    """Add an array column of `FEATURES`, computed over each document's full text."""

    def extract_features(texts: pa.Array) -> Columns:
        values = text_features(texts).astype(np.float32).ravel()
        return [list_array(values, np.arange(len(texts) + 1) * len(FEATURES))]

    return with_arrow_columns(
        documents, extract_features, [encode_utf8(text)], f"{name} array<float>"
    )


def fit_preferences(
    pairs: DataFrame, *, max_pairs: int = 100_000, penalty: float = 1e-4
) -> QualityModel:
    """Fit a model on pairs of feature vectors in which `preferred` ranks above `other`.

    Samples up to `max_pairs` distinct pairs by hash, ignoring those where either vector is null.
    If there are no pairs, the model gives every text the same strength.
    """
    pair_features = pairs.select(
        concat("preferred", "other").alias("features")
    ).dropna()
    preferred, other = np.hsplit(
        _sample_features(pair_features, max_pairs, 2 * len(FEATURES)), 2
    )
    return _fit_bradley_terry(preferred, other, penalty)


def fit_labels(
    features_df: DataFrame,
    label: str,
    *,
    max_rows_per_label: int = 10_000,
    pairs: int = 100_000,
    penalty: float = 1e-4,
) -> QualityModel:
    """Fit a model on `features` labelled 1 (good) or 0 (bad), ignoring other labels.

    Samples up to `max_rows_per_label` distinct rows per class by hash, then draws `pairs`
    preference pairs between the classes. The threshold is the strength quantile, over all labelled
    rows, that matches the fraction labelled bad. If either class is missing, no pairs are drawn
    and all texts pass unless all labels are bad.
    """
    labelled = features_df.filter(col(label).isin(0, 1))
    negatives, positives = (
        _sample_features(
            labelled.filter(col(label) == value), max_rows_per_label, len(FEATURES)
        )
        for value in (0, 1)
    )
    rng = np.random.default_rng(0)
    n_pairs = pairs if len(positives) and len(negatives) else 0
    model = _fit_bradley_terry(
        rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs), penalty
    )
    return model.rejecting(
        labelled, labelled.agg(avg(1 - col(label))).first()[0] or 0.0
    )


def score_quality(
    features_df: DataFrame, model: QualityModel, pass_mark: float = 0.5
) -> DataFrame:
    """Add a `score` from 0 to 1 and a `passes` flag for scores of at least `pass_mark`.

    The score is the logistic function of the strength, shifted so the model's threshold maps to
    `pass_mark`. It is independent of other rows. Null and empty texts score as all-zero features.
    """
    logit = model.strength() - model.threshold + log(pass_mark / (1 - pass_mark))
    scored = features_df.withColumn("score", 1 / (1 + exp(-logit)))
    return scored.withColumn("passes", col("score") >= pass_mark)


def _sample_features(
    features_df: DataFrame, sample_size: int, n_features: int
) -> np.ndarray:
    """Return the `sample_size` distinct feature vectors with the lowest hashes as matrix rows."""
    feature_hash = xxhash64("features")
    n_distinct = features_df.agg(approx_count_distinct(feature_hash)).first()[0]
    # Downsample first so only a small multiple of `sample_size` rows is shuffled and sorted.
    downsampled = features_df.select("features").filter(
        (feature_hash / 2.0**64 + 0.5) * n_distinct <= 1.5 * sample_size + 20
    )
    sample = downsampled.distinct().orderBy(feature_hash).limit(sample_size)
    # Aggregate after the limit to avoid collecting the first `sample_size` rows from every task.
    flattened = sample.agg(
        flatten(sort_array(collect_list("features"))).alias("values")
    )
    values = flattened.toArrow()["values"].combine_chunks().flatten()
    return values.to_numpy().astype(float).reshape(-1, n_features)


def _fit_bradley_terry(
    preferred: np.ndarray, other: np.ndarray, penalty: float
) -> QualityModel:
    """Minimise the L2-regularised mean logistic loss on feature differences by Newton's method."""
    if not len(preferred):
        return QualityModel((0.0,) * len(FEATURES), threshold=-1.0)
    differences = preferred - other
    scales = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 1e-2)
    differences /= scales

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(len(FEATURES))
    for _ in range(_MAX_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_probs @ differences / len(error_probs)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(error_probs)
        )
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            weights /= scales
            feature_means = (preferred.mean(axis=0) + other.mean(axis=0)) / 2
            return QualityModel(
                tuple(weights.tolist()), intercept=float(-feature_means @ weights)
            )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise RuntimeError("The ranking did not converge; raise the penalty")
