"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of character n-grams, up to a
maximum length, that two texts share, normalised so that each text's self-similarity is 1.
The Nystrom method restricts the regression to the span of a set of landmark texts, so training
reduces to sums that tasks compute in parallel. One one-vs-rest regression is fitted per language.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    row_number,
    xxhash64,
)

from ordertrail.llm.arrays import (
    chunk_slices,
    list_array,
    list_lengths,
    lengths_to_offsets,
    row_indices,
    run_start_mask,
)
from ordertrail.llm.workers import (
    Columns,
    map_batches,
    materialize_with_cleanup,
    encode_utf8,
    with_arrow_columns,
)

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the model size.
_NGRAM_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Texts per presence matrix. A text index and an n-gram hash must fit in 32 bits together.
_TEXTS_PER_BATCH = 32
_TRAINING_TASKS = 8


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def extract_ngram_sets(texts: pa.Array, max_gram: int) -> pa.Array:
    """Return the distinct hashed n-grams of each binary text (empty if it has no letters).

    Texts are lower-cased, and each run of non-letters is collapsed to a single word boundary.
    """
    batches = (
        texts[i : i + _TEXTS_PER_BATCH] for i in range(0, len(texts), _TEXTS_PER_BATCH)
    )
    return pa.concat_arrays(
        [_extract_batch_ngram_sets(batch, max_gram) for batch in batches]
    )


def _extract_batch_ngram_sets(texts: pa.Array, max_gram: int) -> pa.Array:
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    letters = _build_letter_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = (letters | np.roll(letters, 1)) > 0
    keep_mask[offsets[:-1]] = np.maximum.reduceat(letters, offsets[:-1]) > 0
    prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _NGRAM_BITS
    letters = letters[keep_mask] + 1
    text_ids = np.repeat(prefixes[:-1], np.diff(offsets))[keep_mask]

    keys = []
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for shift in range(max_gram):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ letters[shift:]) * _HASH_MULTIPLIER
        within_text = text_ids[shift:] == text_ids[: len(hashes)]
        keys.append((text_ids[shift:] | hashes >> 32 - _NGRAM_BITS)[within_text])
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    ngrams = (keys & (1 << _NGRAM_BITS) - 1).view(np.int32)
    return list_array(ngrams, np.searchsorted(keys, prefixes))


@dataclass(frozen=True)
class Vocabulary:
    """The sorted n-grams of the landmarks. No other n-gram can add to a kernel value."""

    grams: np.ndarray

    def presence(self, ngram_sets: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of normalised presence vectors with each column's vocabulary index."""
        for start in range(0, len(ngram_sets), _TEXTS_PER_BATCH):
            batch = ngram_sets[start : start + _TEXTS_PER_BATCH]
            sizes = list_lengths(batch)
            vocab_idx = self._entries[batch.flatten().to_numpy()]
            text_idx = row_indices(sizes)[vocab_idx >= 0]
            vocab_idx = vocab_idx[vocab_idx >= 0]
            used_mask = np.zeros(len(self.grams), bool)
            used_mask[vocab_idx] = True
            used_idx = np.flatnonzero(used_mask)
            vocab_to_column = np.empty(len(self.grams), np.int64)
            vocab_to_column[used_idx] = np.arange(len(used_idx))
            matrix = np.zeros((len(batch), len(used_idx)), np.float32)
            matrix[text_idx, vocab_to_column[vocab_idx]] = (
                np.maximum(sizes, 1) ** -0.5
            )[text_idx]
            yield matrix, used_idx

    @cached_property
    def _entries(self) -> np.ndarray:
        hash_to_index = np.full(1 << _NGRAM_BITS, -1, np.int32)
        hash_to_index[self.grams] = np.arange(len(self.grams))
        return hash_to_index

    def __reduce__(self):
        return Vocabulary, (self.grams,)


@dataclass(frozen=True)
class Landmarks:
    """Reference texts for kernel evaluation, stored as one bit per n-gram and text."""

    vocabulary: Vocabulary
    bits: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, ngram_sets: pa.Array) -> Self:
        """Build landmarks from non-empty n-gram sets."""
        sizes = list_lengths(ngram_sets)
        ngrams, vocab_idx = np.unique(
            ngram_sets.flatten().to_numpy(), return_inverse=True
        )
        bits = np.zeros((len(ngrams), -(-len(ngram_sets) // 8)), np.uint8)
        text_idx = row_indices(sizes)
        np.bitwise_or.at(
            bits, (vocab_idx, text_idx // 8), (0x80 >> text_idx % 8).astype(np.uint8)
        )
        return cls(Vocabulary(ngrams), bits, sizes**-0.5)

    def kernel(self, ngram_sets: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        blocks = self.vocabulary.presence(ngram_sets)
        return (
            np.vstack([matrix @ self._presence(idx) for matrix, idx in blocks])
            * self.scales
        )

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Return n-gram weights W such that `presence @ W == kernel @ coefficients`."""
        scaled = coefficients * self.scales[:, None]
        chunks = chunk_slices(np.ones(len(self.bits)), 4096)
        return np.vstack([self._presence(chunk) @ scaled for chunk in chunks]).astype(
            np.float32
        )

    def _presence(self, vocab_idx: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self.bits[vocab_idx], axis=1, count=len(self.scales)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted one-vs-rest regressions, stored as one column of n-gram weights per language."""

    languages: tuple[str, ...]
    max_gram: int
    vocabulary: Vocabulary
    weights: np.ndarray

    def outputs(self, ngram_sets: pa.Array) -> np.ndarray:
        """Return the regression outputs per n-gram set: about 1 for its language, 0 for others."""
        blocks = self.vocabulary.presence(ngram_sets)
        return np.vstack([matrix @ self.weights[idx] for matrix, idx in blocks]).astype(
            float
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language and score for each binary text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        ngram_sets = extract_ngram_sets(texts, self.max_gram)
        outputs = self.outputs(ngram_sets)
        lang_idx = np.where(
            list_lengths(ngram_sets) > 0, outputs.argmax(axis=1), len(self.languages)
        )
        clipped = np.maximum(outputs, 0)
        scores = clipped.max(axis=1) / np.maximum(
            clipped.sum(axis=1), np.finfo(float).tiny
        )
        return [pa.array([*self.languages, UNDETERMINED]).take(lang_idx), scores]


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_gram: int = 4,
    landmarks: int = 256,
    max_texts_per_language: int = 2000,
    ridge: float = 0.01,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a language identification model using only the given texts and labels.

    Rows with no label or no letters are ignored, and texts are deduplicated. At most
    `max_texts_per_language` whole texts per language are sampled by hash. Landmarks are selected
    round-robin across languages, so the number of languages must not exceed `landmarks`.
    If there are no usable rows, the returned model has no languages.
    """
    examples_df = labelled_df.select(
        col(label).cast("string").alias("lang"), encode_utf8(text).alias("text")
    )
    has_letter = col("text").cast("string").rlike(r"\p{L}")
    examples_df = examples_df.filter(col("lang").isNotNull() & has_letter)
    sample_df = _sample_per_language(
        examples_df, max_texts_per_language, max_languages=landmarks
    )
    sample_df = with_arrow_columns(
        sample_df,
        lambda texts: [extract_ngram_sets(texts, max_gram)],
        ["text"],
        "grams array<int>",
    )
    sample_df = materialize_with_cleanup(
        sample_df.drop("text").filter(F.size("grams") > 0)
    )

    landmark_keys_df = (
        sample_df.select("turn", "lang").orderBy("turn", "lang").limit(landmarks)
    )
    landmark_table = sample_df.join(
        broadcast(landmark_keys_df), ["turn", "lang"]
    ).toArrow()
    landmark_table = landmark_table.sort_by(
        [("turn", "ascending"), ("lang", "ascending")]
    )
    languages = tuple(sorted(set(landmark_table["lang"].to_pylist())))
    if not languages:
        return LanguageModel(
            (), max_gram, Vocabulary(np.zeros(0, np.int32)), np.zeros((0, 0))
        )
    ngram_sets = landmark_table["grams"].combine_chunks()
    basis = Landmarks.of(ngram_sets)
    basis_size = len(ngram_sets)

    compute_moments = partial(
        _compute_moments,
        labelled_df.sparkSession.sparkContext.broadcast(basis),
        languages,
    )
    partial_sums = map_batches(
        sample_df.coalesce(_TRAINING_TASKS), compute_moments, "moments binary"
    ).collect()
    moments = sum(np.frombuffer(row.moments) for row in partial_sums).reshape(
        basis_size, -1
    )
    # Diagonal jitter keeps the system non-singular if landmarks are identical.
    system = (
        moments[:, :basis_size]
        + ridge * basis.kernel(ngram_sets)
        + 1e-6 * np.eye(basis_size)
    )
    coefficients = np.linalg.solve(system, moments[:, basis_size:])
    return LanguageModel(
        languages, max_gram, basis.vocabulary, basis.gram_weights(coefficients)
    )


def identify_language(
    documents_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `lang_score` columns based on the full text, without a shuffle.

    The prediction is the language with the highest regression output, with ties broken by name.
    The score, from 0 to 1, is that output's fraction of all positive outputs. If a text is null or
    has no letters, or the model has no languages, the values are `und` and 0.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, lang_score double"
    return with_arrow_columns(
        documents_df,
        lambda texts: broadcast_model.value.predict(texts),
        [encode_utf8(text)],
        schema,
    )


def _sample_per_language(
    examples_df: DataFrame, size: int, max_languages: int
) -> DataFrame:
    """Return the `size` distinct texts with the lowest hashes per language, ranked in `turn`."""
    examples_df = examples_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    counts_df = examples_df.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts")
    )
    counts = dict(counts_df.limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(f"There are more languages than the {max_languages} landmarks")
    # Downsample first to limit each language's window partition to a small multiple of `size`.
    fractions = (
        lit(value)
        for lang, n in counts.items()
        for value in (lang, (1.5 * size + 20) / n)
    )
    fraction = create_map(*fractions).cast("map<string, double>")[col("lang")]
    sample_df = examples_df.filter(col("draw") <= fraction).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranks_df = sample_df.select("lang", "draw", rank.alias("turn")).filter(
        col("turn") <= size
    )
    return sample_df.join(broadcast(ranks_df), ["lang", "draw"]).drop("draw")


def _compute_moments(
    basis: Broadcast, languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the block matrix [K'K, K'Y] for a partition's kernel values K and one-hot labels Y."""
    basis_size = len(basis.value.scales)
    moments = np.zeros((basis_size, basis_size + len(languages)))
    for batch in batches:
        kernel = basis.value.kernel(batch["grams"])
        targets = np.eye(len(languages))[
            list(map(languages.index, batch["lang"].to_pylist()))
        ]
        moments += kernel.T @ np.hstack([kernel, targets])
    yield [[moments.tobytes()]]
