"""Queries that run each operator with production parameters on a directory of `<table>.parquet`.

The tables are `documents`, `labels`, `benchmark`, `embeddings` and `pages`. Output texts and token
ids are reported as digests so that runs can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from ordertrail.llm import bpe, quality, search
from ordertrail.llm.decontamination import find_benchmark_text
from ordertrail.llm.language import fit_language_model, identify_language
from ordertrail.llm.licenses import scan_licenses
from ordertrail.llm.near_duplicates import find_near_duplicates
from ordertrail.llm.pieces import LibraryEncoder
from ordertrail.llm.repeats import remove_repeats
from ordertrail.llm.token_files import read_token_files, write_token_files
from ordertrail.llm.warc import read_warc, with_page_columns, write_warc
from ordertrail.llm.workers import materialize_with_cleanup
from ordertrail.session import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
QUALITY_PASS_MARK = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> Path:
    """Return the production tokenizer's path in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.from_file(tokenizer_path())
    token_ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels from four of five folds."""
    held_out = _in_fold(0, of=5)
    documents = read_table(spark, data_dir, "documents")
    features_df = materialize_with_cleanup(
        quality.with_features(documents).select("doc_id", "features")
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
    )
    model = quality.fit_labels(
        materialize_with_cleanup(features_df.join(labels.distinct(), "doc_id")),
        "quality",
    )
    return quality.score_quality(features_df, model, QUALITY_PASS_MARK).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("passes").cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's counts and output digest."""
    return remove_repeats(read_table(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches and the best match by matched word count."""
    matches_by_word_count = transform(
        "licenses", lambda match: struct(match["matched_words"], match.alias("match"))
    )
    best_match = array_max(matches_by_word_count)["match"]
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_matches"),
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        best_match["start"].alias("span_start"),
        best_match["end"].alias("span_end"),
        "licenses",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    held_out = _in_fold(2, of=4)
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~held_out))
    return identify_language(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files and read back a summary of each document."""
    output_dir = scratch_folder(spark)
    encoder = LibraryEncoder.from_file(tokenizer_path())
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, output_dir, encoder, end_id=END_OF_DOCUMENT)
    return read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantised inner product for every 20th embedding id."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"), scale=64)
    return search.top_k(
        search.build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_str = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_benchmark_text(documents, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_str, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a 0.75 similarity threshold."""
    grouped = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and read back a summary of each record."""
    output_dir = scratch_folder(spark)
    write_warc(read_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=1000)
    records = with_page_columns(read_warc(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `of` equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
