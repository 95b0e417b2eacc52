"""Test production queries on sample tables against brute-force references and held-out labels."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ordertrail.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import sha256, encode_utf8
from tests.support import assert_same_rows


def read_column_by_id(data_dir: str, table_name: str, key: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[key, column])
    return dict(zip(table[key].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(read_column_by_id(sample_dir, "documents", "doc_id", "text").items())
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(queries.tokenizer_path()))


@pytest.fixture(scope="module")
def token_ids(texts, tokenizer):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts.values()
    ]


def test_token_digests(spark, sample_dir, texts, tokenizer, token_ids):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in zip(texts, token_ids)
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


def test_packed_tokens(spark, sample_dir, texts, token_ids):
    ids_with_eos = [np.array([*ids, 2], "<u4") for ids in token_ids]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = zip(
        texts, offsets, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos)
    )
    assert_same_rows(queries.packed_tokens(spark, sample_dir), expected)


def test_repeated_passages(spark, sample_dir, texts):
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force.find_repeated_spans(texts.values(), 200)
    ):
        n_bytes, cleaned = len(encode_utf8(text)), brute_force.without(text, spans)
        expected.append(
            (doc_id, n_bytes, n_bytes - len(cleaned), len(spans), sha256(cleaned))
        )
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, _, _ in expected)
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_near_duplicate_groups(spark, sample_dir, texts):
    expected = brute_force.find_near_duplicate_groups(texts)
    assert any(
        texts[doc_id] != texts[component_id] for doc_id, _, component_id, _ in expected
    )
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_benchmark_overlap(spark, sample_dir, texts):
    items = read_column_by_id(sample_dir, "benchmark", "item_id", "text").items()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            20 * n_hit >= n_words > 0,
        )
        for doc_id, (n_words, n_hit, ids) in zip(
            texts, brute_force.find_benchmark_matches(texts.values(), items)
        )
    ]
    assert any(contaminated for *_, contaminated in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)


def test_nearest_vectors(spark, sample_dir):
    embeddings = read_column_by_id(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = brute_force.quantise_vectors(embeddings.items(), 64)
    expected = brute_force.top_k_by_inner_product(
        vectors, [row for row in vectors if row[0] % 20 == 0], 20
    )
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)


def test_archived_pages(spark, sample_dir):
    expected = brute_force.build_archive_listing(
        read_column_by_id(sample_dir, "pages", "page_id", "html")
    )
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)


def test_license_matches(spark, sample_dir, texts):
    license_by_notice = {
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Released under the MIT License": "MIT",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        (doc_id, license_id, notice.encode())
        for doc_id, text in texts.items()
        for notice, license_id in license_by_notice.items()
        if notice in text
    }
    rows = queries.license_matches(spark, sample_dir).collect()
    actual = {
        (
            row.doc_id,
            match.license,
            encode_utf8(texts[row.doc_id])[match.start : match.end],
        )
        for row in rows
        for match in row.licenses
    }
    assert len(rows) == len(texts) and len(expected) > 20
    assert expected <= actual and len(actual) <= 1.1 * len(expected)
    assert {license_id for _, license_id, _ in actual} == set(
        license_by_notice.values()
    )


def test_language_predictions_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "documents", "doc_id", "lang")
    rows = queries.languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_quality_predictions_on_held_out_documents(spark, large_sample_dir):
    labels = read_column_by_id(large_sample_dir, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.95
