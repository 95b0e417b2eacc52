"""Test byte-pair encoding and decoding against the tokenizers library."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordertrail.llm import bpe, pieces
from ordertrail.llm.merges import BYTE_TO_CHAR, MergeTable
from ordertrail.llm.queries import tokenizer_path
from ordertrail.session import create_local_dataframe
from tests.llm import samples
from tests.support import assert_same_rows, get_physical_plan

# Synthetic edge cases for normalisation, pre-tokenization and splitting text into pieces.
EDGE_CASE_STRINGS = [
    *(" ", "  ", "\n", "\n\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "᠎", " "),
    *("　", "​", "﻿", "\0", "'s", "'S", "'", "'ll", "é", "́", "İ", "ẞ"),
    *("ΟΔΟΣ", "한", "한", "漢字", "👩‍👩‍👧", "²½", "42", "</w>", "<", "!!!", "the"),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endoftext",
        "aaaaaaa",
        "Hello",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request):
    return tokenizer_path().with_name(request.param).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def codec(definition):
    return bpe.BytePairCodec(definition)


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


def encode_with_reference(tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=5)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(codec, library, texts):
    token_ids = encode_texts(codec, texts)
    assert token_ids == encode_with_reference(library, texts)
    decoded = codec.decode(pa.array(token_ids, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in token_ids
    ]


def test_trailing_whitespace_is_encoded_independently_of_next_text(codec, library):
    assert encode_texts(codec, ["a\n\n", "b"]) == encode_with_reference(
        library, ["a\n\n", "b"]
    )


def test_merges_match_reference_for_short_and_long_words(codec, library):
    texts = [
        samples.generate_text(size, size).replace(" ", "")
        for size in (7, 8, 9, 10, 20_000)
    ]
    texts += ["a" * 48, "a" * 49, "ab" * 5001, "=" * 1000]
    assert encode_texts(codec, texts) == encode_with_reference(library, texts)


def test_decode_matches_reference_for_random_token_ids(codec, library):
    rng = random.Random(0)
    token_ids = [rng.choices(range(52_000), k=rng.randrange(8)) for _ in range(500)]
    assert codec.decode(pa.array(token_ids)).to_pylist() == [
        library.decode(ids, False) for ids in token_ids
    ]


def test_splits_words_exactly_at_unmergeable_byte_pairs():
    merges = [("a", "b"), ("ab", "c"), ("d", "e</w>")]
    tokens = [
        *BYTE_TO_CHAR,
        *(f"{char}</w>" for char in BYTE_TO_CHAR),
        *map("".join, merges),
    ]
    table = MergeTable(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, "</w>"
    )
    words = ["abcxde", "dexbca"]

    assert np.diff(table.fragments(words)).tolist() == [3, 1, 2, 1, 1, 1, 2, 1]
    ids, offsets = table.encode(words)
    assert [tokens[token_id] for token_id in ids] == [
        "abc",
        "x",
        "de</w>",
        *"dexbc",
        "a</w>",
    ]
    assert offsets.tolist() == [0, 3, 9]


def test_piecewise_encoding_matches_reference_with_low_memory_limit(
    definition, library, monkeypatch
):
    monkeypatch.setattr(pieces, "_MEMORY_BYTES", 2000)
    encoder = pieces.LibraryEncoder(definition)
    rng = random.Random(0)
    for _ in range(20):
        texts = [
            "".join(rng.choices([*EDGE_CASE_STRINGS, *" " * 20], k=60))
            for _ in range(10)
        ]
        assert encode_texts(encoder, texts) == encode_with_reference(library, texts)


def test_ignores_padding_and_applies_unknown_normalizer_to_full_text(definition):
    normalizer = {"type": "Replace", "pattern": {"String": "a b"}, "content": "c"}
    tokenizer = Tokenizer.from_str(
        json.dumps(json.loads(definition) | {"normalizer": normalizer})
    )
    expected = encode_with_reference(tokenizer, ["a b a b d e f"])
    tokenizer.enable_padding(length=64)
    tokenizer.enable_truncation(2)
    assert (
        encode_texts(bpe.BytePairCodec(tokenizer.to_str()), ["a b a b d e f"])
        == expected
    )


def test_rejects_tokenizer_with_dropout(definition):
    config = json.loads(definition)
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairCodec(json.dumps(config))


def test_encodes_and_decodes_each_edge_case_row(spark, codec, library):
    rows = samples.make_edge_case_rows()
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, rows), "token_ids", "DECODED"
    )
    result = bpe.decode(bpe.encode(docs_df, codec), codec).collect()

    expected_ids = encode_with_reference(library, [text for _, text in rows])
    assert_same_rows(
        [(row.doc_id, row.text, row.token_ids, row.decoded) for row in result],
        [
            (*row, ids, library.decode(ids, False))
            for row, ids in zip(rows, expected_ids)
        ],
    )
    samples.assert_extra_columns_preserved(result)
    assert bpe.round_trip(docs_df.limit(0), codec).collect() == []


def test_decode_skips_null_and_invalid_ids_without_shuffle(spark, codec):
    df = create_local_dataframe(
        spark, [(None,), ([],), ([None, -1, 0],)], "token_ids array<int>"
    )
    decoded_df = bpe.decode(df, codec)
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "!"]
    assert "Exchange" not in get_physical_plan(decoded_df)
