"""Round-trip tests for bit-packed token files, covering sequential and random-access reads."""

from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordertrail.llm.pieces import LibraryEncoder
from ordertrail.llm.queries import tokenizer_path
from ordertrail.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from ordertrail.llm.token_shards import bits_per_token, pack, unpack
from tests.llm import samples
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder.from_file(tokenizer_path())


@pytest.mark.parametrize("bits", range(1, 32))
def test_ids_are_packed_at_exact_bit_width(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 36), 2**bits - 1)
    packed = pack(ids, bits)
    expected_int = sum(
        int(token_id) << index * bits for index, token_id in enumerate(ids)
    )
    assert packed == expected_int.to_bytes(-(-37 * bits // 8), "little")
    assert unpack(packed, bits, 5, 37).tolist() == ids[5:].tolist()
    with pytest.raises(ValueError, match="fit"):
        pack(ids + 1, bits)


def test_bits_per_token_returns_minimum_width():
    assert list(map(bits_per_token, [1, 2, 3, 32_768, 32_769, 49_408])) == [
        1,
        1,
        2,
        15,
        16,
        16,
    ]


@pytest.mark.parametrize("end_id", [2, 100_000])
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, encoder, end_id
):
    rows = samples.make_edge_case_rows() + [
        (doc_id, samples.generate_text(doc_id, 30)) for doc_id in range(90, 9, -1)
    ]
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, rows), "n_tokens"
    )
    output_dir = str(tmp_path / "100% of the tokens")
    write_token_files(
        docs_df, output_dir, encoder, end_id=end_id, shards=4, block_ids=1001
    )

    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    assert_same_rows(
        [(row.doc_id, row.token_ids) for row in stored_rows],
        [
            (doc_id, [*tokenizer.encode(text or "").ids, end_id])
            for doc_id, text in rows
        ],
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        -6,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        *range(10, 91),
    ]
    *start_offsets, total_tokens = accumulate(
        (row.n_tokens for row in stored_rows), initial=0
    )
    assert [row.start for row in stored_rows] == start_offsets

    token_stream = list(chain.from_iterable(row.token_ids for row in stored_rows))
    for start, stop in (
        (0, 1),
        (1000, 1002),
        (7, 7),
        (total_tokens - 4000, total_tokens + 9),
        (total_tokens, total_tokens + 1),
    ):
        assert (
            read_token_range(spark, output_dir, start, stop).tolist()
            == token_stream[start:stop]
        )
    assert len(list(tmp_path.glob("*/*.tokens"))) == 4


def test_empty_input_produces_empty_token_stream(spark, tmp_path, encoder):
    write_token_files(samples.documents(spark, []), str(tmp_path), encoder, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_rejects_overwrite_and_detects_corrupt_shards(spark, tmp_path, encoder):
    docs_df = samples.documents(spark, [(1, "some words")])
    write_token_files(docs_df, str(tmp_path), encoder, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), encoder, end_id=2)

    # Simulate a corrupted byte and a truncated file.
    (shard_path,) = tmp_path.glob("*.tokens")
    valid_bytes = shard_path.read_bytes()
    for corrupt_bytes, expected_error in (
        (b"\xff" + valid_bytes[1:], "damaged"),
        (valid_bytes[:-1], "complete"),
    ):
        shard_path.write_bytes(corrupt_bytes)
        with pytest.raises(ValueError, match=expected_error):
            read_token_range(spark, str(tmp_path), 0, 1)
