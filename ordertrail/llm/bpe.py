"""Encode text to byte-pair token ids and decode it back, in one pass and without a shuffle."""

import json
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ordertrail.llm.arrays import list_array, list_lengths, lengths_to_offsets
from ordertrail.llm.merges import BYTE_TO_CHAR, MergeTable, chars_to_bytes
from ordertrail.llm.pieces import BATCH_BYTES, PieceEncoder
from ordertrail.llm.workers import Columns, encode_utf8, with_arrow_columns

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word")


class BytePairCodec(PieceEncoder):
    """A byte-level BPE tokenizer from a `tokenizers` file, with an optional end-of-word suffix.

    Token ids match that library's output without special tokens, truncation or padding. Merging and
    decoding are implemented here. Normalization and pre-tokenization are delegated to the library,
    because they depend on the Unicode tables that it was built with.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        config = json.loads(definition)
        _require_supported(config)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._decodes_bytes = config["decoder"] is not None

    def encode_pieces(self, pieces: list[str]) -> pa.Array:
        normalizer = self._library.normalizer
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        normalize = str if normalizer is None else normalizer.normalize_str
        words = []
        added_positions = []
        added_ids = []
        word_offsets = [0]
        added_offsets = [0]
        for piece in pieces:
            for index, part in enumerate(self._added_pattern.split(piece)):
                if index % 2:
                    added_positions.append(len(words))
                    added_ids.append(self._added[part])
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part)) if word]
            word_offsets.append(len(words))
            added_offsets.append(len(added_ids))
        ids, offsets = self._merges.encode(words)
        ids = np.insert(ids, offsets[added_positions], added_ids)
        return list_array(ids, offsets[word_offsets] + added_offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text, skipping null and unknown ids but keeping special tokens.

        If the tokenizer file specifies no decoder, the raw token strings are joined with spaces.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        null_index = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > null_index), null_index, ids)
        )
        offsets = lengths_to_offsets(list_lengths(id_lists))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = b"" if self._decodes_bytes else b" "
        joined = pc.binary_join(list_array(tokens.drop_null(), offsets), separator)
        if self._decodes_bytes:
            texts = [text.decode(errors="replace") for text in joined.to_pylist()]
            return pa.array(texts, pa.string())
        return joined.view(pa.string())

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from token id to decoded bytes, with a trailing null for unknown ids."""
        tokens = [None] * (self.vocabulary_size + 1)
        alphabet = set(BYTE_TO_CHAR)
        for token, token_id in self._library.get_vocab().items():
            is_byte_level = self._decodes_bytes and alphabet.issuperset(token)
            tokens[token_id] = (
                chars_to_bytes(token).tobytes() if is_byte_level else token.encode()
            )
        return pa.array(tokens, pa.binary())


def encode(documents: DataFrame, codec: BytePairCodec, text: str = "text") -> DataFrame:
    """Tokenize the full text into a `token_ids` column. Null or empty text gives an empty list."""
    return _apply_codec(
        documents,
        codec,
        lambda bpe, texts: [bpe.encode(texts)],
        encode_utf8(text),
        "token_ids array<int>",
    )


def decode(
    df: DataFrame, codec: BytePairCodec, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column. A null list decodes to an empty string."""
    id_lists = col(token_ids).cast("array<long>")
    return _apply_codec(
        df, codec, lambda bpe, ids: [bpe.decode(ids)], id_lists, "decoded string"
    )


def round_trip(
    documents: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Apply `encode` followed by `decode` in a single Python worker."""

    def encode_and_decode(bpe: BytePairCodec, texts: pa.Array) -> Columns:
        ids = bpe.encode(texts)
        return [ids, bpe.decode(ids)]

    return _apply_codec(
        documents,
        codec,
        encode_and_decode,
        encode_utf8(text),
        "token_ids array<int>, decoded string",
    )


def _apply_codec(
    df: DataFrame,
    codec: BytePairCodec,
    transform: Callable[[BytePairCodec, pa.Array], Columns],
    input_column: Column,
    schema: str,
) -> DataFrame:
    # Broadcast the codec so that each worker builds it once and reuses its cache across tasks.
    broadcast = df.sparkSession.sparkContext.broadcast(codec)
    return with_arrow_columns(
        df,
        lambda values: transform(broadcast.value, values),
        [input_column],
        schema,
        BATCH_BYTES,
    )


def _require_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    added_tokens = config["added_tokens"]
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("Only byte-level BPE tokenizers are supported")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in added_tokens)
    ]
    if config["normalizer"] and any(token["normalized"] for token in added_tokens):
        unsupported.append("normalized added tokens")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
