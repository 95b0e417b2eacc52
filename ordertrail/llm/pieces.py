"""Tokenization with a word-level cache to avoid re-encoding repeated words."""

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordertrail.llm.arrays import (
    binary_array,
    chunk_slices,
    flatten_binary,
    list_array,
    list_lengths,
    lengths_to_offsets,
)

# Target input size per `encode` call. Larger batches have a higher proportion of repeated words.
BATCH_BYTES = 16 << 20
_MEMORY_BYTES = 32 << 20
_PIECE_BYTES_PER_BATCH = 1 << 17

# Tokenizer pipeline steps that never look past the last whitespace character before a word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}


class PieceEncoder(ABC):
    """Base encoder that splits texts into pieces and keeps their token ids in an LRU cache.

    Texts are split before the space or newline preceding a word, provided this cannot change the
    tokenizer's output. Otherwise, each text is a single piece. Only the tokenizer definition is
    pickled; lookup tables and the cache are rebuilt in the process that uses the encoder.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._known = pa.record_batch(
            {
                "piece": pa.array([], pa.binary()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )

    def __reduce__(self):
        return type(self), (self._definition,)

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> Self:
        """Load a `tokenizers` JSON file. The file does not need to exist on executors."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @abstractmethod
    def encode_pieces(self, pieces: list[str]) -> pa.Array:
        """Return a list of token ids for each piece."""

    @property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return max(self._library.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each binary text. Invalid UTF-8 is decoded as U+FFFD."""
        data, offsets = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_indices] = self._opens_word[data[whitespace_indices + 1]]
        # Ignore the lookahead at a text's last byte, since it reads into the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        id_offsets = lengths_to_offsets(list_lengths(ids))
        return list_array(
            ids.flatten(), id_offsets[np.searchsorted(piece_offsets, offsets)]
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _opens_word(self) -> np.ndarray:
        """Mask of the byte values for which the preceding whitespace is a safe split point."""
        config = json.loads(self._definition)
        can_split = np.full(256, _supports_wordwise_encoding(config))
        # All UTF-8 whitespace starts with a control byte, a space or one of these four lead bytes.
        can_split[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False
        for token in config["added_tokens"]:
            can_split[token["content"].encode()[0]] = False
        return can_split

    def _recall(self, distinct_pieces: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known["piece"], distinct_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        uncached = distinct_pieces.take(miss_indices)
        batches = [self._known.filter(match_indices.is_valid())]
        for chunk in chunk_slices(
            pc.binary_length(uncached).to_numpy(), _PIECE_BYTES_PER_BATCH
        ):
            decoded = [
                piece.decode(errors="replace") for piece in uncached[chunk].to_pylist()
            ]
            batches.append(
                pa.record_batch(
                    {"piece": uncached[chunk], "ids": self.encode_pieces(decoded)}
                )
            )
        entries_by_recency = pa.concat_batches(
            [*batches, self._known.filter(match_indices.is_null())]
        )
        sizes = pc.binary_length(entries_by_recency["piece"]).to_numpy() + 8
        cumulative_bytes = np.cumsum(
            sizes + 4 * list_lengths(entries_by_recency["ids"])
        )
        self._known = entries_by_recency[
            : np.searchsorted(cumulative_bytes, _MEMORY_BYTES)
        ]
        return entries_by_recency["ids"].take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )


class LibraryEncoder(PieceEncoder):
    """Encoder backed by the `tokenizers` library, without special tokens, truncation or padding."""

    def encode_pieces(self, pieces: list[str]) -> pa.Array:
        encodings = self._library.encode_batch_fast(pieces, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return list_array(
            ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))
        )


def _supports_wordwise_encoding(config: dict) -> bool:
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    *split_steps, last_step = _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    added_tokens_supported = all(
        len(token["content"].split(" ")) == len(token["content"].splitlines()) == 1
        and not any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        for token in config["added_tokens"]
    )
    if not added_tokens_supported or not _BYTE_LEVEL.items() <= last_step.items():
        return False
    if split_steps:
        return split_steps == [_WORD_SPLIT] and all(
            step in _LOCAL_NORMALIZERS for step in normalizers
        )
    return last_step.get("use_regex", True) and not normalizers


def _get_component_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []
