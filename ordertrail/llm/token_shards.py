"""Token shard file format: ids are bit-packed at the minimum width for the vocabulary.

A shard contains the following sections in order, all little-endian:

    blocks          concatenated token ids of all documents, packed least significant bit first;
                    blocks are byte-aligned, and all but the last hold the same number of ids
    block offsets   int64: the start offset of each block, then the end offset of the last
    block checksums uint32: the CRC-32 of each block
    document ends   int64: the exclusive end offset of each document, in tokens
    document ids    int64, followed by a null mask with one byte per document
    footer          format name, bits per id, ids per block, block count and document count
"""

import struct
import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa

_FOOTER = struct.Struct("<8sIIQQ")
_FORMAT_NAME = b"TOKBITS1"


def bits_per_token(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every token id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(token_ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids into consecutive fields of 1 to 31 bits."""
    if len(token_ids) and not 0 <= token_ids.min() <= token_ids.max() < 1 << bits:
        raise ValueError(f"A token id does not fit {bits} bits")
    # Eight ids fill a whole number of bytes, so every group of eight has the same layout.
    groups = (
        np.pad(token_ids, (0, -len(token_ids) % 8)).astype(np.uint64).reshape(-1, 8)
    )
    packed = np.zeros((len(groups), bits), np.uint8)
    for position in range(8):
        first_byte, shift = divmod(position * bits, 8)
        shifted = groups[:, position] << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(token_ids) * bits + 7) // 8]


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the token ids at offsets `[start, stop)` from the output of `pack`."""
    words = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=(1,))
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    return (words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bits) - 1).astype(
        np.int32
    )


class ShardWriter:
    """Writes documents to a stream, buffering one block of token ids and the index in memory."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.zeros(0, np.int32)
        self._block_offsets, self._checksums = [0], []
        self._doc_ids, self._lengths = [], []
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document lengths."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        flush_count = len(token_ids) - len(token_ids) % self._block_ids
        self._write_blocks(token_ids[:flush_count])
        self._waiting = token_ids[flush_count:].copy()

    def finish(self) -> None:
        """Flush the last block and write the index. Requires at least one prior call to `add`."""
        self._write_blocks(self._waiting)
        doc_ids = pa.concat_arrays(self._doc_ids)
        for values, dtype in (
            (self._block_offsets, "<i8"),
            (self._checksums, "<u4"),
            (np.cumsum(np.concatenate(self._lengths)), "<i8"),
            (doc_ids.fill_null(0), "<i8"),
            (doc_ids.is_null(), "?"),
        ):
            self._stream.write(np.asarray(values, dtype).tobytes())
        counts = len(self._checksums), self.n_documents
        self._stream.write(
            _FOOTER.pack(_FORMAT_NAME, self._bits, self._block_ids, *counts)
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), self._block_ids):
            block = pack(token_ids[start : start + self._block_ids], self._bits)
            self._stream.write(block)
            self._block_offsets.append(self._block_offsets[-1] + len(block))
            self._checksums.append(zlib.crc32(block))


class ShardReader:
    """Random access to the token ids of an open shard. Only the requested blocks are read."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.startswith(_FORMAT_NAME):
            raise ValueError("Not a complete token shard")
        _, self.bits, self._block_ids, n_blocks, self._documents = _FOOTER.unpack(
            footer
        )
        self._documents_at = footer_offset - 17 * self._documents
        checksums_offset = self._documents_at - 4 * n_blocks
        self._checksums = self._array("<u4", n_blocks, checksums_offset)
        self._block_offsets = self._array(
            "<i8", n_blocks + 1, checksums_offset - 8 * (n_blocks + 1)
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The starting token offset of each document, followed by the total token count."""
        return np.append(0, self._array("<i8", self._documents, self._documents_at))

    @cached_property
    def doc_ids(self) -> pa.Array:
        """The id of each document."""
        count = self._documents
        offset = self._documents_at
        null_mask = self._array("?", count, offset + 16 * count)
        return pa.array(self._array("<i8", count, offset + 8 * count), mask=null_mask)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets `[start, stop)`, clamped to the shard's bounds."""
        start = max(start, 0)
        stop = min(stop, self.offsets[-1])
        parts = [np.zeros(0, np.int32)]
        for block_start in range(
            start - start % self._block_ids, stop, self._block_ids
        ):
            bounds = max(start - block_start, 0), min(
                stop - block_start, self._block_ids
            )
            parts.append(
                unpack(self._block(block_start // self._block_ids), self.bits, *bounds)
            )
        return np.concatenate(parts)

    def _block(self, block_idx: int) -> bytes:
        start, end = self._block_offsets[block_idx : block_idx + 2]
        block = self._file.read_at(end - start, start)
        if zlib.crc32(block) != self._checksums[block_idx]:
            raise ValueError(f"Block {block_idx} of a token shard is damaged")
        return block

    def _array(self, dtype: str, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype
        )
