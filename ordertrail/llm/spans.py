"""Text spans, represented as zero-based, end-exclusive UTF-8 byte offsets."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from ordertrail.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    list_lengths,
    lengths_to_offsets,
    row_indices,
    run_offsets,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


class Spans(NamedTuple):
    """Spans in a batch of texts, where `text` holds each span's row index."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_lists(cls, span_lists: pa.Array) -> Self:
        """Build spans from a `SPANS_TYPE` column, treating nulls as empty lists."""
        start, end = (
            field.to_numpy().astype(np.int64)
            for field in span_lists.flatten().flatten()
        )
        return cls(row_indices(list_lengths(span_lists)), start, end)

    def to_lists(self, n_texts: int) -> pa.Array:
        """Convert already merged spans to a `SPANS_TYPE` column."""
        bounds = [pa.array(values, pa.int32()) for values in (self.start, self.end)]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return list_array(spans, self._offsets(n_texts))

    def totals(self, values: np.ndarray, n_texts: int) -> np.ndarray:
        """Sum per-span values by text. The spans must already be merged."""
        return np.diff(lengths_to_offsets(values)[self._offsets(n_texts)])

    def merged(self, *others: Self) -> Self:
        """Return the sorted union with `others`, merging overlapping and adjacent spans."""
        text_idx, start, end = (
            np.concatenate(arrays, dtype=np.int64) for arrays in zip(self, *others)
        )
        starts = np.sort(text_idx << 32 | start)
        ends = np.sort(text_idx << 32 | end)
        runs = run_offsets(starts > np.append(-1, ends)[:-1])
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1]
        return Spans(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def widened_to_characters(self, texts: pa.Array) -> Self:
        """Expand the spans to UTF-8 character boundaries."""
        data, offsets = flatten_binary(texts)
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[offsets] = False
        base = offsets[self.text]
        start = self.start
        end = self.end
        for _ in range(3):
            start = start - is_continuation[base + start]
            end = end + is_continuation[base + end]
        return Spans(self.text, start, end).merged()

    def cut_from(self, texts: pa.Array) -> pa.Array:
        """Remove the spans from binary texts. The spans must already be merged."""
        data, offsets = flatten_binary(texts)
        boundaries = (
            np.column_stack([self.start, self.end]) + offsets[self.text, None]
        ).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed_bytes = self.totals(self.end - self.start, len(texts))
        return binary_array(
            data[keep_mask], offsets - lengths_to_offsets(removed_bytes)
        )

    def _offsets(self, n_texts: int) -> np.ndarray:
        return np.searchsorted(self.text, np.arange(n_texts + 1))
