"""Task-level functions for repeated passage detection; see `repeats` for the overall job.

A window is a substring of `length` bytes. Its anchor (minimizer) is the fixed-length substring
with the minimum hash, so identical windows have identical anchors at the same offset.
Adjacent windows usually share an anchor, and the byte range they cover is a segment.

Every row is a document span, identified by `doc`, `text_hash`, `start` and `end`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ordertrail.llm.arrays import (
    chunk_slices,
    flatten_binary,
    list_lengths,
    row_indices,
    row_indices_at,
    concat_ranges,
    run_offsets,
    run_start_mask,
    sliding_minimum,
)
from ordertrail.llm.spans import Spans
from ordertrail.llm.suffix_sort import PrefixHashes, SuffixSorter
from ordertrail.llm.workers import Columns

_BLOCK_BYTES = 1 << 17
_POSITION_BITS = 24


def find_segments(
    length: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split spans that have a `content` column into segments.

    Each segment has `key` (the anchor hash), `anchor_at` (the anchor's offset in the segment),
    `variant` (six bits of the content hash) and its source `piece`. Segments duplicated within a
    block are known repeats. They are emitted with a null key, and only the first occurrence is
    passed downstream as a segment.
    """
    for batch in batches:
        data, offsets = flatten_binary(batch["content"])
        segments, known_repeats = [], []
        for base in range(0, len(data) - length + 1, _BLOCK_BYTES):
            block = data[base : base + _BLOCK_BYTES + length - 1]
            text_idx, start, end, *metadata = _segment_block(
                block, offsets - base, length, anchor
            )
            is_first, has_duplicate = _flag_duplicates(
                _iter_slices(block.tobytes(), start, end), len(start)
            )
            spans = (
                text_idx,
                start + base - offsets[text_idx],
                end + base - offsets[text_idx],
            )
            segments.append([column[is_first] for column in (*spans, *metadata)])
            known_repeats.append(
                Spans(*(column[has_duplicate] for column in spans)).merged()
            )
        if segments:
            text_idx, start, end, *metadata = map(np.concatenate, zip(*segments))
            yield [
                *_to_document_spans(batch, Spans(text_idx, start, end)),
                *metadata,
                batch["piece"].take(text_idx),
            ]
            yield _to_document_spans(batch, Spans.merged(*known_repeats), nulls=4)


def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Extract the content of each span's `wanted` segments, deduplicating as in `find_segments`."""
    for batch in batches:
        data, offsets = flatten_binary(batch["content"])
        text_idx = row_indices(list_lengths(batch["wanted"]))
        start, end, *metadata = batch["wanted"].flatten().flatten()
        row_starts = batch["start"].to_numpy()[text_idx]
        spans = text_idx, start.to_numpy() - row_starts, end.to_numpy() - row_starts
        contents = list(
            _iter_slices(
                data.tobytes(), *(offsets[text_idx] + bounds for bounds in spans[1:])
            )
        )
        is_first, has_duplicate = _flag_duplicates(contents, len(contents))
        doc_spans = _to_document_spans(
            batch, Spans(*(column[is_first] for column in spans))
        )
        yield [
            *doc_spans,
            *(pa.array(column).filter(is_first) for column in (*metadata, contents)),
        ]
        yield _to_document_spans(
            batch, Spans(*(column[has_duplicate] for column in spans)).merged(), nulls=4
        )


def find_repeats(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the spans covered by repeated windows, given segments with content sorted by key.

    Segments are deduplicated per batch, so only the distinct segments of one key are buffered.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_first, has_duplicate = _flag_duplicates(
            rows["content"].to_pylist(), len(rows)
        )
        yield rows.select(["doc", "text_hash", "start", "end"]).filter(
            has_duplicate
        ).columns
        keys = rows["key"].to_numpy()
        is_last_key = keys == keys[-1]
        pending = [rows.filter(is_first & is_last_key)]
        yield from _sort_groups(rows.filter(is_first & ~is_last_key), length)
    for rows in pending:
        yield from _sort_groups(rows, length)


def _segment_block(
    block: np.ndarray, offsets: np.ndarray, length: int, anchor: int
) -> list[np.ndarray]:
    hashes = PrefixHashes(block)
    ngram_hashes = hashes.of_all(anchor).view(np.int64)
    # Pack the position into the low bits so that hash ties resolve to the leftmost n-gram.
    sort_keys = ngram_hashes & -1 << _POSITION_BITS | np.arange(len(ngram_hashes))
    minimizers = sliding_minimum(sort_keys, length - anchor + 1)
    is_start = run_start_mask(minimizers)
    boundaries = np.concatenate([offsets, offsets - length + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    runs = run_offsets(is_start)
    start, end = runs[:-1], runs[1:] + length - 1
    text_idx = row_indices_at(offsets, start)
    in_bounds = end <= offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    start = start[in_bounds]
    end = end[in_bounds]
    anchor_pos = minimizers[start] & (1 << _POSITION_BITS) - 1
    variant = (hashes.of(start, end - start) >> 58).astype(np.int8)
    return [text_idx, start, end, ngram_hashes[anchor_pos], anchor_pos - start, variant]


def _sort_groups(rows: pa.RecordBatch, length: int) -> Iterator[Columns]:
    group_sizes = np.diff(run_offsets(run_start_mask(rows["key"].to_numpy())))
    rows = rows.filter(np.repeat(group_sizes > 1, group_sizes))
    group_offsets = run_offsets(run_start_mask(rows["key"].to_numpy()))
    for chunk in chunk_slices(np.diff(group_offsets) * length, _BLOCK_BYTES):
        chunk_rows = rows[group_offsets[chunk.start] : group_offsets[chunk.stop]]
        yield _to_document_spans(chunk_rows, _find_repeated_windows(chunk_rows, length))


def _find_repeated_windows(segments: pa.RecordBatch, length: int) -> Spans:
    """Bucket suffixes by anchor and anchor offset, then sort and compare adjacent entries."""
    data, offsets = flatten_binary(segments["content"])
    window_counts = np.diff(offsets) - length + 1
    group_ids = np.cumsum(run_start_mask(segments["key"].to_numpy()))
    first_bucket = group_ids * length - segments["anchor_at"].to_numpy()
    bucketed = np.sort(
        concat_ranges(first_bucket, window_counts) << 32
        | concat_ranges(offsets[:-1], window_counts)
    )
    bucket_sizes = np.diff(run_offsets(run_start_mask(bucketed >> 32)))
    suffix_array, lcp = SuffixSorter(data, length).sort(
        bucketed & 0xFFFFFFFF, bucket_sizes
    )
    matches_previous = lcp == length
    repeat_positions = suffix_array[matches_previous | np.roll(matches_previous, -1)]
    segment_idx = row_indices(np.diff(offsets))[repeat_positions]
    start = repeat_positions - offsets[segment_idx]
    return Spans(segment_idx, start, start + length).merged()


def _iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))


def _flag_duplicates(
    values: Iterable[bytes], count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for first occurrences and for values that occur more than once."""
    first_idx = np.fromiter(map({}.setdefault, values, range(count)), np.int64, count)
    return (
        first_idx == np.arange(count),
        np.bincount(first_idx, minlength=count)[first_idx] > 1,
    )


def _to_document_spans(batch: pa.RecordBatch, spans: Spans, nulls: int = 0) -> list:
    """Convert row-relative spans to document spans and append `nulls` null columns."""
    row_starts = batch["start"].to_numpy()[spans.text]
    doc_columns = [batch[name].take(spans.text) for name in ("doc", "text_hash")]
    return [
        *doc_columns,
        row_starts + spans.start,
        row_starts + spans.end,
        *[pa.nulls(len(row_starts))] * nulls,
    ]
