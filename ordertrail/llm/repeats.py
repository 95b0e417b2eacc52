"""Exact substring deduplication using a distributed suffix sort.

A passage is repeated when two suffixes share their first `length` bytes, and sorting makes those
suffixes adjacent. To distribute the sort, suffixes are bucketed by an anchor derived from their
leading bytes (see `segments`), so matching suffixes end up in the same partition:

1. Count anchors by hash, without shuffling any text. A suffix with a unique anchor is the only
   one in its bucket and does not need sorting.
2. Extract the text of the remaining suffixes, once per segment of consecutive suffixes.
3. Split skewed buckets. An anchor that occurs in hundreds of distinct contexts, such as one in a
   common line, would overload its task. Its segments are reprocessed with longer anchors, up to
   the full `length` bytes, which only matching suffixes share.
4. Sort each bucket (see `suffix_sort`) and join the repeated spans back to their documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, collect_set, count, lit, struct, xxhash64

from ordertrail.llm.arrays import flatten_binary
from ordertrail.llm.segments import extract_segments, find_repeats, find_segments
from ordertrail.llm.spans import SPANS_TYPE, Spans
from ordertrail.llm.workers import (
    Columns,
    map_batches,
    materialize_with_cleanup,
    temp_column_name,
    encode_utf8,
    with_arrow_columns,
)
from ordertrail.operators.joins import null_safe_join, union_all

_DOCUMENT_KEY = ["doc", "text_hash"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "start", "end"]
# A piece is the input to segmentation: initially a document, later a segment with a skewed anchor.
_PIECE_KEY = [*_DOCUMENT_KEY, "piece"]


def remove_repeats(
    documents: DataFrame,
    *,
    length: int = 200,
    whole_characters: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove all bytes covered by a `length`-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes, and substrings never cross document boundaries. Every
    occurrence is removed, including matches within a document, overlapping matches and matches in
    duplicate rows. Nothing is removed from texts that are null or shorter than `length`. Ids may
    be null or duplicated. With `whole_characters`, partially covered characters are removed in
    full so the remaining text is valid UTF-8.

    Adds `n_bytes`, `n_removed`, `removed_spans` (merged spans) and `kept` (the remaining bytes).
    """
    if length < 1:
        raise ValueError("length must be positive")
    # Rows with the same id and text have the same spans removed, so they can share a join key.
    key_exprs = {"doc": col(doc_id), "text_hash": xxhash64(encode_utf8(text))}
    pieces = documents.select(
        *(expr.alias(name) for name, expr in key_exprs.items()),
        lit(0).alias("start"),
        F.length(encode_utf8(text)).alias("end"),
        encode_utf8(text).alias("content"),
    )
    spans = _find_repeated_spans(pieces.filter(col("end") >= length), length)
    spans_agg = collect_set(struct("start", "end")).alias("spans")
    spans_by_doc = materialize_with_cleanup(
        spans.groupBy(*_DOCUMENT_KEY).agg(spans_agg)
    )

    *join_keys, spans_col = temp_cols = [
        temp_column_name(name) for name in (*_DOCUMENT_KEY, "spans")
    ]
    keyed = documents.withColumns(dict(zip(join_keys, key_exprs.values())))
    schema = f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept binary"
    joined = null_safe_join(keyed, spans_by_doc.toDF(*temp_cols), join_keys)
    remove_spans = partial(_cut, whole_characters)
    return with_arrow_columns(
        joined, remove_spans, [encode_utf8(text), spans_col], schema
    ).drop(*temp_cols)


def _find_repeated_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Return possibly overlapping spans that cover all repeated `length`-byte windows."""
    span_schema = f"doc {pieces.schema['doc'].dataType.simpleString()}, text_hash long, start int, end int"
    segment_schema = f"{span_schema}, key long, anchor_at int"
    extracted_schema = f"{segment_schema}, crowded boolean, content binary"
    confirmed_spans, segments_to_sort = [], []
    for anchor_length in sorted({-(-length // 3), -(-length * 4 // 5), length}):
        pieces = pieces.withColumn(
            "piece", F.expr("shiftleft(bigint(start), 32) + end")
        )
        split_pieces = partial(find_segments, length, anchor_length)
        segments = materialize_with_cleanup(
            map_batches(
                pieces, split_pieces, f"{segment_schema}, variant byte, piece long"
            )
        )
        candidates = materialize_with_cleanup(
            _with_shared_anchor(segments, may_split=anchor_length < length)
        )
        joined = null_safe_join(pieces, candidates, _PIECE_KEY, "inner")
        extracted = materialize_with_cleanup(
            map_batches(joined, extract_segments, extracted_schema)
        )
        confirmed_spans += [
            df.filter(col("key").isNull()).select(*_SPAN_COLUMNS)
            for df in (segments, extracted)
        ]
        segments_to_sort.append(extracted.filter(~col("crowded")).drop("crowded"))
        pieces = extracted.filter("crowded").select(*_SPAN_COLUMNS, "content")
        if pieces.isEmpty():
            break
    buckets = union_all(segments_to_sort).repartition("key").sortWithinPartitions("key")
    return union_all(
        [
            *confirmed_spans,
            map_batches(buckets, partial(find_repeats, length), span_schema),
        ]
    )


def _with_shared_anchor(segments: DataFrame, may_split: bool) -> DataFrame:
    """Collect each piece's segments with a non-unique anchor into a `wanted` array column."""
    anchored = segments.filter(col("key").isNotNull())
    # Detect skew with a 64-bit bitmap: each distinct segment sets a random bit; about 300 fill it.
    variant_bitmap = bit_or(F.expr("shiftleft(1L, variant)"))
    anchor_stats = anchored.groupBy("key").agg(
        count("*").alias("n"), variant_bitmap.alias("variants")
    )
    is_skewed = (col("variants") == -1) & lit(may_split)
    shared_anchors = anchor_stats.filter(col("n") > 1).select(
        "key", is_skewed.alias("crowded")
    )
    segments_agg = collect_set(struct("start", "end", "key", "anchor_at", "crowded"))
    by_piece = null_safe_join(anchored, shared_anchors, ["key"], "inner").groupBy(
        *_PIECE_KEY
    )
    return by_piece.agg(segments_agg.alias("wanted"))


def _cut(whole_characters: bool, texts: pa.Array, found: pa.Array) -> Columns:
    spans = Spans.from_lists(found).merged()
    if whole_characters:
        spans = spans.widened_to_characters(texts)
    n_removed = spans.totals(spans.end - spans.start, len(texts))
    n_bytes = np.diff(flatten_binary(texts)[1])
    return [n_bytes, n_removed, spans.to_lists(len(texts)), spans.cut_from(texts)]
