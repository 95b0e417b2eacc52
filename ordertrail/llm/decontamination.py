"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams (windows) are hashed into a broadcast index. Each task hashes the
n-grams of its documents, probes the index, and verifies every hit against the actual words to rule
out hash collisions. The corpus is read once and never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from ordertrail.llm.arrays import row_indices_at, concat_ranges
from ordertrail.llm.spans import SPANS_TYPE, Spans
from ordertrail.llm.words import ALPHANUMERIC, HashIndex, TokenizedTexts
from ordertrail.llm.workers import (
    Columns,
    materialize_with_cleanup,
    encode_utf8,
    with_arrow_columns,
)
from ordertrail.operators.ordered import OrderedGroups


class BenchmarkWindows:
    """A hash index of a benchmark's n-grams, with the words needed to verify a hit."""

    def __init__(self, item_ids: list, texts: pa.Array, window: int):
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        hashes, ngram_counts = words.shingles(window)
        self._item_ids = item_ids
        self._words = words
        self._window_sizes = np.minimum(words.counts, window)
        self._first_words = concat_ranges(words.offsets[:-1], ngram_counts).astype(
            np.int32
        )
        self._index = HashIndex(hashes)

    def find(self, words: TokenizedTexts) -> tuple[list[Spans], dict[int, set]]:
        """Return the spans of verified n-gram matches and the matching item ids by text index."""
        spans = []
        phrases_by_text = defaultdict(set)
        items_by_phrase = {}
        for size in set(self._window_sizes.tolist()) - {0}:
            word_indices, entries, counts = self._index.probe(words, size)
            text_indices = row_indices_at(words.offsets, word_indices)
            is_match = np.zeros(len(word_indices), bool)
            for hit, (word_index, text_index) in enumerate(
                zip(word_indices.tolist(), text_indices.tolist())
            ):
                phrase = words.phrase(word_index, size)
                if phrase not in items_by_phrase:
                    items_by_phrase[phrase] = self._items_with(
                        phrase.split(), entries[hit], counts[hit]
                    )
                is_match[hit] = bool(items_by_phrase[phrase])
                phrases_by_text[text_index].add(phrase)
            word_indices = word_indices[is_match]
            text_indices = text_indices[is_match]
            text_offsets = words.byte_offsets[text_indices]
            start = words.starts[word_indices] - text_offsets
            end = words.ends[word_indices + size - 1] - text_offsets
            spans.append(Spans(text_indices, start, end))
        return spans, {
            index: set().union(*map(items_by_phrase.get, phrases))
            for index, phrases in phrases_by_text.items()
        }

    def _items_with(self, phrase: list[bytes], entry: int, count: int) -> set:
        word_indices = self._first_words[self._index.places(entry, count)]
        return {
            self._item_ids[item]
            for word_index, item in zip(
                word_indices, row_indices_at(self._words.offsets, word_indices)
            )
            if self._words.phrase(word_index, self._window_sizes[item]).split()
            == phrase
        }


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = 16 << 20,
    text: str = "text",
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An
    n-gram is `window` consecutive words of an item, or the whole item if it is shorter.

    Adds `n_words`; `n_hit`, the number of words covered by a matching n-gram; `hit_spans`, the byte
    ranges of the matches; `item_ids`, sorted and distinct; and `contaminated`, true if `n_hit` is
    positive and at least `min_percent` percent of `n_words`. Null texts have no words. Duplicate
    items count once. An item with a null id still matches but is omitted from `item_ids`, and an
    empty benchmark matches nothing.

    Each broadcast covers at most `max_broadcast_bytes` of benchmark text, plus one item. A larger
    benchmark is processed in chunks, with the documents materialized between passes.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    state_types = {"hit_spans": SPANS_TYPE, "item_ids": f"array<{id_type}>"}
    schema = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids {state_types['item_ids']}"
    initial_state = {
        name: lit(None).cast(data_type) for name, data_type in state_types.items()
    }
    scanned_df = documents.withColumns(initial_state)
    broadcast = None
    for items in _iter_benchmark_chunks(benchmark, max_broadcast_bytes):
        if broadcast is not None:
            scanned_df = materialize_with_cleanup(scanned_df)
            broadcast.unpersist()
        texts = items["text"].combine_chunks()
        windows = BenchmarkWindows(items["item_id"].to_pylist(), texts, window)
        broadcast = documents.sparkSession.sparkContext.broadcast(windows)
        scanned_df = with_arrow_columns(
            scanned_df,
            partial(_scan, broadcast),
            [encode_utf8(text), *state_types],
            schema,
        )
    meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
    return scanned_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(scanned_df: DataFrame) -> DataFrame:
    """Filter contaminated rows out of the result of `find_benchmark_text`."""
    return scanned_df.filter(~col("contaminated"))


def remove_hit_spans(scanned_df: DataFrame, text: str = "text") -> DataFrame:
    """Remove the spans matched by `find_benchmark_text` from each text. Null text becomes empty."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        return [Spans.from_lists(spans).cut_from(texts)]

    cleaned_df = with_arrow_columns(
        scanned_df, remove_spans, [encode_utf8(text), "hit_spans"], f"{text} binary"
    )
    return cleaned_df.withColumn(text, col(text).cast("string"))


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    size = length("text")
    items_df = benchmark.select("item_id", encode_utf8("text").alias("text")).filter(
        size > 0
    )
    total_bytes = items_df.agg(F.sum(size)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items_df.toArrow()
        return
    offsets_df = materialize_with_cleanup(
        OrderedGroups.of(items_df, [], ["item_id"]).with_running_totals(end=size).rows
    )
    for start in range(0, total_bytes, max_bytes):
        yield offsets_df.filter(
            col("end").between(start + 1, start + max_bytes)
        ).toArrow()


def _scan(
    windows: Broadcast,
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> Columns:
    words = TokenizedTexts.of(texts, ALPHANUMERIC)
    new_spans, items_by_text = windows.value.find(words)
    spans = Spans.from_lists(earlier_spans).merged(*new_spans)
    text_offsets = words.byte_offsets[spans.text]
    start_word, end_word = np.searchsorted(
        words.starts, [text_offsets + spans.start, text_offsets + spans.end]
    )
    item_ids = [
        sorted({*(earlier_ids or ()), *items_by_text.get(index, ())} - {None})
        for index, earlier_ids in enumerate(earlier_items.to_pylist())
    ]
    n_hit = spans.totals(end_word - start_word, len(texts))
    return [words.counts, n_hit, spans.to_lists(len(texts)), item_ids]
