"""Pairwise comparison of MinHash bucket members that are not yet in the same group.

Each bucket is split into blocks of bounded size, and each pair of blocks is a tile that any task
can process. Members of the bucket's largest group are not compared with each other, so a huge
group of duplicates with a few unrelated members takes linear time. Candidate pairs are never
shuffled: a tile emits at most one row per member.

A passage shared by many texts fills a bucket with unrelated members, producing many tiles. Such
buckets are first pruned of texts that have too many unique shingles to match any other text.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ordertrail.llm.arrays import (
    chunk_slices,
    list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from ordertrail.llm.minhash import MinHash
from ordertrail.llm.workers import (
    Columns,
    map_batches,
    row_chunks,
    materialize_with_cleanup,
    rebatch_by_group,
    with_arrow_columns,
)
from ordertrail.operators.joins import null_safe_join

_MEMBER_COLUMNS = ["bucket", "band", "node", "group"]
_TILE_KEY = ["bucket", "low", "high"]
_PAIRS_PER_BATCH = 1 << 14
# When sizing blocks, a text counts as one extra member per this many shingles.
_SHINGLES_PER_MEMBER = 2048
# Above this many mixed-group blocks, counting shingles shuffles less data than tiling would.
_LARGE_BUCKET_BLOCKS = 8


def find_cross_group_links(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return enough verified (`node`, `other`) links to connect all matching groups in a bucket.

    `members` has `bucket`, `band`, `node`, `group` and `n_shingles`, and `texts` has each node's
    `signature` and `text`. The first pass over the tiles compares only signatures. Only members
    with at least one candidate match are joined to their texts for the second pass.
    """
    bucket_members = materialize_with_cleanup(
        _filter_multi_group_buckets(members, block_size)
    )
    is_large = col("mixed_blocks") > _LARGE_BUCKET_BLOCKS
    if not bucket_members.filter(is_large).isEmpty():
        pruned = materialize_with_cleanup(
            _filter_linkable_members(bucket_members.filter(is_large), texts, minhash)
        )
        bucket_members = bucket_members.filter(~is_large).unionByName(
            _filter_multi_group_buckets(pruned, block_size)
        )
    tiled = _tiled(bucket_members)

    def map_tiles(
        df: DataFrame, func: Callable, schema: str, *text_cols: str
    ) -> DataFrame:
        joined = df.join(texts.select("node", *text_cols), "node").select(
            *df.columns, *text_cols
        )
        ordered = joined.repartition(*_TILE_KEY).sortWithinPartitions(
            *_TILE_KEY, "block"
        )
        return map_batches(ordered, partial(func, minhash), schema)

    candidates = map_tiles(
        tiled, _prefilter_members, tiled.schema.toNullable().toDDL(), "signature"
    )
    return map_tiles(
        candidates, _find_connecting_links, "node long, other long", "signature", "text"
    )


def _filter_multi_group_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Keep members of buckets with multiple groups and attach per-bucket statistics."""
    members = members.select(*_MEMBER_COLUMNS, "n_shingles")
    weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_MEMBER)
    group_stats = members.groupBy("bucket", "group").agg(
        F.sum(weight).alias("size"), F.min("n_shingles").alias("fewest_shingles")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.max(struct("size", "group"))["group"].alias("largest"),
        ceil((F.sum("size") - F.max("size")) / block_size).alias("mixed_blocks"),
        ceil(F.max("size") / block_size).alias("pure_blocks"),
        F.min("fewest_shingles").alias("fewest_shingles"),
    )
    return null_safe_join(
        members, bucket_stats.filter(col("mixed_blocks") > 0), ["bucket"], "inner"
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that a single other text contains all of a member's shared shingles.
    """

    def hash_shingles(texts: pa.Array) -> Columns:
        hashes, offsets = minhash.hashed_sets(texts)
        return [list_array(hashes.view(np.int64), offsets)]

    member_texts = texts.select("node", "text").join(
        members.select("node").distinct(), "node"
    )
    hashed = with_arrow_columns(
        member_texts, hash_shingles, ["text"], "hashes array<long>"
    )
    shingles = materialize_with_cleanup(
        hashed.select("node", explode("hashes").alias("shingle"))
    )
    shared_shingles = shingles.groupBy("shingle").count().filter(col("count") > 1)
    shared_counts = (
        null_safe_join(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("node")
        .count()
    )
    n_shared = col("count")
    min_union_size = col("n_shingles") + greatest(
        col("fewest_shingles") - n_shared, lit(0)
    )
    return members.join(shared_counts, "node").filter(
        100 * n_shared >= minhash.min_percent * min_union_size
    )


def _tiled(placed: DataFrame) -> DataFrame:
    """Explode each member into one row per tile. The largest group's blocks are numbered last."""
    n_mixed = col("mixed_blocks")
    n_pure = col("pure_blocks")
    in_largest = col("group") == col("largest")
    node_hash = xxhash64("node")
    block = when(in_largest, n_mixed + pmod(node_hash, n_pure)).otherwise(
        pmod(node_hash, n_mixed)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest, n_mixed).otherwise(n_mixed + n_pure) - 1
    )
    paired = placed.select(
        *_MEMBER_COLUMNS, block.alias("block"), explode(partner_blocks).alias("partner")
    )
    tile_cols = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return paired.withColumns(tile_cols).drop("partner")


def _prefilter_members(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows, tile_offsets in rebatch_by_group(batches, _TILE_KEY):
        is_candidate = np.zeros(len(rows), bool)
        for left, right in _iter_candidate_pairs(minhash, rows, tile_offsets):
            is_candidate[left] = is_candidate[right] = True
        yield rows.drop_columns("signature").filter(is_candidate).columns


def _find_connecting_links(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Verify candidate pairs, most similar first, skipping groups that are already connected."""
    for rows, tile_offsets in rebatch_by_group(batches, _TILE_KEY):
        texts, shingle_sets = rows["text"], []
        for chunk in row_chunks(texts):
            hashes, offsets = minhash.hashed_sets(texts[chunk])
            shingle_sets += np.split(hashes, offsets[1:-1])
        group_keys = list(
            zip(row_indices(np.diff(tile_offsets)).tolist(), rows["group"].to_pylist())
        )
        parents, links = {}, []
        for left, right in _iter_candidate_pairs(minhash, rows, tile_offsets):
            for i, j in zip(left.tolist(), right.tolist()):
                roots = _find_root(parents, group_keys[i]), _find_root(
                    parents, group_keys[j]
                )
                if (
                    roots[0] != roots[1]
                    and minhash.hashes_linked(shingle_sets[i], shingle_sets[j])
                    and minhash.linked(texts[i].as_py(), texts[j].as_py())
                ):
                    parents[roots[0]] = roots[1]
                    links.append((i, j))
        if links:
            yield [rows["node"].take(endpoints) for endpoints in zip(*links)]


def _iter_candidate_pairs(
    minhash: MinHash, rows: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cross-group row pairs that pass the signature filter, most similar first.

    A pair that shares several bands is only emitted by the bucket of its first shared band.
    """
    signatures = minhash.matrix(rows["signature"])
    band = rows["band"].to_numpy()
    group = rows["group"].to_numpy()
    for left, right in _pairs(rows, tile_offsets):
        is_cross_group = group[left] != group[right]
        passed, match_counts = minhash.survivors(
            signatures, left[is_cross_group], right[is_cross_group]
        )
        left = left[is_cross_group][passed]
        right = right[is_cross_group][passed]
        is_first_band = (
            minhash.first_shared_band(signatures[left], signatures[right]) == band[left]
        )
        order = np.flatnonzero(is_first_band)[
            np.argsort(-match_counts[is_first_band], kind="stable")
        ]
        yield left[order], right[order]


def _pairs(
    rows: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row pairs in batches, either across two blocks or within a single block."""
    block, low, high = (rows[name].to_numpy() for name in ("block", "low", "high"))
    tile_sizes = np.diff(tile_offsets)
    row_idx = np.arange(len(rows))
    high_block_start = np.repeat(
        tile_offsets[:-1] + np.diff(lengths_to_offsets(block == low)[tile_offsets]),
        tile_sizes,
    )
    right_start = np.where(low == high, row_idx + 1, high_block_start)
    pair_counts = (np.repeat(tile_offsets[1:], tile_sizes) - right_start) * (
        block == low
    )
    for chunk in chunk_slices(pair_counts, _PAIRS_PER_BATCH):
        yield np.repeat(row_idx[chunk], pair_counts[chunk]), concat_ranges(
            right_start[chunk], pair_counts[chunk]
        )


def _find_root(parents: dict, group: tuple[int, int]) -> tuple[int, int]:
    while (parent := parents.get(group, group)) != group:
        parents[group] = parents.get(parent, parent)
        group = parents[group]
    return group
