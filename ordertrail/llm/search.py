"""Exact maximum inner product search over quantised vectors.

Vectors are indexed into bounded-size shards within their existing partitions (see `impact_index`),
and queries are packed into blocks. Both are hash-partitioned into bounded-size groups called
lanes. Each pair of a block lane and a shard lane forms a tile, which computes a local top-k per
query. The local results are then merged into the global top-k. Tiles are populated by a shuffle,
so neither side is ever broadcast or collected.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from ordertrail.llm.arrays import chunk_slices, list_lengths, row_indices, concat_ranges
from ordertrail.llm.impact_index import Hits, ImpactIndex, top_k_hits
from ordertrail.llm.workers import Columns, map_batches, materialize_with_cleanup

_PAIRS_PER_BATCH = 1 << 24
# A task keeps one lane of query blocks and their top hits in memory and streams shards one by one.
_SHARD_LANE_BYTES = 16 << 20
_BLOCK_LANE_BYTES = 2 << 20
_BLOCK_LANE_HITS = 1 << 21
_MOST_TASKS = 1 << 14


def quantise(
    embeddings: DataFrame,
    scale: float,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x quantised to floor(scale * x).

    Drops rows with a null integer id, a null vector, or any null or non-finite component.
    """
    components = col(vector).cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return embeddings.filter(col(vec_id).isNotNull() & all_finite).select(
        col(vec_id).cast("long").alias("vec_id"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
    )


def build_index(vectors: DataFrame, shard_components: int = 1 << 19) -> DataFrame:
    """Index the output of `quantise`, one row per shard of about `shard_components` components.

    The index can be saved as Parquet and reused across searches.
    """
    return _pack_vectors(
        vectors, shard_components, lambda ids, _, matrix: ImpactIndex.of(ids, matrix)
    )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    block_components: int = 1 << 19,
) -> DataFrame:
    """Return up to `k` matches per query, ranked by descending inner product.

    `queries` must come from `quantise`. The output has `query_id`, `rank` (1-based), `vec_id` and
    `score`, with ties broken by ascending `vec_id`. With `exclude_own`, vectors that share the
    query's id are excluded. Shorter vectors are zero-padded. Duplicate index rows are ranked
    separately. Queries are deduplicated, and distinct queries sharing an id are ranked
    independently.
    """
    if k < 1:
        raise ValueError("k must be positive")
    blocks = _pack_vectors(queries.distinct(), block_components, lambda *arrays: arrays)
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    shard_lanes = _count_lanes(index, _SHARD_LANE_BYTES, at_least=2 * parallelism)
    block_lanes = _count_lanes(
        blocks, _BLOCK_LANE_BYTES, at_least=k * queries.count() / _BLOCK_LANE_HITS
    )

    def replicate_to_tiles(
        packed_df: DataFrame, is_shard: bool, lanes: int, other_lanes: int
    ) -> DataFrame:
        lane_id = pmod("number", lit(lanes))
        other_lane_id = col("other_lane")
        tile_id = (
            lane_id * block_lanes + other_lane_id
            if is_shard
            else other_lane_id * block_lanes + lane_id
        )
        other_lane_ids = sequence(lit(0).cast("long"), lit(other_lanes - 1))
        return packed_df.withColumn("other_lane", explode(other_lane_ids)).select(
            tile_id.alias("tile"), lit(is_shard).alias("is_shard"), "pack"
        )

    # Avoid a join: Spark would use a side's pre-explode size estimate and broadcast every replica.
    n_partitions = min(shard_lanes * block_lanes, _MOST_TASKS)
    tiles = (
        replicate_to_tiles(index, True, shard_lanes, block_lanes)
        .unionByName(replicate_to_tiles(blocks, False, block_lanes, shard_lanes))
        .repartitionById(n_partitions, (col("tile") % n_partitions).cast("int"))
        .sortWithinPartitions("tile", "is_shard")
    )
    schema = "query_id long, query_hash long, vec_id long, score long"
    hits = map_batches(tiles, partial(_search_tiles, k, exclude_own), schema)
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _pack_vectors(
    vectors: DataFrame,
    chunk_components: int,
    build_arrays: Callable[..., Sequence[np.ndarray]],
) -> DataFrame:
    """Serialize vectors in chunks, each as a row with a binary `pack` and an arbitrary `number`.

    `build_arrays` takes a chunk's ids, hashes and matrix and returns the arrays to serialize.
    """

    def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            max_dim = max(1, list_lengths(batch["vector"]).max())
            for chunk in chunk_slices(np.full(len(batch), max_dim), chunk_components):
                ids, hashes, chunk_vectors = batch[chunk].columns
                buffer = io.BytesIO()
                np.savez(
                    buffer,
                    *build_arrays(
                        ids.to_numpy(),
                        hashes.to_numpy(),
                        _to_padded_matrix(chunk_vectors),
                    ),
                )
                yield [hashes[:1], [buffer.getvalue()]]

    hashed = vectors.select(
        "vec_id", xxhash64("vec_id", "vector").alias("hash"), "vector"
    )
    return materialize_with_cleanup(
        map_batches(hashed, serialize_batches, "number long, pack binary")
    )


def _count_lanes(packed_df: DataFrame, lane_bytes: int, at_least: float) -> int:
    """Return the number of lanes needed, capped at the row count, or 1 for empty input."""
    n_rows, total_bytes = packed_df.agg(count("*"), F.sum(length("pack"))).first()
    return (
        min(n_rows, math.ceil(max(total_bytes / lane_bytes, at_least))) if n_rows else 1
    )


def _unpack_arrays(payload: pa.Scalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(payload.as_py())).values())


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to zero-padded matrix rows, using the smallest signed dtype that fits."""
    lengths = list_lengths(vectors)
    values = vectors.flatten().to_numpy()
    dtype = np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    matrix = np.zeros((len(vectors), lengths.max()), dtype)
    matrix[row_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _search_tiles(
    k: int, exclude_own: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each query's top `k` hits per tile. A tile's query blocks must precede its shards."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, tile_rows in groupby(rows, lambda row: row[0].as_py()):
        blocks, top_hits = [], []
        for _, is_shard, payload in tile_rows:
            if not is_shard.as_py():
                blocks.append(_unpack_arrays(payload))
                top_hits.append([np.empty(0, np.int64)] * 3)
                continue
            shard = ImpactIndex(*_unpack_arrays(payload))
            for i, (ids, _, queries) in enumerate(blocks):
                hits = _search_shard(shard, queries, k, ids if exclude_own else None)
                top_hits[i] = top_k_hits(
                    *map(np.concatenate, zip(top_hits[i], *hits)), k
                )
        for (ids, hashes, _), (query_indices, *hits) in zip(blocks, top_hits):
            yield [ids[query_indices], hashes[query_indices], *hits]


def _search_shard(
    shard: ImpactIndex, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
) -> Iterator[Hits]:
    for chunk in chunk_slices(np.full(len(queries), len(shard.ids)), _PAIRS_PER_BATCH):
        query_indices, *hits = shard.search(
            queries[chunk], k, None if excluded_ids is None else excluded_ids[chunk]
        )
        yield query_indices + chunk.start, *hits
