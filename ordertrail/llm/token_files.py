"""Store a corpus as one stream of bit-packed token ids, split into shards written in parallel.

The folder holds the shards and the Parquet table `manifest`, which records each shard's offset in
the stream. The manifest is written last, so its presence marks the output as complete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from ordertrail.filesystem import Folder
from ordertrail.llm.arrays import binary_array, chunk_slices, list_array, list_lengths
from ordertrail.llm.files import (
    create_output_folder,
    open_reader,
    task_file_name,
    open_atomic_writer,
)
from ordertrail.llm.pieces import PieceEncoder
from ordertrail.llm.token_shards import ShardReader, ShardWriter, bits_per_token
from ordertrail.llm.workers import (
    Columns,
    map_batches,
    materialize_with_cleanup,
    encode_utf8,
)

_SHARDS_SCHEMA = "file string, n_documents long, n_tokens long"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: PieceEncoder,
    *,
    end_id: int,
    shards: int | None = None,
    block_ids: int = 1 << 16,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text, append `end_id`, and write the token ids to an empty folder.

    Documents are sorted by integer id in ascending order, nulls first. Ties are broken by a hash
    of the text, and duplicate rows are preserved. A null or empty text produces only `end_id`.
    Other columns are not stored. Writes at most `shards` files, by default one per shuffle
    partition, and none for an empty table.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, path)
    bits = bits_per_token(max(encoder.vocabulary_size, end_id + 1))
    texts = documents.select(
        col(doc_id).cast("long").alias("doc_id"), encode_utf8(text).alias("text")
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    partitioned = texts.repartitionByRange(*([shards] if shards else []), *sort_keys)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    write_partition = partial(
        _write_shard, folder, broadcast_encoder, end_id, bits, block_ids
    )
    shard_stats = materialize_with_cleanup(
        map_batches(
            partitioned.sortWithinPartitions(*sort_keys),
            write_partition,
            _SHARDS_SCHEMA,
        )
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file"))
    shard_stats.withColumn("start", cumulative_tokens - col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, path: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `token_ids`.

    With `as_bytes`, the ids are returned as little-endian 32-bit integers in one binary value,
    which a training data loader can map without conversion. A corrupt block fails the read.
    """
    folder = Folder(spark, path).path
    manifest = _read_manifest(spark, folder)
    numbered = manifest.withColumn(
        "task", row_number().over(Window.orderBy("file")) - 1
    )
    partitioned = numbered.repartitionById(max(1, manifest.count()), "task")
    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    return map_batches(partitioned, partial(_read_shards, folder, as_bytes), schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> np.ndarray:
    """Return the token ids at stream offsets `[start, stop)`, reading only the blocks needed."""
    folder = Folder(spark, path).path
    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    parts = [np.zeros(0, np.int32)]
    for shard in (
        _read_manifest(spark, folder).filter(overlaps).orderBy("start").collect()
    ):
        with open_reader(f"{folder}/{shard.file}") as file:
            parts.append(
                ShardReader(file).read(start - shard.start, stop - shard.start)
            )
    return np.concatenate(parts)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def _write_shard(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    bits: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = task_file_name(".tokens")
    with open_atomic_writer(folder, file_name) as stream:
        writer = ShardWriter(stream, bits, block_ids)
        for batch in chain([first_batch], batches):
            encoded = encoder.value.encode(batch["text"])
            lengths = list_lengths(encoded)
            token_ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            writer.add(batch["doc_id"], token_ids, lengths + 1)
        writer.finish()
    yield [[file_name], [writer.n_documents], [writer.n_tokens]]


def _read_shards(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_reader(f"{folder}/{entry['file']}") as file:
            reader = ShardReader(file)
            for chunk in chunk_slices(np.diff(reader.offsets), _IDS_PER_BATCH):
                offsets = reader.offsets[chunk.start : chunk.stop + 1]
                token_ids, relative_offsets = (
                    reader.read(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                if as_bytes:
                    token_column = binary_array(
                        token_ids.astype("<u4"), 4 * relative_offsets
                    )
                else:
                    token_column = list_array(token_ids, relative_offsets)
                yield [
                    reader.doc_ids[chunk],
                    entry["start"] + offsets[:-1],
                    np.diff(offsets),
                    token_column,
                ]
