"""Helpers for running vectorized Python over Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertrail.filesystem import Folder
from ordertrail.llm.arrays import (
    chunk_slices,
    list_lengths,
    run_offsets,
    run_start_mask,
)
from ordertrail.session import materialize, scratch_folder

# The columns of a batch, each as an Arrow array, a NumPy array or a list.
Columns = Sequence[pa.Array | np.ndarray | list]

_PACKAGE = __name__.partition(".")[0]
_ARCHIVE = f"{_PACKAGE}.zip"
_DISTRIBUTION_LOCK = Lock()
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHUNK_SIZE = 1 << 19
# Added to each row's size to cap the row count per chunk when rows are very small.
_ROW_OVERHEAD = 256


def encode_utf8(column: str) -> Column:
    """Encode a string column as UTF-8, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def temp_column_name(label: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{label}_{uuid4().hex}"


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[Column | str],
    schema: str,
    chunk_size: int = _CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by running `func` as a scalar Arrow UDF.

    Only `input_cols` leave the JVM. `func` is called per chunk and must return one row per input
    row. Chunk boundaries come from `row_chunks` on the first input column.
    """
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        _release_memory()
        results = [
            _to_record_batch(func(*(column[chunk] for column in columns)), arrow_schema)
            for chunk in row_chunks(columns[0], chunk_size)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    compute_udf = arrow_udf(compute_in_chunks, spark_schema).asNondeterministic()
    result_col = temp_column_name("computed")
    output_cols = {name: col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, compute_udf(*input_cols))
        .withColumns(output_cols)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return a DataFrame with `schema`."""
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, spark_schema)


def row_chunks(column: pa.Array, size: int = _CHUNK_SIZE) -> Iterator[slice]:
    """Split a binary or list column into slices of about `size` total elements, or a single row."""
    if pa.types.is_list(column.type):
        return chunk_slices(list_lengths(column) + _ROW_OVERHEAD, size)
    return chunk_slices(
        pc.binary_length(column).fill_null(0).to_numpy() + _ROW_OVERHEAD, size
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so no group is split, yielding (batch, group offsets).

    This handles many small groups per call, avoiding the per-group overhead of `applyInArrow`.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(run_start_mask(*(rows[key].to_numpy() for key in keys)))[
            :-1
        ]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        pending = [rows[start:] for start in offsets[-1:]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately delete its upstream shuffle files to free disk space."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless explicitly configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _release_memory() -> None:
    """Release unused Arrow memory so workers reused across jobs do not stay at peak usage."""
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to executors and set a small Arrow batch size if none is set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    with _DISTRIBUTION_LOCK:
        if not any(
            path.endswith(f"/{_ARCHIVE}") for path in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, scratch_folder(spark))
            folder.create_file(_ARCHIVE, _zip_package())
            spark.sparkContext.addPyFile(folder.child(_ARCHIVE))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
            archive.writestr(path, source)
    return buffer.getvalue()


def _iter_source_files(entry: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    if entry.is_dir():
        for child in entry.iterdir():
            yield from _iter_source_files(child, f"{path}/{child.name}")
    elif path.endswith(".py"):
        yield path, entry.read_bytes()
