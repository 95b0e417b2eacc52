"""Spark session helpers and shared scratch storage for intermediate results."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertrail.filesystem import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

_DEFAULT_SETTINGS = {
    "spark.app.name": "ordertrail",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that adds a shuffle, as it may in ad-hoc SQL.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Listing monthly partitions is faster on the driver than in a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Keep the last value of a duplicate JSON key instead of treating the line as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A build or micro-batch generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building wide plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    conf = SparkConf().setAll(list({**_DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Copy the settings to a new session, for jobs that change them or use an `Observation`.

    In Spark 4.1, a session that has used an `Observation` can no longer be serialized, nor can
    any MLlib model fitted in that session.
    """
    cloned = spark.newSession()
    for name, value in spark.conf.getAll.items() - cloned.conf.getAll.items():
        cloned.conf.set(name, value)
    return cloned


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder under `spark.checkpoint.dir` that is deleted when the application ends.

    The folder must be accessible to all executors, so a missing setting falls back to a local
    temporary folder only in local mode.
    """
    return _scratch_root(spark).create_temporary_folder("ordertrail")


def _scratch_root(spark: SparkSession) -> Folder:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordertrail-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized within the block or decorated function on exit.

    This covers tasks started by `run_concurrently`, but not other threads.
    """
    with ExitStack() as stack:
        token = _SCOPE.set(stack)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. The data is kept until the application or `scratch_scope` ends.
    """
    spark = rows.sparkSession
    folder = _create_scoped_folder(rows.sparkSession)
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize_parts(
    rows: DataFrame, partition_expr: Column, num_partitions: int
) -> list[DataFrame]:
    """Materialize `rows` into a few partitions in one pass and return a DataFrame for each.

    `partition_expr` gives each row's zero-based partition index. See `materialize`.
    """
    spark = rows.sparkSession
    folder = Folder(spark, f"{_create_scoped_folder(spark)}/rows")
    # Allow one concurrent file writer per partition so tasks can skip sorting their rows.
    with _override_setting(spark, _OPEN_FILES_SETTING, num_partitions + 1):
        rows.withColumn("_part", partition_expr).write.partitionBy("_part").parquet(
            folder.path
        )
    partition_dirs = [f"_part={index}" for index in range(num_partitions)]
    for name in partition_dirs:
        folder.create_folder(name)
    return [
        spark.read.schema(rows.schema).parquet(folder.child(name))
        for name in partition_dirs
    ]


def _create_scoped_folder(spark: SparkSession) -> str:
    if (scope := _SCOPE.get()) is None:
        return scratch_folder(spark)
    return scope.enter_context(_scratch_root(spark).temporary_folder("ordertrail"))


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from local tuples without Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply `func` to independent items in a thread pool so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
