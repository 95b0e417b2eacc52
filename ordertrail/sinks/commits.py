"""Versioned commit log for publishing data atomically.

A job writes its rows to a new folder and then adds a commit record that points to it. Readers use
the latest commit, so they never see partial writes, and an interrupted job leaves the previous
version intact. Nothing is overwritten.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertrail.filesystem import Folder
from ordertrail.functions.names import quote_literal

QUARANTINED = "quarantined"


def _parquet_codec(df: DataFrame) -> str:
    """Return the configured codec or zstd, since Spark's default compresses string IDs poorly."""
    return df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_data(
    folder: Folder,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> str:
    """Write `df` to a new, uncommitted subfolder and return its relative path."""
    data_path = folder.new_name("data")
    options = {"compression": _parquet_codec(df)} if file_format == "parquet" else {}
    writer = df.write.options(**options)
    writer.save(
        folder.child(data_path), file_format, partitionBy=list(partition_by) or None
    )
    return data_path


def write_with_quarantine(
    folder: Folder,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> tuple[str, str]:
    """Like `write_data`, but partition by `quarantined` and return (valid, quarantine) paths."""
    data_path = write_data(folder, df, [QUARANTINED, *partition_by], file_format)
    partition_paths = (
        f"{data_path}/{QUARANTINED}=false",
        f"{data_path}/{QUARANTINED}=true",
    )
    for path in partition_paths:
        folder.create_folder(path)
    return partition_paths


def write_bucketed(
    folder: Folder, df: DataFrame, key: Sequence[str], num_buckets: int
) -> str:
    """Like `write_data`, but bucket and sort by `key`, writing one file per bucket."""
    data_path = folder.new_name("data")
    writer = (
        df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key).sortBy(*key)
    )
    writer = writer.option("compression", _parquet_codec(df))
    with _temporary_table_name(df.sparkSession) as table:
        writer.saveAsTable(table, "parquet", path=folder.child(data_path))
    return data_path


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read data written by `write_bucketed`. A join on `key` does not shuffle these rows."""
    with _temporary_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS LOCATION {quote_literal(path)}"
        )
        return spark.table(table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as Spark keeps bucket metadata only in its catalog."""
    table = f"ordertrail_buckets_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def read_commit(folder: Folder, version: int | None = None) -> dict | None:
    """Return the commit record for `version` (default: latest), or None if there are no commits."""
    version = _find_latest_version(folder) if version is None else version
    return json.loads(folder.read_file(_commit_path(version))) if version else None


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search.

    Versions are contiguous, so there is no need to list every commit.
    """
    upper_bound = 1
    while folder.has(_commit_path(upper_bound)):
        upper_bound *= 2

    def is_missing(version: int) -> bool:
        return not folder.has(_commit_path(version))

    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def write_commit(folder: Folder, record: dict) -> None:
    """Commit `record["version"]`. Raises FileExistsError if another writer already committed it."""
    folder.create_file(_commit_path(record["version"]), json.dumps(record))


def _commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"
