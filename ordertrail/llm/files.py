"""Binary file I/O for Spark tasks, on storage shared by all executors."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from ordertrail.filesystem import Folder


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a job's output folder and return its full path. An existing folder must be empty."""
    folder = Folder(spark, path)
    if folder.last_match("*") is not None:
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create_folder("")
    return folder.path


def task_file_name(extension: str) -> str:
    """Return a file name based on the partition id, so task retries create no duplicate files."""
    return f"part-{TaskContext.get().partitionId():07d}{extension}"


@contextmanager
def open_atomic_writer(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file that is renamed to `name` only on success."""
    filesystem, path = _locate(folder)
    temp_path = f"{path}/.{uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_reader(path: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads."""
    filesystem, path = _locate(path)
    return filesystem.open_input_file(path)


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
