"""Readers for a folder of marketplace Parquet tables, each stored at `<table>.parquet`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordertrail.filesystem import Folder
from ordertrail.schemas import TABLES

# A function that reads a table or model by name.
ReadTable = Callable[[str], DataFrame]


@dataclass(frozen=True)
class TableFolder:
    """Reads tables with their declared schemas. Each may be one file or a folder of files."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the path to a table."""
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLES[name]).parquet(self.location(name))

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream that also picks up files added later."""
        Folder(self.spark, self.location(name)).require()
        reader = self.spark.readStream.schema(TABLES[name])
        # Spark streams from a single file only if the path is a glob pattern, hence the braces.
        pattern = self.location(f"{{{name}}}")
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
