"""Read CSV files containing free text, resolving columns by header name.

Files in a dataset may differ in column order and count. Spark applies a schema by position, so
files are grouped by header and each group is scanned with its own schema.

Quoted fields may contain line breaks, so files are not splittable and Spark reads each in a single
task. Large deliveries should therefore be split across many files.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ordertrail.filesystem import Folder, escape_glob
from ordertrail.functions.csv_fields import convert_field, null_if_marker, split_fields
from ordertrail.operators.joins import union_all
from ordertrail.session import clone_session

REJECTED = "rejected_record"

# A record's string values, keyed by header name.
Fields = Mapping[str, Column]

_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1p",
    "spark.sql.files.openCostInBytes": "1p",
    # Adaptive query execution prunes stages that return no rows, losing their observed metrics.
    "spark.sql.adaptive.enabled": "false",
}
# Captures the dataset name: `sellers.csv` and `sellers-2.csv.gz` both belong to `sellers`.
_FILE_NAME_PATTERN = re.compile(r"(.+?)(?:-\d[^.]*)?\.csv(?:\.\w+)?")

_DIALECT = {
    "escape": '"',
    # With the default value (NUL), the parser drops NUL characters from the text.
    "charToEscapeQuoteEscaping": "\ufffe",
    # Captures records with too few or too many fields, but only if all columns are parsed.
    "columnNameOfCorruptRecord": "misfit",
    "columnPruning": "false",
}


@dataclass(frozen=True)
class CsvDataset:
    """The CSV files of one dataset, grouped by header."""

    spark: SparkSession
    files: Mapping[tuple[str, ...], Sequence[str]]

    @classmethod
    def find(cls, spark: SparkSession, path: str, pattern: str = "*") -> Self:
        """Build a dataset from files under `path` that match a glob, reading only their headers."""
        folder = Folder(spark, path)
        folder.require()
        return cls._of(spark, folder, folder.files(pattern))

    @classmethod
    def discover(cls, spark: SparkSession, path: str) -> dict[str, Self]:
        """Return all datasets under `path`, keyed by name.

        The dataset name comes from the file name, without any numeric suffix. Files up to two
        levels deep in a `<dataset>` or `dataset_name=<dataset>` folder belong to that dataset.
        """
        folder = Folder(spark, path)
        files_by_dataset = defaultdict(list)
        folder.require()
        for match in filter(None, map(_FILE_NAME_PATTERN.fullmatch, folder.files())):
            files_by_dataset[match[1]].append(match[0])
        for name in folder.files("[!_.]*/{*,[!_.]*/*}"):
            files_by_dataset[
                unquote(name.partition("/")[0].removeprefix("dataset_name="))
            ].append(name)
        return {
            dataset: cls._of(spark, folder, files)
            for dataset, files in files_by_dataset.items()
        }

    @classmethod
    def _of(
        cls, spark: SparkSession, folder: Folder, file_names: Sequence[str]
    ) -> Self:
        if not file_names:
            return cls(spark, {})
        # A dataset counts as delivered even if all its files are empty.
        files_by_header = {(): []}
        for path, line in _read_first_lines(
            spark, list(map(folder.child, file_names))
        ).items():
            header = next(csv.reader([line.removeprefix("\ufeff")]))
            files_by_header.setdefault(tuple(header), []).append(escape_glob(path))
        return cls(spark, files_by_header)

    @property
    def columns(self) -> list[str]:
        """The distinct column names across all headers, in order of first appearance."""
        return list(dict.fromkeys(name for header in self.files for name in header))

    def select(self, columns: Callable[[Fields], Sequence[Column]]) -> DataFrame:
        """Select the expressions `columns` builds from each record, plus `rejected_record`.

        Missing-value markers become null, and short records are padded with nulls. Records with
        more fields than the header are malformed; `rejected_record` holds their raw text and is
        null for all other records.
        """
        dfs = [self._scan(header, columns) for header in self.files if header]
        if not dfs:
            return self.spark.range(0).select(
                *columns({}), _null_string().alias(REJECTED)
            )
        return union_all(dfs)

    def typed(self, schema: StructType) -> DataFrame:
        """Like `select`, but convert the fields to a declared schema.

        Extra columns are ignored; missing columns and failed conversions yield null.
        """

        def convert_fields(fields: Fields) -> list[Column]:
            return [
                convert_field(
                    fields.get(name, _null_string()), schema[name].dataType
                ).alias(name)
                for name in schema.names
            ]

        return self.select(convert_fields)

    def _scan(
        self, header: tuple[str, ...], columns: Callable[[Fields], Sequence[Column]]
    ) -> DataFrame:
        column_names = _column_names(header)
        schema = ", ".join(f"`{name}` string" for name in (*column_names, "misfit"))
        reader = self.spark.read.options(**_DIALECT)
        raw_df = reader.csv(
            list(self.files[header]), schema, header=True, multiLine=True
        )

        fields = {
            name: null_if_marker(col(column_names[header.index(name)]))
            for name in header
        }
        has_extra_fields = size(split_fields(col("misfit"))) > len(header)
        rejected_record = when(has_extra_fields, btrim("misfit", lit("\r\n")))
        return raw_df.select(*columns(fields), rejected_record.alias(REJECTED))


def _read_first_lines(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Return the first non-empty line of each file that has one, keyed by path.

    Each file is read in its own task. `limit(1)` stops every task at its first line, and an
    `Observation` upstream of the limit collects those lines.
    """
    session = clone_session(spark)
    for name, value in _TASK_PER_FILE_SETTINGS.items():
        session.conf.set(name, value)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    lines_df = session.read.text(list(map(escape_glob, paths))).filter("value != ''")
    numbered_df = lines_df.select(
        "_metadata.file_path", monotonically_increasing_id(), "value"
    )
    observation = Observation()
    observed_df = numbered_df.observe(
        observation, collect_list(struct("*")).alias("lines")
    )
    observed_df.limit(1).write.save(format="noop", mode="overwrite")
    first_lines = {}
    for path, _, line in sorted(observation.get["lines"]):
        first_lines.setdefault(unquote(path), line)
    return first_lines


def _column_names(header: Sequence[str]) -> Sequence[str]:
    """Return the header names if Spark can use them, or positional names otherwise.

    Reusing the header names avoids a header mismatch warning for every file.
    """
    valid_names = {
        name.lower() for name in header if re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
    }
    if len(valid_names - {"misfit"}) == len(header):
        return header
    return [f"field_{index}" for index in range(len(header))]


def _null_string() -> Column:
    return lit(None).cast("string")
