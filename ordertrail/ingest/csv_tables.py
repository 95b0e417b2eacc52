"""Load CSV files directly into typed tables, for datasets that do not need a landing layer."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, length, lit, struct
from pyspark.sql.types import StructField, StructType

from ordertrail.functions.names import quote_identifier, table_name
from ordertrail.operators.joins import union_all
from ordertrail.schemas import (
    INFERRED_TYPES,
    DOUBLE,
    STRING,
    TIMESTAMP,
    LONG,
    type_name,
)
from ordertrail.session import run_concurrently, create_local_dataframe
from ordertrail.sinks.namespace import Namespace
from ordertrail.sinks.table import Table
from ordertrail.sources.csv_files import REJECTED, CsvDataset
from ordertrail.sources.csv_types import read_csv_cells, infer_types

_SUMMARY = (
    "dataset_name string, column_name string, stored_type string, row_count bigint,"
    " null_count bigint, number_sum double, text_length bigint, latest_time timestamp_ntz"
)


def load_csv_table(
    csv_folder: str, schema: StructType, target: Table, pattern: str = "*"
) -> DataFrame:
    """Overwrite `target` with records from the matching CSV files and return its contents.

    Records with too many fields are quarantined.
    """
    dataset = CsvDataset.find(target.spark, csv_folder, pattern)
    target.replace(dataset.typed(schema), quarantine_by=REJECTED)
    return target.read()


def load_inferred_csv(
    csv_folder: str, target: Namespace, load_id: str | None = None
) -> list[str]:
    """Overwrite one table per CSV dataset using an inferred schema, and return the dataset names.

    Each schema is the union of the dataset's headers, with every column in the narrowest type that
    holds all its values without loss. Records with too many fields are quarantined. Each table is
    replaced atomically, and a retry with the same `load_id` skips tables already loaded.
    """
    spark = target.spark
    datasets = CsvDataset.discover(spark, csv_folder)
    inferred = infer_types(read_csv_cells(spark, datasets)).collect()
    types = {(row.dataset_name, row.column_name): row.stored_type for row in inferred}

    def load_dataset(name: str) -> None:
        dataset = datasets[name]
        fields = [
            StructField(col, INFERRED_TYPES[types[name, col]])
            for col in dataset.columns
        ]
        df = dataset.typed(StructType(fields))
        target.replace_table(
            table_name(name), df, quarantine_by=REJECTED, load_id=load_id
        )

    dataset_names = [name for name, dataset in datasets.items() if dataset.columns]
    run_concurrently(spark, load_dataset, dataset_names)
    return dataset_names


def summarize_datasets(target: Namespace, dataset_names: Iterable[str]) -> DataFrame:
    """Profile each column of the stored datasets: type, row count, null count and control total."""
    summaries = [create_local_dataframe(target.spark, [], _SUMMARY)]
    for name in dataset_names:
        df = target.read(table_name(name))
        stats = df.agg(array(*map(_column_summary, df.schema)).alias("columns"))
        summaries.append(
            stats.select(lit(name).alias("dataset_name"), inline("columns"))
        )
    return union_all(summaries)


def _column_summary(column: StructField) -> Column:
    value = F.col(quote_identifier(column.name))
    dtype = column.dataType
    null_lit = lit(None)
    sum_by_type = {LONG: F.sum(value.cast("decimal(38, 0)")), DOUBLE: F.sum(value)}
    return struct(
        lit(column.name).alias("column_name"),
        lit(type_name(dtype)).alias("stored_type"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        sum_by_type.get(dtype, null_lit).cast(DOUBLE).alias("number_sum"),
        (F.sum(length(value)) if dtype == STRING else null_lit)
        .cast(LONG)
        .alias("text_length"),
        (F.max(value) if dtype == TIMESTAMP else null_lit)
        .cast(TIMESTAMP)
        .alias("latest_time"),
    )
