"""Infer CSV column types from a full scan of their values.

Inference runs on unpivoted cells: rows of `dataset_name`, `column_name`, `value` and `counted`.
A cell with `counted` set to false only declares its column, so header-only files still get a schema.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    size,
    when,
)

from ordertrail.functions.csv_fields import null_if_marker, split_fields, unquote
from ordertrail.functions.text import FRACTION, INTEGER, matches, parse_timestamp
from ordertrail.operators.joins import union_all
from ordertrail.session import create_local_dataframe
from ordertrail.sources.csv_files import REJECTED, CsvDataset, Fields

_VALUE_TYPES = ("null", "integer", "decimal", "timestamp", "text")


def read_csv_cells(
    spark: SparkSession, datasets: Mapping[str, CsvDataset]
) -> DataFrame:
    """Read the given CSV datasets and unpivot them to one row per cell."""
    placeholder_cells = {
        (name, column, None, False)
        for name, dataset in datasets.items()
        for column in dataset.columns
    }
    ddl = "dataset_name string, column_name string, value string, counted boolean"

    def unpivot_fields(fields: Fields) -> list[Column]:
        field_map = map_from_arrays(lit(list(fields)), array(*fields.values()))
        return [explode(field_map).alias("column_name", "value")]

    cell_dfs = [
        dataset.select(unpivot_fields)
        .withColumns({"dataset_name": lit(name), "counted": col(REJECTED).isNull()})
        .drop(REJECTED)
        for name, dataset in datasets.items()
    ]
    return union_all([create_local_dataframe(spark, placeholder_cells, ddl), *cell_dfs])


def parse_record_cells(records_df: DataFrame) -> DataFrame:
    """Parse raw records (`dataset_name`, `header_line`, `record_text`) into one row per cell."""
    split_df = records_df.select(
        "dataset_name",
        split_fields(col("header_line")).alias("header"),
        split_fields(nullif("record_text", lit(""))).alias("fields"),
    )
    is_valid_record = col("fields").isNotNull() & (size("fields") <= size("header"))
    exploded_df = split_df.select(
        "*",
        is_valid_record.alias("counted"),
        posexplode("header").alias("position", "name"),
    )
    return exploded_df.select(
        "dataset_name",
        unquote(col("name")).alias("column_name"),
        null_if_marker(unquote(get("fields", "position"))).alias("value"),
        "counted",
    )


def infer_types(cells_df: DataFrame, text_suffix: str = "zip_code_prefix") -> DataFrame:
    """Count each column's values by type and infer the narrowest type that fits them all.

    Columns whose name ends in `text_suffix` remain strings to preserve leading zeros.
    `stored_type` equals `inferred_type`, falling back to string if any value would overflow it.
    """
    value = col("value")
    value_type = (
        when(value.isNull(), "null")
        .when(matches(value, INTEGER), "integer")
        .when(matches(value, INTEGER + FRACTION), "decimal")
        .when(parse_timestamp(value).isNotNull(), "timestamp")
        .otherwise("text")
    )
    numeric_value = when(col("kind").isin("integer", "decimal"), value)
    overflow_checks = {
        "bigint": when(col("kind") == "integer", value.try_cast("long").isNull()),
        "double": F.abs(numeric_value.try_cast("double")) == float("inf"),
    }
    counts_df = (
        cells_df.withColumn("kind", when(col("counted"), value_type))
        .groupBy("dataset_name", "column_name")
        .agg(
            *(
                count_if(col("kind") == name).alias(f"{name}_count")
                for name in _VALUE_TYPES
            ),
            array(
                *(when(bool_or(check), name) for name, check in overflow_checks.items())
            ).alias("too_small"),
        )
    )
    numeric_count = col("integer_count") + col("decimal_count")
    non_null_count = numeric_count + col("timestamp_count") + col("text_count")
    inferred_df = counts_df.withColumn(
        "inferred_type",
        when((non_null_count == 0) | col("column_name").endswith(text_suffix), "string")
        .when(col("integer_count") == non_null_count, "bigint")
        .when(numeric_count == non_null_count, "double")
        .when(col("timestamp_count") == non_null_count, "timestamp")
        .otherwise("string"),
    )
    has_overflow = array_contains("too_small", col("inferred_type"))
    stored_type = when(has_overflow, "string").otherwise(col("inferred_type"))
    return inferred_df.withColumn("stored_type", stored_type).drop("too_small")
