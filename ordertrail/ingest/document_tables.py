"""Load document collections into flat, typed tables using schema inference.

Nested fields are flattened to `parent__child` columns. Each array is exploded into a child table
named `table__column` with one row per element; non-document elements go in the `value` column.
Every row has `_load_id` and `_row_id`; child rows also have `_parent_row_id` and `_list_index`.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    to_variant_object,
    when,
)

from ordertrail.functions.names import quote_identifier, table_name
from ordertrail.ingest.raw import REJECTED_COLUMN
from ordertrail.operators.joins import union_all
from ordertrail.schemas import type_name
from ordertrail.session import (
    materialize,
    run_concurrently,
    scratch_scope,
    create_local_dataframe,
)
from ordertrail.sinks.commits import QUARANTINED
from ordertrail.sinks.namespace import Namespace
from ordertrail.sources import document_types
from ordertrail.sources.collections import (
    KEY,
    find_collections,
    parse_lines,
    read_collections,
)
from ordertrail.sources.document_types import DOCUMENT, LIST, Path

LINEAGE_COLUMNS = ("_load_id", "_row_id", "_parent_row_id", "_list_index")


@scratch_scope()
def load_inferred_documents(
    landing_folder: str, raw: Namespace, load_id: str | None = None
) -> list[str]:
    """Overwrite each collection's table and its child tables, and return the table names.

    The schema is inferred from all documents. Mixed-type columns are widened to string, or to
    double if all values are numeric, so casting drops no values. Name collisions get a numeric
    suffix on the later name. Malformed lines are quarantined, and child tables whose array no
    longer occurs are truncated. Each table is committed atomically; a restart with the same
    `load_id` skips completed tables.
    """
    spark, load_id = raw.spark, load_id or uuid4().hex
    is_valid = col(KEY).isNotNull()
    # Materialize once so that child rows reference the same ids that their parents were assigned.
    parsed_df = materialize(
        parse_lines(read_collections(spark, landing_folder)).select(
            "collection_name",
            when(is_valid, to_variant_object("document")).alias("value"),
            lit(load_id).alias("_load_id"),
            col("line_id").cast("string").alias("_row_id"),
            when(~is_valid, col("doc_json")).alias(REJECTED_COLUMN),
        )
    )
    path_types = document_types.discover_types(parsed_df)
    collections = find_collections(spark, landing_folder)
    used_names, tables = set(map(str.lower, collections)), []
    for collection in collections:
        collection_df = parsed_df.filter(col("collection_name") == collection).drop(
            "collection_name"
        )
        flattened = _flatten_to_tables(
            collection, (collection,), collection_df, path_types, used_names
        )
        tables += [(collection, name, df) for name, df in flattened]

    def write_table(table: tuple[str, str, DataFrame]) -> None:
        collection, name, df = table
        quarantine_by = REJECTED_COLUMN if REJECTED_COLUMN in df.columns else None
        raw.stored(table_name(name)).replace(
            df,
            quarantine_by=quarantine_by,
            load_id=load_id,
            notes={"collection": collection},
        )
        raw.publish(table_name(name))

    run_concurrently(spark, write_table, tables)
    names = [name for _, name, _ in tables]
    for name in set(raw.folder.subfolders()) - set(map(table_name, names)):
        if (
            collection := raw.stored(name).snapshot().notes.get("collection")
        ) in collections:
            write_table((collection, name, raw.stored(name).read().limit(0)))
    return names


def summarize_tables(raw: Namespace, names: Iterable[str]) -> DataFrame:
    """Return the type, row count and null count of each non-lineage column in the given tables."""
    label_ddl = "table_name string, column_name string, stored_type string"
    summaries = [
        create_local_dataframe(
            raw.spark, [], f"{label_ddl}, row_count bigint, null_count bigint"
        )
    ]
    for name in names:
        df = raw.read(table_name(name))
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(column.name).alias("column_name"),
                lit(type_name(column.dataType)).alias("stored_type"),
                F.count("*").alias("row_count"),
                count_if(col(quote_identifier(column.name)).isNull()).alias(
                    "null_count"
                ),
            )
            for column in df.schema
            if column.name not in LINEAGE_COLUMNS
        ]
        if column_stats:
            stats_df = df.agg(array(*column_stats).alias("columns"))
            summaries.append(stats_df.select(inline("columns")))
    return union_all(summaries)


def _flatten_to_tables(
    name: str,
    path: Path,
    df: DataFrame,
    path_types: Mapping[Path, set[str]],
    used_names: set[str],
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the flattened table for the values at `path`, then a child table per nested array."""
    nested_types = {
        key[len(path) :]: types
        for key, types in path_types.items()
        if key[: len(path)] == path
    }
    field_paths = sorted(subpath for subpath in nested_types if None not in subpath)
    used_columns = {*LINEAGE_COLUMNS, REJECTED_COLUMN, QUARANTINED}
    columns = []
    for subpath in field_paths:
        if scalar_types := nested_types[subpath] - {DOCUMENT, LIST}:
            column = document_types.scalar(
                _get_value_at_path(subpath), document_types.common_type(scalar_types)
            )
            columns.append(
                column.alias(_reserve_unique_name(_path_to_name(subpath), used_columns))
            )
    yield name, df.select(*columns, *df.drop("value").columns)

    for subpath in (
        subpath for subpath in field_paths if LIST in nested_types[subpath]
    ):
        exploded = posexplode(
            document_types.array_elements(_get_value_at_path(subpath))
        ).alias("_list_index", "value")
        child_df = df.select(
            "_load_id", col("_row_id").alias("_parent_row_id"), exploded
        )
        child_df = child_df.withColumn(
            "_row_id", concat_ws(".", "_parent_row_id", "_list_index")
        )
        child_name = _reserve_unique_name(
            f"{name}__{_path_to_name(subpath)}", used_names
        )
        yield from _flatten_to_tables(
            child_name, (*path, *subpath, None), child_df, path_types, used_names
        )


def _get_value_at_path(path: Path) -> Column:
    return reduce(
        lambda value, key: document_types.object_fields(value)[key], path, col("value")
    )


def _path_to_name(path: Path) -> str:
    return "__".join(path) or "value"


def _reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Reserve and return a case-insensitively unique name, adding a numeric suffix if needed."""
    candidates = (name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1))
    unique_name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(unique_name.lower())
    return unique_name
