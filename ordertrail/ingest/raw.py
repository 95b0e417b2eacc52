"""Load document collections into typed raw tables.

Every raw table has the same layout regardless of write mode: the columns of its schema, the
document's `_id` and `updated_at`, and the lineage columns `_row_hash`, `_row_id`, `_load_id` and
`_load_number`. Successive loads can therefore use different modes.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from ordertrail.functions import documents
from ordertrail.functions.csv_fields import convert_field
from ordertrail.incremental.documents import filter_new_versions
from ordertrail.incremental.loads import read_cursor
from ordertrail.operators.joins import union_all
from ordertrail.operators.ranking import number_rows
from ordertrail.operators.versions import get_latest_versions
from ordertrail.schemas import SOURCE_TABLES
from ordertrail.session import (
    materialize,
    materialize_parts,
    run_concurrently,
    scratch_scope,
    create_local_dataframe,
)
from ordertrail.sinks.namespace import Namespace
from ordertrail.sinks.table import Table
from ordertrail.sources.collections import (
    KEY,
    POSITION,
    UPDATED_AT,
    Projection,
    field,
    find_collections,
    is_csv_landing,
    parse_lines,
    select_field_names,
    read_collections,
)
from ordertrail.sources.cursor import Cursor

REJECTED_COLUMN = "rejected_line"


@dataclass(frozen=True)
class LoadOptions:
    """Options that control which documents are loaded and how they are written to the table.

    'replace' and 'append' keep all duplicates and versions. 'merge' upserts the load's latest line
    for each `_id`, replacing all stored rows with that key. Latest means the greatest `updated_at`
    or cursor value, with nulls ordered first and ties going to the last line.

    With a `cursor`, the table stores a high-water mark. The first load reads everything; later
    loads read lines at or above the mark, plus those with a null cursor value. Of these, only
    versions not already stored are written, and a merge never overwrites a newer version with an
    older one. Late-arriving lines below the mark are skipped.

    `where` filters on the typed columns. Fields excluded by `projection` are stored as null.
    `limit` selects the oldest rows, ordered by version and then `_id`; with a cursor, the next
    load resumes from there.
    """

    mode: Literal["replace", "append", "merge"] = "replace"
    cursor: Cursor | None = None
    where: Column | None = None
    projection: Projection | None = None
    limit: int | None = None

    def __post_init__(self):
        if self.mode not in ("replace", "append", "merge"):
            raise ValueError(
                f"The mode is 'replace', 'append' or 'merge', not {self.mode!r}"
            )
        if self.cursor and (
            self.mode == "replace" or self.cursor.direction != "forward"
        ):
            raise ValueError(
                "A stored cursor moves forward, and goes with 'append' or 'merge'"
            )

    @property
    def version(self) -> str:
        """The column that orders the versions of a document."""
        return self.cursor.field if self.cursor else UPDATED_AT


# Incremental upsert that keeps only the latest version of each document.
SYNC_OPTIONS = LoadOptions("merge", Cursor(UPDATED_AT))


@scratch_scope()
def load_raw_tables(
    landing: str | DataFrame,
    raw: Namespace,
    options: LoadOptions = LoadOptions(),
    *,
    collections: Iterable[str] | None = None,
    schemas: Mapping[str, StructType] = SOURCE_TABLES,
    load_id: str | None = None,
) -> list[str]:
    """Load collections into raw tables of the same name, publish them, and return their names.

    `landing` is a folder of collections or a DataFrame of their lines. By default, every available
    collection with a schema is loaded. One listed in `collections` but missing is treated as empty.
    A restart with the same `load_id` skips completed tables. A cursor-based load scans a DataFrame
    of mixed collections once for all tables.
    """
    spark, load_id = raw.spark, load_id or uuid4().hex
    is_folder = not isinstance(landing, DataFrame)
    available = find_collections(spark, landing) if is_folder else schemas
    names = list(collections or (name for name in available if name in schemas))
    if unknown := sorted(set(names) - set(schemas)):
        raise ValueError(f"There is no schema for {', '.join(unknown)}")
    if any(options.version not in (UPDATED_AT, *schemas[name].names) for name in names):
        raise ValueError(
            f"The cursor's field {options.version} is not stored in every table"
        )
    extract_field = (
        _extract_csv_field if is_folder and is_csv_landing(spark, landing) else field
    )

    parsed_dfs = {}
    if options.cursor and not is_folder:
        pending = [
            name for name in names if load_id not in raw.stored(name).snapshot().loads
        ]
        parsed_dfs = _parse_collections(
            landing, raw, {name: schemas[name] for name in pending}, options
        )

    def read_typed_rows(name: str) -> DataFrame:
        if name in parsed_dfs:
            return parsed_dfs[name]
        if is_folder:
            lines_df = read_collections(
                spark, landing, [name], missing_ok=True, positions=True
            )
        else:
            collection_df = landing.filter(col("collection_name") == name)
            lines_df = collection_df.withColumn(POSITION, col("line_id"))
        return _parse_lines(lines_df, schemas[name], options.projection, extract_field)

    def load_table(name: str) -> None:
        rows = read_typed_rows(name).withColumn("_row_hash", _row_hash(schemas[name]))
        _load_rows(
            rows, raw.stored(name), options, load_id, materialized=name in parsed_dfs
        )
        raw.publish(name)

    run_concurrently(spark, load_table, names)
    return names


def load_report(
    raw: Namespace,
    names: Iterable[str],
    schemas: Mapping[str, StructType] = SOURCE_TABLES,
) -> DataFrame:
    """Return the row, rejected line and null counts for each stored table and column."""
    counts_ddl = "row_count bigint, rejected_count bigint, null_count bigint"
    reports = [
        create_local_dataframe(
            raw.spark, [], f"table_name string, column_name string, {counts_ddl}"
        )
    ]
    for name in names:
        table, columns = raw.stored(name), schemas[name].names
        combined_df = table.read().unionByName(
            table.read_quarantine(), allowMissingColumns=True
        )
        is_valid = col(REJECTED_COLUMN).isNull()
        counts_df = combined_df.agg(
            lit(name).alias("table_name"),
            count_if(is_valid).alias("row_count"),
            count(REJECTED_COLUMN).alias("rejected_count"),
            *(
                count_if(is_valid & col(column).isNull()).alias(column)
                for column in columns
            ),
        )
        id_columns = ["table_name", "row_count", "rejected_count"]
        reports.append(
            counts_df.unpivot(id_columns, columns, "column_name", "null_count")
        )
    return union_all(reports)


def sync_report(raw: Namespace, names: Iterable[str]) -> DataFrame:
    """Return each table's cursor and its last incremental load's loaded and rejected counts."""
    metadata = {name: raw.stored(name).snapshot().notes for name in names}
    rows = [
        (name, *map(notes.get, ("cursor", "loaded", "rejected")))
        for name, notes in metadata.items()
    ]
    ddl = "table_name string, cursor string, loaded_count bigint, rejected_count bigint"
    return create_local_dataframe(raw.spark, rows, ddl)


def _extract_csv_field(name: str, data_type: DataType) -> Column:
    return convert_field(documents.plain_text(col("document")[name]), data_type).alias(
        name
    )


def _field_names(schema: StructType) -> list[str]:
    return [name for name in schema.names if name not in (KEY, UPDATED_AT)]


def _parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    projection: Projection | None,
    extract_field: Callable[[str, DataType], Column],
    *extra_columns: Column,
) -> DataFrame:
    """Parse each line into a typed row. Invalid lines keep their raw text in `rejected_line`."""
    names = _field_names(schema)
    projected = select_field_names(names, projection)

    def build_column(name: str) -> Column:
        data_type = schema[name].dataType
        return (
            extract_field(name, data_type)
            if name in projected
            else lit(None).cast(data_type).alias(name)
        )

    return parse_lines(lines_df).select(
        *map(build_column, names),
        KEY,
        documents.iso_date(col("document")[UPDATED_AT]).alias(UPDATED_AT),
        col("line_id").alias("_row_id"),
        POSITION,
        when(col(KEY).isNull(), col("doc_json")).alias(REJECTED_COLUMN),
        *extra_columns,
    )


def _row_hash(schema: StructType) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    inputs = [
        expr for name in _field_names(schema) for expr in (col(name), isnull(name))
    ]
    return xxhash64(KEY, *inputs)


def _parse_collections(
    lines_df: DataFrame,
    raw: Namespace,
    schemas: Mapping[str, StructType],
    options: LoadOptions,
) -> dict[str, DataFrame]:
    """Parse and materialize each collection's rows from its stored cursor onward in a single scan.

    Returns an empty dict if the scan cannot be shared: there are fewer than two collections, or
    their schemas conflict on a column.
    """
    columns = dict.fromkeys(
        (f.name, f.dataType) for schema in schemas.values() for f in schema
    )
    if len(schemas) < 2 or len({name.lower() for name, _ in columns}) < len(columns):
        return {}
    collection = col("collection_name")
    names = list(schemas)
    lines_df = lines_df.filter(collection.isin(names)).withColumn(
        POSITION, col("line_id")
    )
    merged_schema = StructType([StructField(*column) for column in columns])
    table_index = (array_position(lit(names), collection) - 1).alias("_table")
    parsed_df = _parse_lines(
        lines_df, merged_schema, options.projection, field, table_index
    )
    cursor_values = (
        read_cursor(raw.stored(name), options.cursor).last_value for name in names
    )
    lower_bounds = array(
        *(lit(None) if v is None else options.cursor.literal(v) for v in cursor_values)
    )
    # Use one comparison for all tables, as a filter re-parses the version at every reference to it.
    is_before_cursor = (col(options.version) < get(lower_bounds, "_table")).eqNullSafe(
        True
    )
    incremental_df = parsed_df.filter(
        ~is_before_cursor | col(REJECTED_COLUMN).isNotNull()
    )
    common_columns = KEY, UPDATED_AT, "_row_id", POSITION, REJECTED_COLUMN
    return {
        name: df.select(*_field_names(schemas[name]), *common_columns)
        for name, df in zip(
            names, materialize_parts(incremental_df, col("_table"), len(names))
        )
    }


@scratch_scope()
def _load_rows(
    rows: DataFrame,
    target: Table,
    options: LoadOptions,
    load_id: str,
    materialized: bool,
) -> None:
    """Write one load, committing its rows, quarantined lines and cursor atomically."""
    snapshot = target.snapshot()
    if load_id in snapshot.loads:
        return
    last_load_number = (
        0 if options.mode == "replace" else snapshot.notes.get("load_number", 0)
    )
    notes = {"load_number": last_load_number + 1}
    is_rejected = col(REJECTED_COLUMN).isNotNull()
    version = col(options.version)
    if options.where is not None:
        rows = rows.filter(is_rejected | options.where)
    if options.cursor:
        options = replace(options, cursor=read_cursor(target, options.cursor))
        rows = rows.filter(is_rejected | version.isNull() | options.cursor.window())
    if options.cursor or options.limit or options.mode == "merge":
        # Materialize to parse only once and let Spark see the load's size relative to the table.
        rows = rows if materialized else materialize(rows)
        rejected_df = rows.filter(is_rejected)
        if options.cursor and snapshot.quarantine:
            rejected_df = rejected_df.join(
                target.read_quarantine(), REJECTED_COLUMN, "left_anti"
            )
        selected_df = _select_rows_to_write(
            rows.filter(~is_rejected), target, options
        ).select(*rows.columns)
        rows = selected_df.unionByName(rejected_df)
    if options.cursor:
        rows = materialize(rows)
        high_water_mark = F.max(when(~is_rejected, version)).cast("string")
        metrics = {
            "cursor": high_water_mark,
            "loaded": count_if(~is_rejected),
            "rejected": count_if(is_rejected),
        }
        metric_values = zip(metrics, rows.agg(*metrics.values()).first(), strict=True)
        notes |= {name: value for name, value in metric_values if value is not None}
    if notes.get("loaded") != 0:
        notes["changed_in"] = snapshot.version + 1

    lineage = {"_load_id": lit(load_id), "_load_number": lit(notes["load_number"])}
    upsert = partial(target.upsert, key=[KEY])
    write = {"replace": target.replace, "append": target.append, "merge": upsert}[
        options.mode
    ]
    output_df = rows.drop(POSITION).withColumns(lineage)
    write(output_df, quarantine_by=REJECTED_COLUMN, load_id=load_id, notes=notes)


def _select_rows_to_write(
    rows: DataFrame, target: Table, options: LoadOptions
) -> DataFrame:
    """Deduplicate valid rows, skip stored versions and apply the limit, as the options require."""
    is_merge = options.mode == "merge"
    version = options.version
    if is_merge:
        rows = get_latest_versions(rows, [KEY], [version, POSITION])
    elif options.cursor:
        rows = get_latest_versions(rows, [KEY, version], [POSITION])
    if options.cursor and target.exists():
        rows = filter_new_versions(rows, target, version, supersede=is_merge)
    if options.limit:
        rows = number_rows(rows, [], [version, KEY, POSITION], abs(options.limit))
    return rows
