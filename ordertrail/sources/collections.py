"""Read and parse document collections exported as JSON Lines.

Readers return one row per line, with the columns `line_id`, `collection_name` and `doc_json`. The
transformations accept these rows from any source, batch or streaming.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_filter,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    struct,
    to_variant_object,
    transform_values,
    when,
)
from pyspark.sql.types import DataType, StructType

from ordertrail.filesystem import Folder, escape_glob
from ordertrail.functions import documents
from ordertrail.operators.joins import union_all
from ordertrail.schemas import DOCUMENT_LINES
from ordertrail.session import create_local_dataframe
from ordertrail.sinks.commits import read_commit
from ordertrail.sources.cursor import Cursor, extract_rows

KEY = "_id"
UPDATED_AT = "updated_at"
POSITION = "_position"

# Field names to include, or a mapping from names to all True (include) or all False (exclude).
# Use dot notation for nested fields.
Projection = Iterable[str] | Mapping[str, bool]

SHIPPING_RULE = {
    "seller_id": documents.plain_text,
    "zip_pattern": documents.regex_pattern,
    "fee_formula": documents.code_text,
    "label_logo": documents.binary,
    "synced_at": documents.epoch_timestamp,
    "carrier": {"ref": documents.object_id, "name": documents.plain_text},
    "tiers": [
        {
            "max_weight_g": documents.parse_integer,
            "fee": documents.decimal_text,
            "valid_from": documents.iso_date,
        }
    ],
}


def find_collections(spark: SparkSession, path: str) -> dict[str, str]:
    """Map the name of each collection at `path` to its folder.

    `path` is a landing zone written by this library, or an export with one subfolder per
    collection, named `<collection>` or `collection_name=<collection>`.
    """
    folder = Folder(spark, path)
    folder.require()
    if landing_commit := read_commit(folder):
        subfolders = landing_commit["collections"]
    else:
        names = folder.subfolders()
        subfolders = {
            unquote(name.removeprefix("collection_name=")): name for name in names
        }
    return {name: folder.child(subfolder) for name, subfolder in subfolders.items()}


def is_csv_landing(spark: SparkSession, path: str) -> bool:
    """Return whether the collections at `path` were landed from CSV, so all values are strings."""
    return read_commit(Folder(spark, path)) is not None


def read_collections(
    spark: SparkSession,
    path: str,
    names: Iterable[str] | None = None,
    *,
    missing_ok: bool = False,
    positions: bool = False,
) -> DataFrame:
    """Read raw lines from the named collections at `path`, defaulting to all collections.

    With `positions`, add a `_position` column that sorts by file name, then by order in the file.
    """
    collection_paths = find_collections(spark, path)
    requested = list(names or collection_paths)
    if not missing_ok and (missing := sorted(set(requested) - set(collection_paths))):
        raise FileNotFoundError(f"{path} has no collection {', '.join(missing)}")
    collection_dfs = [
        spark.read.text(escape_glob(collection_paths[name]), lineSep="\n").select(
            lit(name).alias("collection_name"),
            col("value").alias("doc_json"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
        )
        for name in requested
        if name in collection_paths
    ]
    ddl = "collection_name string, doc_json string, file string, block long"
    lines_df = union_all(collection_dfs or [create_local_dataframe(spark, [], ddl)])
    position_cols = (
        [struct("file", "block", "line_id").alias(POSITION)] if positions else []
    )
    numbered_df = lines_df.withColumn("line_id", monotonically_increasing_id())
    return numbered_df.select(*DOCUMENT_LINES.names, *position_cols)


def stream_collections(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from an export's existing and newly arriving files. `line_id` is always null."""
    Folder(spark, path).require()
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(f"{path}/*", lineSep="\n", recursiveFileLookup=True).select(
        lit(None).cast("long").alias("line_id"),
        regexp_extract("_metadata.file_path", r"([^/=]+)/[^/]+$", 1).alias(
            "collection_name"
        ),
        col("value").alias("doc_json"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the parsed `document` and `_id` columns. `_id` is null for invalid documents."""
    # Wrapping the parse in a generator stops Spark from repeating it in every downstream filter.
    document = explode(array(documents.parse_document(col("doc_json"))))
    parsed_df = lines_df.withColumn("document", document)
    return parsed_df.withColumn(KEY, documents.object_id(col("document")[KEY]))


def field(name: str, data_type: DataType) -> Column:
    """Extract a top-level field from parsed lines as `data_type`, for filters and projections."""
    return documents.extract_typed_field(
        col("document"), col("doc_json"), name, data_type
    ).alias(name)


def declared_fields(schema: StructType) -> list[Column]:
    """Return a typed column for each schema field except `_id`. Failed conversions yield null."""
    return [
        field(column.name, column.dataType) for column in schema if column.name != KEY
    ]


def extract_documents(
    lines_df: DataFrame,
    collections: Iterable[str] | None = None,
    *,
    cursor: Cursor | None = None,
    where: Column | None = None,
    projection: Projection | None = None,
    schema: StructType | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Extract valid documents from the given collections, defaulting to all collections.

    The cursor, filter, ordering and limit apply per collection, as in `extract_rows`, before
    projection. The result has the columns of `parse_lines` plus the cursor field. The projection
    prunes `document`, always keeping the key, while `doc_json` retains the raw source line.
    A `schema` overrides the projection and replaces those two columns with typed columns.
    """
    projected_document = _apply_projection(col("document"), projection)
    if collections:
        lines_df = lines_df.filter(col("collection_name").isin(*collections))
    valid_df = parse_lines(lines_df).filter(col(KEY).isNotNull())
    if cursor is not None and cursor.field != KEY:
        valid_df = valid_df.withColumn(cursor.field, _cursor_value(cursor))
    extracted_df = extract_rows(
        valid_df,
        cursor,
        where=where,
        limit=limit,
        key=(KEY, "line_id"),
        per=("collection_name",),
    )
    if schema is None:
        return extracted_df.withColumn("document", projected_document)
    replaced_cols = {"doc_json", "document", *schema.names} - {KEY}
    passthrough_cols = [
        name for name in extracted_df.columns if name not in replaced_cols
    ]
    return extracted_df.select(*passthrough_cols, *declared_fields(schema))


def normalize_documents(
    parsed_df: DataFrame, shape: Mapping[str, documents.Shape]
) -> DataFrame:
    """Replace `document` and `doc_json` with one normalized column per field in `shape`."""
    document = col("document")
    fields = {
        name: documents.normalize(document[name], spec) for name, spec in shape.items()
    }
    return parsed_df.withColumns(fields).drop("doc_json", "document")


def shipping_rule_tiers(lines_df: DataFrame) -> DataFrame:
    """Flatten shipping rules to one row per fee tier. A rule with no tiers yields one row."""
    rules_df = normalize_documents(
        extract_documents(lines_df, ["shipping_rules"]), SHIPPING_RULE
    )
    return rules_df.select(
        "*", posexplode_outer("tiers").alias("tier_index", "tier")
    ).select(
        "line_id",
        "tier_index",
        col(KEY).alias("doc_id"),
        "seller_id",
        "zip_pattern",
        "fee_formula",
        F.hex("label_logo").alias("label_logo_hex"),
        "synced_at",
        col("carrier.ref").alias("carrier_ref"),
        "tier.*",
    )


def _cursor_value(cursor: Cursor) -> Column:
    # The document store only compares values of the same type, so a timestamp cursor skips
    # timestamps stored as strings.
    if cursor.data_type.typeName() == "timestamp_ntz":
        return documents.iso_date(col("document")[cursor.field])
    return field(cursor.field, cursor.data_type)


def select_field_names(
    names: Sequence[str], projection: Projection | None
) -> list[str]:
    """Filter top-level field names to those included by the projection."""
    paths, include = _parse_projection(projection)
    return [name for name in names if (name in paths) == include]


def _parse_projection(projection: Projection | None) -> tuple[set[str], bool]:
    """Return the projection's paths and whether to include them. The key is always included."""
    if projection is None:
        return set(), False
    field_flags = (
        projection
        if isinstance(projection, Mapping)
        else dict.fromkeys(projection, True)
    )
    included = [name for name, include in field_flags.items() if include]
    excluded = [name for name, include in field_flags.items() if not include]
    if set(included) - {KEY} and set(excluded) - {KEY}:
        raise ValueError(
            f"A projection cannot both include {included} and exclude {excluded}"
        )
    if excluded and not set(included) - {KEY}:
        return set(excluded) - {KEY}, False
    return {KEY, *included}, True


def _apply_projection(document: Column, projection: Projection | None) -> Column:
    return (
        document
        if projection is None
        else _select_paths(document, *_parse_projection(projection))
    )


def _select_paths(fields: Column, paths: set[str], include: bool) -> Column:
    """Filter a field map to the given dotted paths, or drop those paths if `include` is False."""
    nested_paths = defaultdict(set)
    for parent, _, subpath in (path.partition(".") for path in sorted(paths)):
        if parent not in paths:
            nested_paths[parent].add(subpath)

    def project_nested(name: Column, value: Column) -> Column:
        members = value.try_cast("map<string, variant>")
        branches = [
            when(
                name == parent,
                to_variant_object(_select_paths(members, subpaths, include)),
            )
            for parent, subpaths in nested_paths.items()
        ]
        return coalesce(*branches, value)

    field_names = sorted(paths | nested_paths.keys() if include else paths)
    filtered_fields = map_filter(
        fields, lambda name, _: name.isin(field_names) == include
    )
    return (
        transform_values(filtered_fields, project_nested)
        if nested_paths
        else filtered_fields
    )
