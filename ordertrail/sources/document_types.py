"""Discovering the fields of documents, at any depth, and the types of all their values."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    expr,
    inline,
    lit,
    lower,
    map_entries,
    map_keys,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)

from ordertrail.functions import documents
from ordertrail.functions.names import quote_literal
from ordertrail.functions.text import parse_timestamp
from ordertrail.session import materialize

# The way to a value: its collection, then field names, with None for "each element of the list".
Path = tuple[str | None, ...]

DOCUMENT, LIST = "document", "list"

# The type of the single value for which each wrapper stands.
_WRAPPER_TYPES = {
    "$numberLong": "bigint",
    "$numberDouble": "double",
    "$date": "timestamp",
    "$timestamp": "timestamp",
    "$binary": "binary",
    "$oid": "string",
    "$numberDecimal": "string",
    "$code": "string",
    "$regularExpression": "string",
}
# Where the wrappers keep the text of their value.
_WRAPPER_TEXT_PATHS = (
    "$oid",
    "$numberDecimal",
    "$numberLong",
    "$numberDouble",
    "$date",
    "$code",
    "$regularExpression.pattern",
    "$binary.base64",
)


def object_fields(value: Column) -> Column:
    """The fields of a variant that is a JSON object, and null for any other."""
    return value.try_cast("map<string, variant>")


def array_elements(value: Column) -> Column:
    """The elements of a variant that is a list, and null for any other."""
    return value.try_cast("array<variant>")


def infer_value_type(value: Column) -> Column:
    """A variant's type by name, or 'document' or 'list'; null if it stands for a missing value.

    A wrapper whose content is not of its type counts as text, so that the content is not lost.
    """
    shape = schema_of_variant(value)
    wrapped = _wrapper_type(value)
    fits = [
        when((wrapped == kind) & _cast_variant(value, kind).isNotNull(), kind)
        for kind in ("bigint", "double", "timestamp", "binary")
    ]
    time_or_text = when(parse_timestamp(value.cast("string")).isNotNull(), "timestamp")
    return (
        when(shape == "STRING", time_or_text.otherwise("string"))
        .when(shape.isin("BIGINT", "BOOLEAN"), lower(shape))
        .when(shape.rlike("^(DECIMAL|DOUBLE)"), "double")
        .when(shape.startswith("ARRAY"), LIST)
        .when(~shape.startswith("OBJECT") | _is_nan(value), None)
        .when(wrapped.isNotNull(), coalesce(*fits, lit("string")))
        .when(shape.isNotNull(), DOCUMENT)
    )


def common_type(kinds: set[str]) -> str:
    """The type in which values of all the given types can be stored."""
    if kinds == {"bigint", "double"}:
        return "double"
    return next(iter(kinds)) if len(kinds) == 1 else "string"


def scalar(value: Column, stored_type: str) -> Column:
    """A variant in a type that fits it, unwrapped; null for a document, list or missing value."""
    return when(
        ~_is_container(value) & ~_is_nan(value), _cast_variant(value, stored_type)
    )


def discover_types(parsed: DataFrame) -> dict[Path, set[str]]:
    """The kinds of value at each path, from all rows of `collection_name` and variant `value`.

    Each pass opens one more level of nesting. Only distinct paths and kinds reach the caller.
    """
    kinds = defaultdict(set)
    containers = parsed.select(array("collection_name").alias("path"), "value")
    value = col("value")
    unnamed = transform(
        array_elements(value),
        lambda element: struct(
            lit(None).cast("string").alias("key"), element.alias("value")
        ),
    )
    entries = inline(coalesce(map_entries(object_fields(value)), unnamed))
    longer_path = array_append("path", col("key")).alias("path")
    kind = infer_value_type(value)
    while True:
        level = containers.select("path", entries).select(longer_path, "value")
        found = level.select("path", kind.alias("kind")).distinct().collect()
        for row in found:
            kinds[tuple(row.path)] |= {row.kind} - {None}
        if not any(row.kind in (DOCUMENT, LIST) for row in found):
            return dict(kinds)
        containers = materialize(level.filter(_is_container(value)))


def _is_container(value: Column) -> Column:
    is_list = when(object_fields(value).isNull(), array_elements(value).isNotNull())
    return is_list.otherwise(_wrapper_type(value).isNull())


def _wrapper_type(value: Column) -> Column:
    listed = ", ".join(
        quote_literal(text) for entry in _WRAPPER_TYPES.items() for text in entry
    )
    # Joined, the names of several fields are no wrapper's.
    return expr(f"map({listed})")[array_join(map_keys(object_fields(value)), ",")]


def _extract_wrapper_text(value: Column, place: str) -> Column:
    return try_variant_get(value, f"$.{place}", "string")


def _is_nan(value: Column) -> Column:
    return _extract_wrapper_text(value, "$numberDouble").eqNullSafe("NaN")


def _cast_variant(value: Column, kind: str) -> Column:
    text = value.try_cast("string")
    if kind == "timestamp":
        wrapped = documents.iso_date(value), documents.epoch_timestamp(value)
        return coalesce(parse_timestamp(text), *wrapped)
    if kind == "binary":
        return documents.binary(value)
    places = (
        _WRAPPER_TEXT_PATHS if kind == "string" else ("$numberLong", "$numberDouble")
    )
    return coalesce(
        *(_extract_wrapper_text(value, place) for place in places), text
    ).try_cast(kind)
