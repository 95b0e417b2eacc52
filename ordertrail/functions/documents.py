"""Converters for Extended JSON documents, which use type wrappers such as `{"$date": "..."}`.

A document is a map from field name to variant, so a field's type may vary between documents.
Every converter takes a variant and returns null for unsupported representations.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    lit,
    regexp_replace,
    rint,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_to_binary,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from ordertrail.functions.dates import timestamp_literal
from ordertrail.functions.text import (
    parse_decimal,
    parse_iso_timestamp,
    parse_timestamp,
    parse_integral,
)

# A converter (scalar), field names mapped to shapes (struct), or a list of one shape (array).
Shape = Callable[[Column], Column] | Mapping[str, "Shape"] | Sequence["Shape"]

# Captures the text up to the next number outside a string (group 1) and that number (group 2).
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'


def _get_variant_field(value: Column, path: str, data_type: str = "variant") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def parse_document(line: Column) -> Column:
    """Parse a line into a document, returning null unless it is exactly one JSON object."""
    # The JSON parser ignores content after the first value, so append a sentinel to detect it.
    with_sentinel = try_parse_json(
        concat(lit("["), line, lit(',{"end_of_line":true}]'))
    )

    def extract_single_document(values: Column) -> Column:
        is_single_value = try_variant_get(values, "$[1].end_of_line", "boolean")
        return when(
            is_single_value, try_variant_get(values, "$[0]", "map<string, variant>")
        )

    return transform(array(with_sentinel), extract_single_document)[0]


def plain_text(value: Column) -> Column:
    """Extract a JSON string, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def object_id(value: Column) -> Column:
    """Extract the hex string from an `$oid`."""
    return plain_text(_get_variant_field(value, "$oid"))


def code_text(value: Column) -> Column:
    """Extract the source code from a `$code`."""
    return plain_text(_get_variant_field(value, "$code"))


def decimal_text(value: Column) -> Column:
    """The text of a `$numberDecimal`, trailing zeros included."""
    return plain_text(_get_variant_field(value, "$numberDecimal"))


def regex_pattern(value: Column) -> Column:
    """The pattern of a `$regularExpression`."""
    return plain_text(_get_variant_field(value, "$regularExpression.pattern"))


def binary(value: Column) -> Column:
    """Decode the base64 payload of a `$binary`."""
    return try_to_binary(
        plain_text(_get_variant_field(value, "$binary.base64")), lit("base64")
    )


def iso_date(value: Column) -> Column:
    """Parse a `$date` as a UTC timestamp."""
    return parse_iso_timestamp(_get_variant_field(value, "$date", "string"))


def epoch_timestamp(value: Column) -> Column:
    """Parse a `$timestamp` as UTC, reading `t` as unsigned 32-bit epoch seconds."""
    seconds = parse_integer(_get_variant_field(value, "$timestamp.t"))
    since_epoch = when(seconds.between(0, 2**32 - 1), seconds) * expr(
        "INTERVAL '1' SECOND"
    )
    return timestamp_literal("1970-01-01") + since_epoch


def _unwrap_number(value: Column) -> Column:
    double_text = _get_variant_field(value, "$numberDouble", "string")
    return coalesce(
        _get_variant_field(value, "$numberDecimal", "string"),
        _get_variant_field(value, "$numberLong", "string"),
        when(double_text != "NaN", double_text),
    )


def parse_number(value: Column, data_type: DataType) -> Column:
    """Parse a JSON number, or a plain decimal string with or without a numeric type wrapper."""
    text = coalesce(_unwrap_number(value), value.try_cast("string"))
    double_value = when(schema_of_variant(value) == "DOUBLE", value.try_cast("double"))
    if isinstance(data_type, IntegralType):
        integral_value = when(double_value == rint(double_value), double_value)
        return coalesce(
            parse_integral(text, data_type), integral_value.try_cast(data_type)
        )
    return coalesce(parse_decimal(text, data_type), double_value.try_cast(data_type))


def parse_integer(value: Column) -> Column:
    """Parse an integer from any representation that `parse_number` accepts."""
    return parse_number(value, LongType())


def _extract_text_field(value: Column, line: Column, name: str) -> Column:
    # Parsing normalizes 1.50, 1e3 and -0, so reparse with numbers quoted to keep the original text.
    raw_value = parse_document(regexp_replace(line, _NEXT_NUMBER, '$1"$2"'))[name]
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    return (
        when(
            (variant_type == "STRING") | ((variant_type == "BIGINT") & (text != "0")),
            text,
        )
        .when(variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), raw_value.cast("string"))
        .otherwise(_unwrap_number(value))
    )


def extract_typed_field(
    document: Column, line: Column, name: str, data_type: DataType
) -> Column:
    """Extract a top-level field as `data_type`. `document` must be the parsed form of `line`."""
    value = document[name]
    if isinstance(data_type, StringType):
        return _extract_text_field(value, line, name)
    if isinstance(data_type, NumericType):
        return parse_number(value, data_type)
    if isinstance(data_type, TimestampNTZType):
        return coalesce(iso_date(value), parse_timestamp(value.try_cast("string")))
    if isinstance(data_type, BinaryType):
        return binary(value)
    return value.try_cast(data_type)


def normalize(value: Column, shape: Shape) -> Column:
    """Recursively convert a variant into structs, arrays and scalars according to `shape`."""
    if isinstance(shape, Mapping):
        fields = [
            normalize(_get_variant_field(value, name), field_shape).alias(name)
            for name, field_shape in shape.items()
        ]
        return when(schema_of_variant(value).startswith("OBJECT"), struct(*fields))
    if isinstance(shape, Sequence):
        return transform(
            value.try_cast("array<variant>"), lambda item: normalize(item, shape[0])
        )
    return shape(value)
