"""CSV field parsing: comma delimiter, double-quote quoting, and no backslash escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when
from pyspark.sql.types import DataType, FractionalType, IntegralType, TimestampNTZType

from ordertrail.functions.text import parse_decimal, parse_timestamp, parse_integral

# Strings that represent a missing value in source exports.
NULL_MARKERS = ("", "NA", "NaN", "NULL")

# Possessive quantifiers avoid backtracking and stack overflows on long comment fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    field_pattern = rf"((?:{_QUOTED})?+[^,]*+),"
    return regexp_extract_all(concat(record, lit(",")), lit(field_pattern), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_marker(text: Column) -> Column:
    """Replace values that exactly match one of `NULL_MARKERS` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def convert_field(text: Column, data_type: DataType) -> Column:
    """Convert a field to `data_type`, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        return parse_integral(text, data_type, suffix=r"\.0")
    if isinstance(data_type, FractionalType):
        return parse_decimal(text, data_type)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    return text.try_cast(data_type)
