"""Strict string parsers that return null unless the input exactly matches the expected format.

Spark's built-in casts trim whitespace, accept partial dates and parse `NaN` as a number, all of
which would silently let malformed values into the raw tables.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    make_dt_interval,
    regexp_extract,
    replace,
    rpad,
    when,
)
from pyspark.sql.types import DataType

INTEGER = r"-?\d+"
FRACTION = r"\.\d+"
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_UTC_OFFSET = r"[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _extract_full_match(text: Column, pattern: str, suffix: str = "") -> Column:
    # A mismatch yields an empty string, which casts to null; `text` is evaluated only once.
    return regexp_extract(text, rf"\A({pattern})(?:{suffix})?\z", 1)


def parse_integral(text: Column, data_type: DataType, suffix: str = r"\.0+") -> Column:
    """Parse an integer, allowing an all-zero fractional part that matches `suffix`."""
    return _extract_full_match(text, INTEGER, suffix).try_cast(data_type)


def parse_decimal(text: Column, data_type: DataType) -> Column:
    """Parse a number in plain decimal notation, with `.` as the separator and no exponent."""
    return _extract_full_match(text, f"{INTEGER}(?:{FRACTION})?").try_cast(data_type)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in `yyyy-MM-dd HH:mm:ss` format."""
    return when(
        matches(text, rf"{_DAY} \d\d:\d\d:\d\d"), text.try_cast("timestamp_ntz")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, converting it to UTC if it has an offset."""
    time_regex = rf"T\d\d:\d\d(?::\d\d(?:{FRACTION})?)?"
    local_time = regexp_extract(
        text, rf"\A({_DAY}(?:{time_regex}|\z))(?:Z|{_UTC_OFFSET})?\z", 1
    )
    offset = replace(
        regexp_extract(text, rf"{time_regex}({_UTC_OFFSET})\z", 1), lit(":")
    )
    hhmm = when(text.endswith("Z"), 0).otherwise(rpad(offset, 5, "0").try_cast("int"))
    offset_interval = make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    return local_time.try_cast("timestamp_ntz") - offset_interval
