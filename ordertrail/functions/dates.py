"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, to_date, trunc

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def timestamp_literal(text: str) -> Column:
    """Create a TIMESTAMP_NTZ literal. A date-only string resolves to the start of that day."""
    return lit(text).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the first day of the week (Monday) as a date."""
    return trunc(to_date(timestamp), "week")


def elapsed_micros(start: str, end: str) -> Column:
    """Return the microseconds elapsed between two timestamp columns."""
    return call_function(
        "div", col(end) - col(start), expr("INTERVAL '0.000001' SECOND")
    )


def elapsed_hours(start: str, end: str) -> Column:
    """Return the fractional hours elapsed between two timestamp columns."""
    return elapsed_micros(start, end) / MICROS_PER_HOUR
