"""Deterministic sums and means that do not depend on Spark's aggregation order.

Money is summed as integer cents and durations as integer hours, so results are exact,
reproducible across runs, and safe to rank by.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, rint, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert a monetary amount to integer cents."""
    return rint(_to_column(amount).cast("double") * 100).cast("long")


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly to the cent, returning null if there are none."""
    return F.sum(to_cents(amount)) / 100


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts exactly to the cent, returning zero if there are none."""
    return coalesce(money_sum(amount), lit(0.0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum an integer column over rows matching `condition`, returning zero if there are none."""
    return coalesce(F.sum(when(condition, _to_column(amount))), lit(0))


def days_to_hours(days: Column | str) -> Column:
    """Convert a stage duration in days to integer hours."""
    return rint(_to_column(days) * 24).cast("long")


def mean_days(days: Column | str) -> Column:
    """Return the mean stage duration in days."""
    return avg(days_to_hours(days)) / 24


def round_half_even(value: Column | str, places: int = 0) -> Column:
    """Round to `places` decimals by scaling, rounding half to even, and scaling back."""
    scale = 10**places
    return rint(_to_column(value) * scale) / scale
