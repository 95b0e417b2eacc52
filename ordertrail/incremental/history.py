"""Order status history and analysis of late-arriving updates that a cursor would miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    to_date,
    when,
)

from ordertrail.functions.dates import MICROS_PER_SECOND, elapsed_micros
from ordertrail.operators.joins import skew_join
from ordertrail.operators.ordered import OrderedGroups
from ordertrail.schemas import ORDER_VERSION
from ordertrail.session import materialize


def _has_same_status(neighbour_col: str) -> Column:
    neighbour = col(neighbour_col)
    return neighbour.isNotNull() & neighbour["order_status"].eqNullSafe(
        col("order_status")
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging an order's consecutive versions with the same status.

    Each period ends when the next starts, so an order's latest period has a null `valid_to`.
    Duplicate rows count once, and the result is independent of arrival order.
    """
    versions = updates.select("order_id", *ORDER_VERSION, "order_status").distinct()
    versions_with_period = (
        OrderedGroups.sliced_if_skewed(versions, ["order_id"], ORDER_VERSION)
        .with_neighbours("order_status")
        .with_running_totals(period_number=(~_has_same_status("previous")).cast("int"))
        .rows.withColumn("period_number", col("period_number").cast("int"))
    )
    return versions_with_period.groupBy(
        "order_id", "period_number", "order_status"
    ).agg(
        F.min("updated_at").alias("valid_from"),
        F.max(when(~_has_same_status("next"), col("next.updated_at"))).alias(
            "valid_to"
        ),
        count("*").alias("version_count"),
    )


def summarize_cursor_misses(updates: DataFrame) -> DataFrame:
    """Count, per arrival day, the updates a daily load with an `updated_at` cursor would miss.

    The cursor is the maximum `updated_at` of all prior days. `lookback_seconds` is the lookback
    window that the day's load would have needed to capture every late update.
    """
    arrivals = updates.select(
        to_date("arrived_at").alias("arrival_day"),
        "order_id",
        "update_id",
        "updated_at",
    )
    prior_days_window = Window.orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cursors = arrivals.groupBy("arrival_day").agg(
        F.max(F.max("updated_at")).over(prior_days_window).alias("cursor_value")
    )
    is_missed = col("updated_at") < col("cursor_value")
    max_lag_micros = F.max(elapsed_micros("updated_at", "cursor_value")).cast(
        "decimal(20)"
    )
    lookback = greatest(ceil(max_lag_micros / MICROS_PER_SECOND), lit(0))
    # Materialize the daily cursors so Spark knows their size and joins without shuffling the feed.
    return (
        skew_join(arrivals.distinct(), materialize(cursors), "arrival_day")
        .groupBy("arrival_day", "cursor_value")
        .agg(
            count("*").alias("arrived_count"),
            count_if(is_missed).alias("missed_count"),
            count_distinct(when(is_missed, col("order_id"))).alias(
                "missed_order_count"
            ),
            lookback.cast("long").alias("lookback_seconds"),
        )
    )
