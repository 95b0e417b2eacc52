"""Live tables built from the order feed.

`updates` is a stream of the feed's rows. Each table converges to the same result regardless of
arrival order, duplicates or micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    try_divide,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ordertrail.functions.dates import timestamp_literal
from ordertrail.functions.delivery import is_abandoned
from ordertrail.incremental.totals import StoredTotals, VersionedTotals
from ordertrail.operators.joins import filter_by_load_keys
from ordertrail.operators.versions import get_latest_versions
from ordertrail.schemas import ORDER_VERSION
from ordertrail.session import materialize, scratch_scope
from ordertrail.sinks.table import Table
from ordertrail.streaming.runner import start_foreach_batch, start_upserts
from ordertrail.warehouse.marts import outcome_indicators
from ordertrail.warehouse.staging import build_delivery_stages
from ordertrail.warehouse.star import with_customer

_KEY = ["order_id"]


def start_current_orders(
    updates: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each order into `target`."""
    latest = get_latest_versions(updates.drop("arrived_at"), _KEY, ORDER_VERSION)
    reordered = latest.select(
        *latest.drop(*ORDER_VERSION).columns, "update_id", "updated_at"
    )
    return start_upserts(reordered, target, _KEY, interval)


def start_delivery_outcomes(
    updates: DataFrame, customers: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain delivery outcome counts and the late rate per customer state in `target`.

    Each order is counted once, using its latest version. When that version changes, the previous
    outcome is retracted.
    """
    indicators = outcome_indicators()

    def with_late_rate(df: DataFrame) -> DataFrame:
        return df.withColumn("late_pct", try_divide("late_count", "order_count"))

    totals = VersionedTotals(
        target.companion("order_outcomes"),
        StoredTotals(target, ["customer_state"], list(indicators), with_late_rate),
        _KEY,
        ORDER_VERSION,
    )

    @scratch_scope()
    def write_batch(batch: DataFrame, _: int) -> None:
        batch = materialize(batch)
        batch_customers = filter_by_load_keys(
            customers, batch, ["customer_id"], hot=True
        )
        totals.apply(
            batch,
            lambda df: with_customer(
                build_delivery_stages(df), batch_customers
            ).withColumns(indicators),
        )

    return start_foreach_batch(updates, write_batch, target, interval, mode="append")


def start_status_windows(
    updates: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain update and late-arrival counts per hourly window and status in `target`.

    An update is late if it arrives after its window closes. Each update is counted once, however
    far apart its duplicates arrive.
    """
    hourly_window = window("updated_at", "1 hour")
    windowed = updates.select("*", hourly_window.alias("hour")).select(
        "update_id",
        col("hour.start").alias("window_start"),
        "order_status",
        (col("arrived_at") >= col("hour.end")).cast("int").alias("late_arrival_count"),
    )
    # An update is new if all its duplicates share one batch time. Unlike dropDuplicates, an
    # aggregation combines large numbers of duplicates map-side, before the shuffle.
    deduplicated = (
        windowed.withColumn("batch_time", current_timestamp())
        .groupBy(*windowed.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    new_updates = deduplicated.filter("is_new").withColumn("update_count", lit(1))
    totals = StoredTotals(
        target, ["window_start", "order_status"], ["update_count", "late_arrival_count"]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if totals.position() == batch_id:
            # Already counted before a restart, but Spark must still run the batch to commit state.
            batch.write.format("noop").mode("append").save()
        else:
            totals.add(batch, batch_id)

    return start_foreach_batch(new_updates, write_batch, target, interval)


def start_overdue_orders(
    updates: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain the open orders that are past their estimated delivery date in `target`.

    The cutoff, `as_of`, is the latest event time seen across all orders. The table is rebuilt from
    the stored open orders after every batch, so an order can become overdue without a new update.
    """
    estimated_date = col("order_estimated_delivery_date")
    is_open = col("order_delivered_customer_date").isNull() & ~is_abandoned()
    output_cols = [*_KEY, "order_status", estimated_date]
    versions = updates.select(*output_cols, *ORDER_VERSION, is_open.alias("open"))
    open_orders = target.companion("open_orders")

    def write_batch(batch: DataFrame, _: int) -> None:
        open_orders.upsert(batch, _KEY, delete_where=~col("open"))
        version = open_orders.snapshot().version
        previous_as_of = timestamp_literal(target.snapshot().notes.get("clock"))
        max_event_time = greatest(F.max("updated_at"), previous_as_of).cast("string")
        as_of = (
            open_orders.read_upserted(version - 1, version)
            .agg(max_event_time)
            .first()[0]
        )

        overdue = open_orders.read().filter(estimated_date < timestamp_literal(as_of))
        target.replace(
            overdue.select(*output_cols, timestamp_literal(as_of).alias("as_of")),
            notes={"clock": as_of},
        )

    return start_foreach_batch(
        get_latest_versions(versions, _KEY, ORDER_VERSION),
        write_batch,
        target,
        interval,
    )
