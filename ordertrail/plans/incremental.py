"""Tables updated incrementally from the order feed, split into three loads by arrival time."""

from pyspark.sql import DataFrame, SparkSession

from ordertrail.incremental import history, loads
from ordertrail.incremental.facts import (
    IncrementalDeliveryKpis,
    IncrementalOrderFact,
    with_null_versions,
)
from ordertrail.plans.inputs import create_reader, scratch_table, scratch_warehouse
from ordertrail.schemas import ORDER_VERSION, SOURCE_TABLES
from ordertrail.session import scratch_folder
from ordertrail.sources.cursor import Cursor
from ordertrail.warehouse.build import build_warehouse
from ordertrail.warehouse.diff import diff_warehouses
from ordertrail.warehouse.models import (
    STANDARD_BUILD,
    build_model_reader,
    has_hot_orders,
)

LOAD_BOUNDARIES = ("2018-11-15", "2018-12-15")

_ORDER_COLUMNS = SOURCE_TABLES["shop_orders"].names


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incremental load to the order snapshot, tagging rows with their load number."""
    read = create_reader(spark, data_dir)
    target = scratch_table(spark)
    snapshot = with_null_versions(read("shop_orders"))
    feed_loads = loads.split_by_arrival(read("order_updates"), LOAD_BOUNDARIES)
    for load_number, load_df in enumerate([snapshot, *feed_loads]):
        loads.append_load(
            target, load_df.select("update_id", *_ORDER_COLUMNS), load_number
        )
    return target.read()


def load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incremental load into the order snapshot, keeping each order's latest version."""
    read = create_reader(spark, data_dir)
    target = scratch_table(spark)
    columns = [*_ORDER_COLUMNS, "update_id", "updated_at"]
    target.replace_bucketed(
        with_null_versions(read("shop_orders")).select(*columns), ["order_id"]
    )
    for load_df in loads.split_by_arrival(read("order_updates"), LOAD_BOUNDARIES):
        loads.merge_load(target, load_df.select(*columns), ["order_id"], ORDER_VERSION)
    return target.read()


def incremental_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a growing feed in three runs, each resuming from the stored cursor."""
    target = scratch_table(spark)
    columns = ["update_id", "order_id", "order_status", "updated_at", "arrived_at"]
    feed = create_reader(spark, data_dir)("order_updates").select(*columns)
    for source_df in [
        *(loads.filter_arrived_before(feed, cutoff) for cutoff in LOAD_BOUNDARIES),
        feed,
    ]:
        loads.load_from_cursor(target, source_df, Cursor("updated_at"), ["update_id"])
    return target.read()


def incremental_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incremental load into the order fact table and return the result."""
    read = create_reader(spark, data_dir)
    fact = IncrementalOrderFact(
        scratch_table(spark), read("order_items"), read("order_reviews")
    )
    fact.start(read("shop_orders"))
    for updates in loads.split_by_arrival(read("order_updates"), LOAD_BOUNDARIES):
        fact.apply(updates)
    return fact.read()


def incremental_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the delivery KPI mart's affected groups for each load and return the result."""
    read = create_reader(spark, data_dir)
    mart = IncrementalDeliveryKpis(
        scratch_folder(spark), read("order_items"), read("customers")
    )
    mart.start(read("shop_orders"))
    for updates in loads.split_by_arrival(read("order_updates"), LOAD_BOUNDARIES):
        mart.apply(updates)
    return mart.read()


def warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per table that rebuilding with the merged feed would add, remove or change."""
    prod, dev = (
        scratch_warehouse(spark, data_dir, *STANDARD_BUILD, role=role)
        for role in ("prod", "dev")
    )
    dev.raw.replace_table(
        "shop_orders", load_merge(spark, data_dir).select(*_ORDER_COLUMNS)
    )
    # Both builds have the same order items, so check for order ID skew only once.
    hot_orders = has_hot_orders(build_model_reader(spark, prod.read), unique_keys=True)
    for warehouse in (prod, dev):
        build_warehouse(
            warehouse, tests="skip", unique_keys=True, hot_orders=hot_orders
        )
    return diff_warehouses(prod, dev, scratch_table(spark))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of the periods each order spent in each status."""
    target = scratch_table(spark)
    target.replace(
        history.build_status_history(create_reader(spark, data_dir)("order_updates"))
    )
    return target.read()


def cursor_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, by day, the feed rows that a daily cursor-based load would miss."""
    return history.summarize_cursor_misses(
        create_reader(spark, data_dir)("order_updates")
    )
