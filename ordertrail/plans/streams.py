"""Queries that stream all available input from the data folder into a live table and return it."""

from pyspark.sql import DataFrame, SparkSession

from ordertrail.plans.inputs import scratch_table
from ordertrail.sources.tables import TableFolder
from ordertrail.streaming.jobs import start_live_table


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    target = scratch_table(spark)
    start_live_table(name, TableFolder(spark, data_dir), target).awaitTermination()
    return target.read()


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order."""
    return _run_stream_to_completion(spark, data_dir, "current_orders")


def stream_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery outcomes per state, using the latest version of each order."""
    return _run_stream_to_completion(spark, data_dir, "delivery_outcomes")


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving order updates per hour and status."""
    return _run_stream_to_completion(spark, data_dir, "status_windows")


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that passed their estimated delivery date without being delivered."""
    return _run_stream_to_completion(spark, data_dir, "overdue_orders")


def stream_seller_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's late-shipping rate over sliding four-week windows."""
    return _run_stream_to_completion(spark, data_dir, "seller_shipping")


def stream_review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative reviews of orders that were delivered late."""
    return _run_stream_to_completion(spark, data_dir, "review_alerts")
