"""Partition and cluster the order fact table so that date and state filters scan less data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordertrail.functions.dates import timestamp_literal
from ordertrail.functions.delivery import order_month
from ordertrail.sinks.table import Table
from ordertrail.warehouse.star import with_customer


def store_partitioned_fact(
    fact: DataFrame, customers: DataFrame, target: Table
) -> None:
    """Overwrite `target` with the fact table plus customer state, partitioned by purchase month.

    Range partitioning down to the order id produces evenly sized files even if a month or state is
    skewed. Rows are sorted by state, so each file covers few states and Parquet statistics allow
    data skipping.
    """
    cluster_cols = ["order_month", "customer_state", "order_purchase_at", "order_id"]
    df = with_customer(fact, customers).select(
        *fact.columns, "customer_state", order_month()
    )
    clustered = df.repartitionByRange(*cluster_cols).sortWithinPartitions(*cluster_cols)
    target.replace(clustered, partition_by=["order_month"])


def read_purchases(fact_table: Table, start: date, end: date) -> DataFrame:
    """Read orders purchased from `start` (inclusive) to `end` (exclusive), pruning other months."""
    purchased_at = col("order_purchase_at")
    return fact_table.read().filter(
        (col("order_month") >= start.replace(day=1))
        & (col("order_month") < end)
        & (purchased_at >= timestamp_literal(start.isoformat()))
        & (purchased_at < timestamp_literal(end.isoformat()))
    )
