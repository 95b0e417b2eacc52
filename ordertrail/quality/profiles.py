"""Data profiling for a newly built warehouse: row counts, null counts and date coverage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from ordertrail.functions.measures import round_half_even
from ordertrail.operators.joins import union_all
from ordertrail.warehouse.staging import (
    DELIVERED_AT,
    ORDER_TIMESTAMP_COLUMNS,
    PURCHASED_AT,
)

PROFILED_COLUMNS = (*ORDER_TIMESTAMP_COLUMNS, "avg_review_score", "delivery_status")


def row_counts(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Return the row count of each table. `tables` is keyed by (dataset, table name)."""
    return union_all(
        df.agg(
            lit(dataset).alias("dataset"),
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for (dataset, name), df in tables.items()
    )


def null_profile(
    fact_orders: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute the order count and each column's null count and percentage in a single pass."""
    null_counts = {
        f"null_{name.removeprefix('order_')}": count_if(col(name).isNull())
        for name in columns
    }
    metrics = {"total_rows": F.count("*"), **null_counts}
    percent = round_half_even(try_divide("row_count", "orders") * 100, 1)
    return (
        fact_orders.agg(*(count.alias(metric) for metric, count in metrics.items()))
        .unpivot(
            col("total_rows").alias("orders"), list(metrics), "metric", "row_count"
        )
        .select("metric", "row_count", percent.alias("pct_of_total"))
    )


def date_coverage(fact_orders: DataFrame) -> DataFrame:
    """Return the earliest and latest purchase and delivery timestamps as a single row."""
    return fact_orders.agg(
        F.min(PURCHASED_AT).alias("earliest_order"),
        F.max(PURCHASED_AT).alias("latest_order"),
        F.min(DELIVERED_AT).alias("earliest_delivery"),
        F.max(DELIVERED_AT).alias("latest_delivery"),
    )
