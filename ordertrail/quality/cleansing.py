"""Quarantine and deduplication of raw rows that would distort the marts."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    lit,
    nullif,
    sha2,
    struct,
    when,
)

from ordertrail.functions.dates import timestamp_literal
from ordertrail.sinks.table import Table
from ordertrail.warehouse.staging import REVIEW_COLUMNS

_LIFECYCLE_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def with_quarantine_reasons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `reasons` to raw orders: a comma-separated list of violated rules, or null if valid."""
    out_of_order = [
        col(later) < col(earlier)
        for earlier, later in combinations(_LIFECYCLE_TIMESTAMPS, 2)
    ]
    missing_delivery_date = col("order_delivered_customer_date").isNull()
    rules = {
        "no_customer": col("_known").isNull(),
        "no_estimate": col("order_estimated_delivery_date").isNull(),
        "no_purchase_time": col("order_purchase_timestamp").isNull(),
        "out_of_order": greatest(*out_of_order),
        "status_mismatch": (col("order_status") == "delivered") & missing_delivery_date,
    }
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    customer_keys = customers.select("customer_id", lit(True).alias("_known"))
    return orders.join(customer_keys, "customer_id", "left").select(
        *orders.columns, nullif(reasons, lit("")).alias("reasons")
    )


def quarantine_orders(
    orders: DataFrame, customers: DataFrame, target: Table
) -> DataFrame:
    """Overwrite `target` with valid orders and its quarantine with invalid ones.

    Returns the quarantined orders.
    """
    target.replace(with_quarantine_reasons(orders, customers), quarantine_by="reasons")
    return target.read_quarantine()


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest scored review response for each order.

    Includes the number of distinct responses and whether their scores differ. Null timestamps are
    treated as oldest. Ties are broken by the lowest review ID, then the lowest score.
    """
    # Comments are only needed for deduplication, so shuffle their hashes instead of the full text.
    comment_hashes = [
        sha2(name, 256) for name in ("review_comment_title", "review_comment_message")
    ]
    distinct_reviews = (
        reviews.dropna(subset="review_score")
        .select(*REVIEW_COLUMNS, *comment_hashes)
        .distinct()
    )

    answered_at = col("review_answer_timestamp")
    output_columns = ["review_id", "review_score", "review_answer_timestamp"]
    sort_key = struct(
        answered_at.isNull(),
        timestamp_literal("1970-01-01") - answered_at,
        *output_columns,
    )
    return distinct_reviews.groupBy("order_id").agg(
        *(F.min(sort_key)[name].alias(name) for name in output_columns),
        count("*").alias("answer_count"),
        (F.min("review_score") != F.max("review_score")).alias("score_changed"),
    )
