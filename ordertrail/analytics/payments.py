"""Order approval and delivery metrics by payment method."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, max_by, struct

from ordertrail.functions.delivery import is_late, order_month
from ordertrail.functions.measures import mean_days, money_sum_or_zero
from ordertrail.schemas import SOURCE_TABLES


def payment_mix(payments: DataFrame, stages: DataFrame) -> DataFrame:
    """Aggregate orders, amount paid, approval delay and late rate by month and payment type.

    Each order is assigned to its purchase month and the type of its largest payment, with ties
    broken by the earliest payment. Payment rows are deduplicated first.
    """
    payment_sort_key = struct("payment_value", -col("payment_sequential"))
    payments_per_order = (
        payments.select(*SOURCE_TABLES["order_payments"].names)
        .distinct()
        .groupBy("order_id")
        .agg(
            max_by("payment_type", payment_sort_key).alias("payment_type"),
            max_by("payment_installments", payment_sort_key).alias("installments"),
            money_sum_or_zero("payment_value").alias("paid"),
        )
    )
    return (
        payments_per_order.join(stages, "order_id")
        .groupBy(order_month(), "payment_type")
        .agg(
            count("*").alias("order_count"),
            money_sum_or_zero("paid").alias("total_paid"),
            avg("installments").alias("avg_installments"),
            mean_days("approval_delay_days").alias("avg_approval_days"),
            avg(is_late().cast("int")).alias("late_pct"),
        )
    )
