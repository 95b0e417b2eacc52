"""Correlation between review scores and delivery delay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    grouping,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from ordertrail.operators.subtotals import with_grand_total
from ordertrail.warehouse.star import with_customer


def delay_review_correlation(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and regression slope of review score on delay in days.

    Both are reported per state and overall, and are null when the delay or score is constant.
    """
    delay = col("delivery_delay_days")
    score = col("avg_review_score")
    has_variance = (F.min(delay) < F.max(delay)) & (F.min(score) < F.max(score))
    covariance = when(has_variance, covar_pop(delay, score))
    stddev_product = stddev_pop(delay) * stddev_pop(score)
    state_rollup = (
        with_customer(
            fact_orders.filter(delay.isNotNull() & score.isNotNull()), customers
        )
        .rollup("customer_state")
        .agg(
            when(grouping("customer_state") == 1, "all")
            .otherwise("state")
            .alias("level"),
            count("*").alias("order_count"),
            try_divide(covariance, stddev_product).alias("correlation"),
            try_divide(covariance, var_pop(delay)).alias("score_per_day"),
        )
    )
    return with_grand_total(state_rollup, ["customer_state"], ["order_count"])
