"""Dashboard tables and chart series, each derived from a single reporting mart."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    grouping,
    lit,
    substring,
    try_divide,
    when,
)

from ordertrail.functions.delivery import STATUS_LABELS, status_label, status_sort_order
from ordertrail.functions.measures import to_cents, money_sum_or_zero, round_half_even
from ordertrail.operators.ranking import top_rows
from ordertrail.sources.tables import ReadTable


def sales_trend(monthly_sales: DataFrame, months: int = 30) -> DataFrame:
    """Return order counts and revenue for the earliest months. A null month sorts first."""
    series = monthly_sales.select("order_month", "order_count", "total_revenue")
    return top_rows(series, months, ["order_month"])


def top_risk_states(state_revenue_risk: DataFrame, limit: int = 10) -> DataFrame:
    """Return late-delivery exposure for the top states by revenue, rounded for display."""
    top_states = top_rows(
        state_revenue_risk, limit, [desc("total_revenue"), "customer_state"]
    )
    return top_states.select(
        "row_rank",
        "customer_state",
        round_half_even("total_revenue").alias("total_revenue"),
        "total_orders",
        "late_orders",
        round_half_even("late_revenue").alias("late_revenue"),
        round_half_even(col("late_delivery_pct") * 100, 1).alias(
            "late_delivery_percent"
        ),
        round_half_even(col("late_revenue_pct") * 100, 1).alias("late_revenue_percent"),
    )


def revenue_hierarchy(revenue_sunburst: DataFrame) -> DataFrame:
    """Return sunburst chart segments by state and outcome, each with its share of its parent."""
    state = "customer_state"
    outcome = "delivery_outcome"
    segments = (
        revenue_sunburst.withColumn(outcome, status_label(col("delivery_status")))
        .groupingSets([[state], [state, outcome]], state, outcome)
        .agg(
            money_sum_or_zero("revenue").alias("revenue"),
            when(grouping(outcome) == 1, "state").otherwise("outcome").alias("level"),
        )
    )
    parent_window = Window.partitionBy(
        "level", when(col("level") == "outcome", col(state))
    )
    share = try_divide(
        to_cents("revenue"), F.sum(to_cents("revenue")).over(parent_window)
    )
    return segments.withColumn("share_of_parent", share)


def seller_leaderboard(
    seller_performance: DataFrame, min_orders: int = 20, limit: int = 100
) -> DataFrame:
    """Return the top sellers by revenue among those with enough orders to rate their service."""
    eligible = seller_performance.filter(col("order_count") >= min_orders).select(
        "seller_id",
        "order_count",
        "item_count",
        "total_revenue",
        "late_shipping_pct",
        "late_delivery_pct",
        "avg_delivery_days",
    )
    return top_rows(eligible, limit, [desc("total_revenue"), "seller_id"])


def _seller_label() -> Column:
    return concat(lit("Seller "), substring("seller_id", 1, 8)).alias("seller_label")


def top_sellers(leaderboard: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top leaderboard rows, with a label short enough for a chart axis."""
    return leaderboard.filter(col("row_rank") <= limit).select("*", _seller_label())


def worst_shipping_sellers(leaderboard: DataFrame, limit: int = 10) -> DataFrame:
    """Return the leaderboard sellers with the highest late-shipping rates."""
    late_rate = col("late_shipping_pct")
    rated = leaderboard.drop("row_rank").filter(late_rate.isNotNull())
    worst = top_rows(rated, limit, [late_rate.desc(), "seller_id"])
    return worst.select(
        "*", _seller_label(), (late_rate * 100).alias("late_shipping_display")
    )


def satisfaction_report(satisfaction_by_delivery: DataFrame) -> DataFrame:
    """Return average review score and delivery time per labelled outcome, in business order."""
    status = col("delivery_status")
    ranked = top_rows(
        satisfaction_by_delivery, len(STATUS_LABELS), [status_sort_order(status)]
    )
    return ranked.select(
        "row_rank",
        status_label(status).alias("delivery_outcome"),
        "order_count",
        round_half_even("avg_review_score", 2).alias("avg_review_score"),
        round_half_even("avg_delivery_days", 1).alias("avg_delivery_days"),
    )


# Report name -> function that builds the report from a mart reader.
REPORTS: dict[str, Callable[[ReadTable], DataFrame]] = {
    "sales_trend": lambda read: sales_trend(read("mart_monthly_sales")),
    "top_risk_states": lambda read: top_risk_states(read("mart_state_revenue_risk")),
    "revenue_hierarchy": lambda read: revenue_hierarchy(read("mart_delivery_sunburst")),
    "satisfaction_report": lambda read: satisfaction_report(
        read("mart_satisfaction_by_delivery")
    ),
    "seller_leaderboard": lambda read: seller_leaderboard(
        read("mart_seller_performance")
    ),
    "top_sellers": lambda read: top_sellers(REPORTS["seller_leaderboard"](read)),
    "worst_shipping_sellers": lambda read: worst_shipping_sellers(
        REPORTS["seller_leaderboard"](read)
    ),
}
