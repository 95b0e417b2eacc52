"""Seller analytics: late-delivery watchlist, monthly trends and point-in-time delivery history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    month,
    struct,
    try_divide,
    year,
)

from ordertrail.functions.delivery import is_late, order_month
from ordertrail.functions.measures import money_sum_or_zero
from ordertrail.operators.ordered import OrderedGroups
from ordertrail.operators.quantiles import discrete_percentiles
from ordertrail.operators.ranking import with_descending_rank
from ordertrail.session import materialize
from ordertrail.warehouse.staging import DELIVERED_AT, PURCHASED_AT
from ordertrail.warehouse.star import get_order_seller_pairs


def seller_watchlist(
    item_outcomes: DataFrame, volume_percentile: int = 90
) -> DataFrame:
    """Return high-volume sellers whose late item rate exceeds the marketplace-wide rate.

    `item_outcomes` is the materialized `marts.seller_item_outcomes` mart. It is read three times.
    """
    item_count = col("seller_item_count")
    late_item_count = col("late_item_count")
    volume_threshold = discrete_percentiles(
        item_outcomes, [], "seller_item_count", {"at": volume_percentile}
    )
    totals = item_outcomes.agg(
        struct(
            F.sum(item_count).alias("lines"), F.sum(late_item_count).alias("late_lines")
        )
    )
    overall_late_rate = try_divide("all.late_lines", "all.lines")
    return (
        item_outcomes.filter(item_count >= volume_threshold.select("at").scalar())
        .withColumn("all", totals.scalar())
        .filter(col("late_item_pct") > overall_late_rate)
        .select(
            "seller_id",
            "seller_state",
            item_count,
            late_item_count,
            "late_item_pct",
            (item_count * overall_late_rate).alias("expected_late_items"),
            try_divide(late_item_count, "all.late_lines").alias("share_of_late_items"),
        )
    )


def seller_monthly_trend(
    items: DataFrame, stages: DataFrame, trailing_months: int = 3
) -> DataFrame:
    """Compute each seller's monthly orders, item revenue, revenue rank and trailing late rate."""
    sales = (
        items.filter(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(money_sum_or_zero("price").alias("revenue"))
    )
    month_index = year("order_month") * 12 + month("order_month")
    trailing_window = Window.partitionBy("seller_id").orderBy(month_index)
    trailing_window = trailing_window.rangeBetween(
        1 - trailing_months, Window.currentRow
    )
    rate_col = f"late_pct_{trailing_months}m"
    monthly = (
        sales.join(stages.filter(col(PURCHASED_AT).isNotNull()), "order_id")
        .groupBy("seller_id", order_month())
        .agg(
            count("*").alias("order_count"),
            count_if(is_late()).alias("late_count"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn(
            rate_col,
            F.sum("late_count").over(trailing_window)
            / F.sum("order_count").over(trailing_window),
        )
    )
    ranked = with_descending_rank(
        materialize(monthly), ["order_month"], "revenue", "revenue_rank"
    )
    return ranked.select(*monthly.drop(rate_col).columns, "revenue_rank", rate_col)


def seller_track_record(items: DataFrame, stages: DataFrame) -> DataFrame:
    """For each order and seller, summarize the seller's deliveries strictly before the purchase.

    Uses running totals over each seller's purchase and delivery events, which avoids a self-join
    of the seller's orders.
    """

    def make_event(timestamp_col: str, delivered_flag: int) -> Column:
        return struct(
            col(timestamp_col).alias("time"), lit(delivered_flag).alias("delivered")
        )

    events = inline(array(make_event(PURCHASED_AT, 0), make_event(DELIVERED_AT, 1)))
    seller_events = (
        get_order_seller_pairs(items)
        .join(stages, "order_id")
        .select("order_id", "seller_id", is_late().cast("int").alias("late"), events)
        .filter(col("time").isNotNull())
    )
    # Purchases sort first on ties, so a delivery with the same timestamp is not counted as prior.
    running_totals = OrderedGroups.of(
        seller_events, ["seller_id"], ["time", "delivered"]
    ).with_running_totals(
        prior_delivered_count=col("delivered"),
        prior_late_count=col("delivered") * col("late"),
    )
    return running_totals.rows.filter(col("delivered") == 0).select(
        "order_id",
        "seller_id",
        "prior_delivered_count",
        "prior_late_count",
        try_divide("prior_late_count", "prior_delivered_count").alias("prior_late_pct"),
    )
