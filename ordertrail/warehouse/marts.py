"""Reporting marts: small aggregate tables that serve the dashboard without querying the order fact.

`fact` is the output of `star.fact_orders`, or any DataFrame with the columns a mart needs.
`totals` is the output of `state_totals`, and `lines` that of `line_totals`. Orders are included
regardless of status, and every `pct` column is a fraction. The marts handle duplicate keys, which
can occur after a CSV load: joins return every matching pair. Set `hot_orders=False` only if no
order ID is too skewed for a single task; order items are then shuffled once instead of twice, with
the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from ordertrail.functions.delivery import (
    HEAVIEST_BAND,
    STAGE_DAYS,
    billable_weight_band,
    is_late,
    order_month,
    outcome_conditions,
    shipped_late,
)
from ordertrail.functions.measures import (
    to_cents,
    mean_days,
    money_sum_or_zero,
    sum_if,
    days_to_hours,
)
from ordertrail.operators.joins import skew_join
from ordertrail.warehouse.star import count_items_by_order_and_key, with_customer

LINE_GRAINS = ("seller_id", "product_id")
KPI_KEY = ("order_month", "customer_state")
KPI_COLUMNS = (
    *KPI_KEY,
    "order_count",
    "not_delivered_count",
    "on_time_count",
    "late_count",
    "late_pct",
    "avg_delivery_days",
    "avg_seller_handling_days",
    "avg_transit_days",
    "total_revenue",
)

# Maps each average-duration KPI to its source column in the order fact.
_KPI_DURATIONS = {
    "delivery": "total_delivery_days",
    "seller_handling": "seller_handling_days",
    "transit": "transit_days",
}


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, freight and average order value by purchase month."""
    return (
        fact.groupBy(order_month())
        .agg(
            count_distinct("order_id").alias("order_count"),
            money_sum_or_zero("order_revenue").alias("total_revenue"),
            money_sum_or_zero("order_freight").alias("total_freight"),
        )
        .withColumn("avg_order_value", try_divide("total_revenue", "order_count"))
        .orderBy("order_month")
    )


def outcome_indicators() -> dict[str, Column]:
    """Return per-order 0/1 indicators that sum to the order count and each outcome count."""
    indicators = {
        f"{name}_count": cond.cast("long")
        for name, cond in outcome_conditions().items()
    }
    return {"order_count": lit(1).cast("long"), **indicators}


def kpi_measures() -> dict[str, Column]:
    """Return the additive per-order measures used to derive the delivery KPIs."""
    measures = {**outcome_indicators(), "revenue_cents": to_cents("order_revenue")}
    for stage, days_col in _KPI_DURATIONS.items():
        measures[f"{stage}_hours"] = coalesce(days_to_hours(days_col), lit(0))
        measures[f"{stage}_orders"] = col(days_col).isNotNull().cast("long")
    return measures


def with_kpis(sums: DataFrame) -> DataFrame:
    """Add the late rate, average durations and revenue derived from the summed `kpi_measures`."""
    avg_durations = {
        f"avg_{stage}_days": try_divide(f"{stage}_hours", f"{stage}_orders") / 24
        for stage in _KPI_DURATIONS
    }
    late_pct = try_divide("late_count", "order_count")
    revenue = col("revenue_cents") / 100
    return sums.withColumns(
        {"late_pct": late_pct, **avg_durations, "total_revenue": revenue}
    )


def state_totals(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum `kpi_measures` by month, state, delivery status and whether the customer is known.

    All state-level marts derive from this small aggregate, so they can share one join of the two
    large input tables.
    """
    flagged_customers = customers.withColumn("known_customer", lit(True))
    return (
        with_customer(fact, flagged_customers, "known_customer")
        .groupBy(order_month(), "customer_state", "delivery_status", "known_customer")
        .agg(*(F.sum(measure).alias(name) for name, measure in kpi_measures().items()))
    )


def delivery_kpis(totals: DataFrame) -> DataFrame:
    """Compute outcome counts, late rate, durations and revenue by purchase month and customer state.

    Orders with no matching customer are excluded. The late rate's denominator includes undelivered
    orders.
    """
    return (
        totals.filter("known_customer")
        .groupBy(*KPI_KEY)
        .agg(*(F.sum(name).alias(name) for name in kpi_measures()))
        .transform(with_kpis)
        .select(*KPI_COLUMNS)
    )


def satisfaction_by_delivery(fact: DataFrame) -> DataFrame:
    """Average the review score, delivery time and delay of scored orders by delivery status."""
    return (
        fact.filter(col("avg_review_score").isNotNull())
        .groupBy("delivery_status")
        .agg(
            F.count("*").alias("order_count"),
            avg("avg_review_score").alias("avg_review_score"),
            mean_days("total_delivery_days").alias("avg_delivery_days"),
            mean_days("delivery_delay_days").alias("avg_delivery_delay_days"),
        )
    )


def seller_performance(
    items: DataFrame,
    stages: DataFrame,
    delivered_only: bool = False,
    hot_orders: bool = True,
) -> DataFrame:
    """Compute each seller's volume, item revenue, late-shipping rate and late-delivery rate.

    Late shipping is measured per item and late delivery per order. Items with no matching order
    still count toward volume and revenue. `delivered_order_count` includes every matched order,
    unless `delivered_only` restricts it to delivered ones. Average delivery time is weighted by
    item count.
    """
    delivery_hours = days_to_hours("total_delivery_days")
    counts_as_delivered = col("delivery_status").isNotNull()
    if delivered_only:
        counts_as_delivered = ~outcome_conditions()["not_delivered"]
    if hot_orders:
        joined = skew_join(items, stages, "order_id")
    else:
        joined = items.join(stages, "order_id", "left")
    # Pre-aggregating by order replaces three distinct counts with plain counts.
    per_order = joined.groupBy("seller_id", "order_id").agg(
        F.count("*").alias("lines"),
        F.sum(to_cents("price")).alias("revenue_cents"),
        F.sum(to_cents("freight_value")).alias("freight_cents"),
        F.count(shipped_late()).alias("shipped_lines"),
        count_if(shipped_late()).alias("late_lines"),
        bool_or(is_late()).alias("late"),
        bool_or(counts_as_delivered).alias("delivered"),
        F.sum(delivery_hours).alias("hours"),
        F.count(delivery_hours).alias("timed_lines"),
    )
    shipped_items = F.sum("shipped_lines")
    late_items = F.sum("late_lines")
    late_orders = count_if("late")
    delivered_orders = count_if("delivered")
    return per_order.groupBy("seller_id").agg(
        F.count("order_id").alias("order_count"),
        F.sum("lines").alias("item_count"),
        (F.sum("revenue_cents") / 100).alias("total_revenue"),
        (F.sum("freight_cents") / 100).alias("total_freight"),
        shipped_items.alias("shipping_item_count"),
        late_items.alias("late_shipping_item_count"),
        try_divide(late_items, shipped_items).alias("late_shipping_pct"),
        late_orders.alias("late_delivery_order_count"),
        delivered_orders.alias("delivered_order_count"),
        try_divide(late_orders, delivered_orders).alias("late_delivery_pct"),
        (try_divide(F.sum("hours"), F.sum("timed_lines")) / 24).alias(
            "avg_delivery_days"
        ),
    )


def line_totals(
    items: DataFrame,
    fact: DataFrame,
    grains: Sequence[str] = LINE_GRAINS,
    hot_orders: bool = True,
) -> DataFrame:
    """Count items with a matching order per seller and per product, in total and by outcome.

    `grain` holds the name of the source column of `key`. Revenue and hours are order-level values,
    counted once per order for each key. The seller and product marts can share this single join of
    items to orders, and aggregating to one row per key keeps best-sellers from skewing their
    dimension joins.
    """
    if not hot_orders:
        items = items.repartition("order_id")
    keys = (
        struct(lit(grain).alias("grain"), col(grain).alias("key")) for grain in grains
    )
    keyed_items = items.select("order_id", inline(array(*keys)))
    delivery_hours = days_to_hours("total_delivery_days")
    return (
        count_items_by_order_and_key(keyed_items, "grain", "key")
        .join(fact, "order_id")
        .groupBy("grain", "key")
        .agg(
            F.sum("items_in_order").alias("lines"),
            *(
                sum_if(cond, "items_in_order").alias(name)
                for name, cond in outcome_conditions().items()
            ),
            money_sum_or_zero("order_revenue").alias("revenue"),
            F.sum(delivery_hours).alias("hours"),
            F.count(delivery_hours).alias("timed_orders"),
        )
    )


def _filter_by_grain(grain: str, lines: DataFrame) -> DataFrame:
    return lines.filter(col("grain") == grain).withColumnRenamed("key", grain)


def _item_outcome_columns() -> list[Column]:
    counts = [F.sum(name).alias(f"{name}_item_count") for name in outcome_conditions()]
    return [*counts, try_divide(F.sum("late"), F.sum("lines")).alias("late_item_pct")]


def seller_item_outcomes(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Count items by delivery outcome for each known seller, including the seller's location.

    For multi-seller orders, the full order revenue is attributed to every seller.
    """
    return (
        _filter_by_grain("seller_id", lines)
        .join(sellers, "seller_id")
        .groupBy("seller_id", "seller_city", "seller_state")
        .agg(
            F.sum("lines").alias("seller_item_count"),
            *_item_outcome_columns(),
            money_sum_or_zero("revenue").alias("seller_total_revenue"),
        )
    )


def product_delivery(
    lines: DataFrame, products: DataFrame, unknown_label: str = HEAVIEST_BAND
) -> DataFrame:
    """Count items by delivery outcome per English category name and billable weight band.

    Average delivery time counts each product once per order, regardless of quantity.
    """
    weight_band = billable_weight_band(unknown_label=unknown_label).alias(
        "billable_weight_band"
    )
    return (
        _filter_by_grain("product_id", lines)
        .join(products, "product_id")
        .groupBy("product_category_name_english", weight_band)
        .agg(
            F.sum("lines").alias("product_item_count"),
            (try_divide(F.sum("hours"), F.sum("timed_orders")) / 24).alias(
                "avg_delivery_days"
            ),
            *_item_outcome_columns(),
        )
        .orderBy("product_category_name_english", "billable_weight_band")
    )


def delay_stage_shares(fact: DataFrame) -> DataFrame:
    """Compute each stage's total days across late orders and its share of the three-stage total."""
    stage_hours = fact.filter(is_late()).agg(
        *(
            F.sum(days_to_hours(days_col)).alias(stage)
            for stage, days_col in STAGE_DAYS.items()
        )
    )
    return (
        stage_hours.withColumn("all_stages", sum(map(col, STAGE_DAYS)))
        .unpivot("all_stages", list(STAGE_DAYS), "stage", "hours")
        .select(
            "stage",
            (col("hours") / 24).alias("total_days"),
            try_divide("hours", "all_stages").alias("pct_of_delay"),
        )
    )


def _filter_known_states(totals: DataFrame) -> DataFrame:
    return totals.filter(col("customer_state").isNotNull())


def _top_states_with_outcomes(totals: DataFrame, count: int) -> DataFrame:
    by_status = totals.groupBy("customer_state", "delivery_status").agg(
        F.sum("order_count").alias("order_count"),
        (F.sum("revenue_cents") / 100).alias("revenue"),
    )
    # Collect each state's outcome rows (at most six) into an array so the input is scanned once.
    outcome = struct("delivery_status", "order_count", "revenue")
    return (
        by_status.groupBy("customer_state")
        .agg(
            money_sum_or_zero("revenue").alias("total_revenue"),
            array_agg(outcome).alias("outcomes"),
        )
        .orderBy(desc("total_revenue"), "customer_state")
        .limit(count)
    )


def top_states(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` non-null states by revenue, breaking ties by ascending name."""
    return _top_states_with_outcomes(_filter_known_states(totals), count).drop(
        "outcomes"
    )


def top_state_outcomes(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return order count and revenue per delivery status for the top non-null states by revenue."""
    states = _top_states_with_outcomes(_filter_known_states(totals), count)
    return states.select("customer_state", inline("outcomes")).orderBy(desc("revenue"))


def revenue_sunburst(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the same breakdown as `top_state_outcomes`, but drop the null state after ranking.

    If the null state ranks in the top `count`, the result has one fewer state.
    """
    states = _filter_known_states(_top_states_with_outcomes(totals, count))
    return states.select("customer_state", inline("outcomes"))


def state_revenue_risk(totals: DataFrame) -> DataFrame:
    """Compute the orders and revenue affected by late delivery for each non-null state."""
    return (
        _filter_known_states(totals)
        .groupBy("customer_state")
        .agg(
            (F.sum("revenue_cents") / 100).alias("total_revenue"),
            F.sum("order_count").alias("total_orders"),
            F.sum("late_count").alias("late_orders"),
            (sum_if(is_late(), "revenue_cents") / 100).alias("late_revenue"),
        )
        .withColumn("late_delivery_pct", try_divide("late_orders", "total_orders"))
        .withColumn("late_revenue_pct", try_divide("late_revenue", "total_revenue"))
    )
