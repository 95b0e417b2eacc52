"""Delivery network performance over time and by destination, lane and distance.

`stages` is the output of `staging.build_delivery_stages`; the order fact table can also be used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from ordertrail.functions.dates import elapsed_hours
from ordertrail.functions.delivery import (
    great_circle_km,
    is_abandoned,
    is_late,
    missed_estimate,
    order_month,
)
from ordertrail.functions.measures import mean_days, money_sum_or_zero
from ordertrail.operators.quantiles import discrete_percentiles
from ordertrail.operators.subtotals import with_grand_total
from ordertrail.warehouse.marts import KPI_KEY
from ordertrail.warehouse.staging import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    CARRIER_HANDOFF_AT,
    PURCHASED_AT,
)
from ordertrail.warehouse.star import (
    CALENDAR_END,
    CALENDAR_START,
    get_order_seller_pairs,
    with_customer,
)


def daily_orders(
    calendar: DataFrame, stages: DataFrame, trailing_days: int = 28
) -> DataFrame:
    """Add daily purchase and delivery counts and a trailing late rate to the calendar."""
    events = array(
        struct(
            to_date(PURCHASED_AT).alias("date_key"), lit(False).alias("is_delivery")
        ),
        struct(to_date(DELIVERED_AT).alias("date_key"), lit(True).alias("is_delivery")),
    )
    count_conditions = {
        "purchased_count": ~col("is_delivery"),
        "delivered_count": col("is_delivery"),
        "late_count": col("is_delivery") & col("late"),
    }
    daily_counts = (
        stages.select(inline(events), is_late().alias("late"))
        .groupBy("date_key")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    trailing_window = Window.orderBy("date_key").rowsBetween(
        1 - trailing_days, Window.currentRow
    )
    late_rate = try_divide(
        F.sum("late_count").over(trailing_window),
        F.sum("delivered_count").over(trailing_window),
    )
    return (
        calendar.join(daily_counts, "date_key", "left")
        .fillna(0, list(count_conditions))
        .withColumn(f"late_pct_{trailing_days}d", late_rate)
    )


def cube_level() -> Column:
    """Return a `level` column that names each row's grouping set in a month and state cube."""
    level_names = lit(["month_state", "month", "state", "all"])
    return level_names[grouping_id().cast("int")].alias("level")


def delivery_kpi_cube(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of order count, distinct buyers, late rate and revenue by month and state."""
    kpi_cube = (
        with_customer(fact_orders, customers, "customer_unique_id", how="inner")
        .select("*", order_month())
        .cube(*KPI_KEY)
        .agg(
            cube_level(),
            count("*").alias("order_count"),
            count_distinct("customer_unique_id").alias("buyer_count"),
            count_if(is_late()).alias("late_count"),
            avg(is_late().cast("int")).alias("late_pct"),
            money_sum_or_zero("order_revenue").alias("total_revenue"),
        )
    )
    zero_fill_columns = ["order_count", "buyer_count", "late_count", "total_revenue"]
    return with_grand_total(kpi_cube, KPI_KEY, zero_fill_columns)


def order_backlog(
    stages: DataFrame,
    customers: DataFrame,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Count open and overdue orders per state at each midnight in the range [`start`, `end`).

    Each order emits +1 and -1 deltas, and their running sums give the backlog. This avoids
    exploding orders into one row per day. Days without open orders are omitted.
    """

    def day_after(timestamp_col: str) -> Column:
        return date_add(to_date(timestamp_col), 1)

    def make_delta(date_col: str, open_delta: int, overdue_delta: int) -> Column:
        delta_fields = lit(open_delta).alias("opened"), lit(overdue_delta).alias(
            "overdue"
        )
        return struct(col(date_col).alias("day"), *delta_fields)

    open_date = greatest(day_after(PURCHASED_AT), lit(start))
    close_date = least(day_after(DELIVERED_AT), lit(end))
    overdue_date = least(
        greatest(coalesce(day_after(ESTIMATED_DELIVERY_AT), close_date), open_date),
        close_date,
    )
    intervals = stages.filter(
        col(PURCHASED_AT).isNotNull() & ~is_abandoned() & (open_date < close_date)
    ).select(
        "customer_id",
        open_date.alias("opens"),
        overdue_date.alias("falls_due"),
        close_date.alias("closes"),
    )

    deltas = array(
        make_delta("opens", 1, 0),
        make_delta("falls_due", 0, 1),
        make_delta("closes", -1, -1),
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = (
        with_customer(intervals, customers)
        .select("customer_state", inline(deltas))
        .groupBy("customer_state", "day")
        .agg(
            F.sum(F.sum("opened")).over(state_window).alias("open_orders"),
            F.sum(F.sum("overdue")).over(state_window).alias("overdue_orders"),
            date_sub(lead("day").over(state_window), 1).alias("last_day"),
        )
    )
    return running_totals.filter(col("open_orders") > 0).select(
        explode(sequence("day", "last_day")).alias("date_key"),
        "customer_state",
        "open_orders",
        "overdue_orders",
    )


def delivery_time_percentiles(stages: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum delivery time per state."""
    percent_by_column = {
        "p50_days": 50,
        "p90_days": 90,
        "p99_days": 99,
        "max_days": 100,
    }
    orders = with_customer(stages, customers)
    percentiles = discrete_percentiles(
        orders, ["customer_state"], "total_delivery_days", percent_by_column
    )
    return percentiles.withColumnRenamed("value_count", "order_count")


def delivery_curve(stages: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the share of orders delivered by each calendar day after purchase, per state.

    Using only delivered orders understates delivery times, as the slowest are still in transit.
    This Kaplan-Meier estimate right-censors open orders at the last date in the data. Days without
    deliveries are omitted.
    """
    censor_date = stages.agg(
        to_date(greatest(F.max(PURCHASED_AT), F.max(DELIVERED_AT)))
    ).scalar()
    is_delivered = col(DELIVERED_AT).isNotNull()
    duration_days = datediff(
        coalesce(to_date(DELIVERED_AT), censor_date), to_date(PURCHASED_AT)
    )
    state_window = Window.partitionBy("customer_state")
    survival_probability = product(1 - col("delivered_count") / col("waiting_count"))
    return (
        with_customer(stages.filter(is_delivered | ~is_abandoned()), customers)
        .withColumn("day", duration_days)
        .filter(col("day") >= 0)
        .groupBy("customer_state", "day")
        .agg(
            F.sum(count("*"))
            .over(state_window.orderBy(desc("day")))
            .alias("waiting_count"),
            count_if(is_delivered).alias("delivered_count"),
        )
        .filter(col("delivered_count") > 0)
        .withColumn(
            "delivered_share",
            1 - survival_probability.over(state_window.orderBy("day")),
        )
    )


def lane_performance(
    items: DataFrame, stages: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate volume, freight, late rate and transit time by seller state and customer state.

    An order with sellers in several states counts once in each of their lanes.
    """
    order_origin_totals = (
        items.join(sellers, "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(
            count("*").alias("lines"),
            money_sum_or_zero("freight_value").alias("freight"),
        )
    )
    return (
        order_origin_totals.join(
            with_customer(stages, customers, how="inner"), "order_id"
        )
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("lines").alias("item_count"),
            money_sum_or_zero("freight").alias("total_freight"),
            count("*").alias("order_count"),
            count_if(is_late()).alias("late_count"),
            avg(is_late().cast("int")).alias("late_pct"),
            mean_days("transit_days").alias("avg_transit_days"),
        )
    )


def _join_coordinates(df: DataFrame, role: str, locations: DataFrame) -> DataFrame:
    join_condition = col(f"{role}_zip_code_prefix") == col("zip_code_prefix")
    coordinates = struct("latitude", "longitude").alias(f"{role}_position")
    return df.join(locations, join_condition, "left").select(f"{role}_id", coordinates)


def delivery_by_distance(
    items: DataFrame,
    stages: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Aggregate shipment late rate and transit time by seller-to-customer distance band.

    `locations` is the stored location dimension. Shipments missing coordinates form a null band.
    """
    distance = great_circle_km(col("seller_position"), col("customer_position"))
    destinations = stages.join(
        _join_coordinates(customers, "customer", locations), "customer_id"
    )
    return (
        get_order_seller_pairs(items)
        .join(_join_coordinates(sellers, "seller", locations), "seller_id")
        .join(destinations, "order_id")
        .withColumn("km", distance)
        .groupBy(
            (floor(col("km") / band_km) * band_km).cast("int").alias("band_start_km")
        )
        .agg(
            count("*").alias("shipment_count"),
            avg("km").alias("avg_distance_km"),
            avg(is_late().cast("int")).alias("late_pct"),
            mean_days("transit_days").alias("avg_transit_days"),
        )
    )


def late_order_attribution(stages: DataFrame, items: DataFrame) -> DataFrame:
    """Attribute each missed delivery estimate to the seller, the carrier or both.

    The seller's overrun is how long after the order's earliest shipping deadline the carrier
    handoff occurred. It is the sole cause if the order would have been on time without it.
    """
    deadlines = items.groupBy("order_id").agg(
        F.min("shipping_limit_date").alias("deadline")
    )
    hours_past_deadline = elapsed_hours("deadline", CARRIER_HANDOFF_AT)
    overrun = col("seller_overrun_hours")
    cause = (
        when(overrun.isNull(), "unknown")
        .when(overrun == 0, "carrier")
        .when(overrun >= col("delay_hours"), "seller")
        .otherwise("both")
    )
    return (
        stages.filter(missed_estimate())
        .join(deadlines, "order_id", "left")
        .select(
            "order_id",
            elapsed_hours(ESTIMATED_DELIVERY_AT, DELIVERED_AT).alias("delay_hours"),
            when(hours_past_deadline < 0, 0.0)
            .otherwise(hours_past_deadline)
            .alias("seller_overrun_hours"),
        )
        .withColumn("cause", cause)
    )
