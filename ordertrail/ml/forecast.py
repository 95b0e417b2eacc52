"""Forecast weekly order volume per state for delivery capacity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from ordertrail.functions.dates import week_start
from ordertrail.session import materialize
from ordertrail.warehouse.staging import PURCHASED_AT
from ordertrail.warehouse.star import with_customer


def forecast_weekly_orders(
    stages: DataFrame,
    customers: DataFrame,
    first_week: date,
    horizon_weeks: int = 4,
    half_life_weeks: float = 26,
) -> DataFrame:
    """Return forecast and actual weekly orders per state, starting on the Monday `first_week`.

    Most states have too few orders to fit their own trend, so one linear trend is fitted to the
    marketplace's history and allocated by each state's historical share. Both the trend and the
    shares use exponentially decaying weights with a half-life of `half_life_weeks`.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"Weeks start on Monday, and {first_week} is not one")
    week_offset = (datediff(week_start(PURCHASED_AT), lit(first_week)) / 7).cast("int")
    weekly_orders = materialize(
        with_customer(stages, customers)
        .dropna(subset=[PURCHASED_AT, "customer_state"])
        .groupBy("customer_state", week_offset.alias("week"))
        .agg(count("*").alias("orders"))
    )
    history = weekly_orders.filter(col("week") < 0)
    weight = F.pow(lit(2.0), col("week") / half_life_weeks)

    weighted_orders = F.sum(weight * col("orders"))
    market_forecast = greatest(
        col("trend.level") + col("trend.slope") * col("week"), lit(0.0)
    )
    state_share = try_divide("weighted_orders", "trend.weighted_orders")
    week_starts = lit(
        [first_week + timedelta(weeks=offset) for offset in range(horizon_weeks)]
    )
    return (
        history.groupBy("customer_state")
        .agg(weighted_orders.alias("weighted_orders"))
        .withColumn("trend", _fit_market_trend(history, weight).scalar())
        .select("*", posexplode(week_starts).alias("week", "week_start"))
        .join(weekly_orders, ["customer_state", "week"], "left")
        .select(
            "customer_state",
            "week_start",
            coalesce(market_forecast * state_share, lit(0.0)).alias("forecast_orders"),
            coalesce("orders", lit(0)).alias("actual_orders"),
        )
    )


def _fit_market_trend(history: DataFrame, weight: Column) -> DataFrame:
    """Fit a weighted least-squares line to zero-filled weekly totals, returned as one struct."""
    week = col("week").cast("double")
    orders = col("orders")
    week_spine = history.agg(F.min("week").alias("first")).select(
        explode(sequence("first", lit(-1))).alias("week"), lit(0).alias("orders")
    )
    by_week = history.select("week", orders).unionByName(week_spine).groupBy("week")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    covariance = weighted_mean(week * orders) - weighted_mean(week) * weighted_mean(
        orders
    )
    variance = weighted_mean(week * week) - weighted_mean(week) ** 2
    slope = when(count("*") > 1, covariance / variance).otherwise(0)
    return by_week.agg(F.sum(orders).alias("orders")).agg(
        struct(
            (weighted_mean(orders) - slope * weighted_mean(week)).alias("level"),
            slope.alias("slope"),
            F.sum(weight * orders).alias("weighted_orders"),
        )
    )
