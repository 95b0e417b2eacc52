"""Star schema: fact tables at order and item grain, and dimensions that need transformation logic.

`stages` is the output of `staging.build_delivery_stages`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    row_number,
    struct,
    to_date,
    when,
    year,
)

from ordertrail.functions.delivery import shipped_late
from ordertrail.functions.measures import money_sum
from ordertrail.operators.joins import skew_join
from ordertrail.operators.quantiles import medians

CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2019, 1, 1)


def aggregate_items_by_order(items: DataFrame) -> DataFrame:
    """Aggregate item count, revenue and freight by order. Revenue excludes freight."""
    return items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        money_sum("price").alias("order_revenue"),
        money_sum("freight_value").alias("order_freight"),
    )


def count_items_by_order_and_key(items: DataFrame, *key: str) -> DataFrame:
    """Count items per order and `key` (such as seller or product) as `items_in_order`."""
    return items.groupBy("order_id", *key).agg(count("*").alias("items_in_order"))


def get_order_seller_pairs(items: DataFrame) -> DataFrame:
    """Return the distinct pairs of `order_id` and non-null `seller_id`."""
    return (
        items.select("order_id", "seller_id")
        .filter(col("seller_id").isNotNull())
        .distinct()
    )


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Aggregate average review score and review count by order."""
    return reviews.groupBy("order_id").agg(
        avg("review_score").alias("avg_review_score"), count("*").alias("review_count")
    )


def with_order_totals(
    stages: DataFrame, totals: DataFrame, unique_keys: bool = True
) -> DataFrame:
    """Left join a per-order aggregate onto `stages`.

    If `unique_keys` is False, `stages` may be heavily skewed on one order ID or on null. A skew
    join then lets the work be split across tasks, at the cost of an extra shuffle of `totals`.
    """
    if unique_keys:
        return stages.join(totals, "order_id", "left")
    return skew_join(stages, totals, "order_id")


def with_item_totals(
    stages: DataFrame, item_totals: DataFrame, unique_keys: bool = True
) -> DataFrame:
    """Add the `aggregate_items_by_order` columns, defaulting to zero for orders without items."""
    joined = with_order_totals(stages, item_totals, unique_keys)
    return joined.fillna(0, ["item_count", "order_revenue", "order_freight"])


def with_customer(
    orders: DataFrame, customers: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add the customer's state and any extra `columns`. An inner join drops unmatched orders."""
    customer_attributes = customers.select("customer_id", "customer_state", *columns)
    return orders.join(customer_attributes, "customer_id", how)


def fact_orders(
    stages: DataFrame,
    item_totals: DataFrame,
    review_totals: DataFrame,
    unique_keys: bool = True,
) -> DataFrame:
    """Build the order fact table, with one row per order.

    Joining the outputs of `aggregate_items_by_order` and `aggregate_reviews_by_order` avoids
    fan-out. Review columns are null for orders without reviews.
    """
    if unique_keys:
        return with_order_totals(with_item_totals(stages, item_totals), review_totals)
    # Join the orders only once: Spark can't split a skewed join if another reuses its partitioning.
    return with_item_totals(
        stages, item_totals.join(review_totals, "order_id", "full"), False
    )


def fact_order_items(
    items: DataFrame,
    stages: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    hot_orders: bool = True,
) -> DataFrame:
    """Build one row per deduplicated order item, with its shipping and delivery outcome.

    Items with no matching order, seller or product are kept, with nulls in the joined columns.
    Set `hot_orders=False` only if no order ID is too skewed for a single task. Deduplication and
    the join to orders then share one shuffle, with the same result.
    """
    deduped_items = items.distinct() if hot_orders else _deduplicate_order_items(items)
    # Reduce timestamps to a date and a flag as early as possible to keep them out of later shuffles.
    orders = stages.withColumn("order_date", to_date("order_purchase_at"))
    return (
        deduped_items.join(with_customer(orders, customers), "order_id", "left")
        .withColumn("shipped_late", shipped_late())
        .join(sellers, "seller_id", "left")
        .join(products, "product_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "freight_value",
            "order_date",
            "customer_state",
            "seller_state",
            "product_category_name_english",
            "shipped_late",
            "delivery_status",
        )
    )


def _deduplicate_order_items(items: DataFrame) -> DataFrame:
    """Drop duplicate items, leaving the result partitioned and sorted for a join on `order_id`."""
    # `row_number` shares the join's sort, whereas `distinct` would add a hash aggregation.
    other_cols = [name for name in items.columns if name != "order_id"]
    row_num = row_number().over(
        Window.partitionBy("order_id", *other_cols).orderBy("order_id")
    )
    return (
        items.repartition("order_id")
        .withColumn("_copy", row_num)
        .filter("_copy = 1")
        .drop("_copy")
    )


def build_dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension, one row per day in [`start`, `end`). Sunday is day 1 of the week."""
    offsets = spark.range(0, (end - start).days, numPartitions=1)
    day = date_add(lit(start), col("id").cast("int"))
    return offsets.select(
        day.alias("date_key"),
        year(day).alias("year"),
        month(day).alias("month"),
        date_format(day, "yyyy-MM").alias("year_month"),
        date_format(day, "MMMM").alias("month_name"),
        dayofmonth(day).alias("day_of_month"),
        dayofweek(day).alias("day_of_week"),
        dayofweek(day).isin(1, 7).alias("is_weekend"),
    )


def compute_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute the median latitude and median longitude of each zip prefix's distinct valid points.

    Medians are robust to the zeroed and swapped coordinates in the data. Prefixes with no valid
    points are omitted.
    """
    valid_points = (
        geolocation.select(
            col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
            col("geolocation_lat").alias("latitude"),
            col("geolocation_lng").alias("longitude"),
        )
        .filter(col("latitude").between(-90, 90) & col("longitude").between(-180, 180))
        .distinct()
    )
    axes = ["latitude", "longitude"]
    unpivoted = valid_points.unpivot("zip_code_prefix", axes, "axis", "degrees")
    return (
        medians(unpivoted, ["zip_code_prefix", "axis"], "degrees")
        .groupBy("zip_code_prefix", col("value_count").alias("point_count"))
        .agg(
            *(
                F.max(when(col("axis") == axis, col("median"))).alias(axis)
                for axis in axes
            )
        )
    )


def get_zip_city_and_state(geolocation: DataFrame) -> DataFrame:
    """Return the most frequent city and state for each zip prefix."""
    fields = ["city", "state"]
    value_counts = (
        geolocation.select(
            col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
            *(col(f"geolocation_{field}").alias(field) for field in fields),
        )
        .unpivot("zip_code_prefix", fields, "part", "name")
        .groupBy("zip_code_prefix", "part", "name")
        .count()
    )
    sort_key = when(col("name").isNotNull(), struct(-col("count"), "name"))
    return value_counts.groupBy("zip_code_prefix").agg(
        *(
            F.min(when(col("part") == field, sort_key))["name"].alias(field)
            for field in fields
        )
    )


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """Build one row per zip prefix, with its coordinates and most frequent city and state."""
    joined = compute_zip_coordinates(geolocation).join(
        get_zip_city_and_state(geolocation), "zip_code_prefix", "right"
    )
    return joined.fillna(0, ["point_count"])
