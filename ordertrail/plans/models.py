"""Queries for full warehouse builds and for individual staging, fact and dimension models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, to_date

from ordertrail.functions import delivery
from ordertrail.functions.measures import money_sum_or_zero
from ordertrail.plans.inputs import (
    published,
    create_reader,
    scratch_table,
    scratch_warehouse,
)
from ordertrail.schemas import SOURCE_TABLES
from ordertrail.session import create_local_dataframe
from ordertrail.warehouse import layout, star
from ordertrail.warehouse.build import build_warehouse
from ordertrail.warehouse.models import STANDARD_BUILD

WEEKEND_OUTCOMES_SQL = """
SELECT d.year, d.is_weekend, c.customer_state,
       count(*) AS order_count,
       count_if(f.delivery_status LIKE 'late%') AS late_count,
       CAST(sum(CAST(f.order_revenue AS DECIMAL(20, 2))) AS DOUBLE) AS total_revenue
FROM fact_orders f
JOIN dim_date d ON d.date_key = to_date(f.order_purchase_at)
JOIN dim_customer c ON c.customer_id = f.customer_id
GROUP BY ALL
"""


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staging views, the star schema and the marts, and return their row counts."""
    warehouse = scratch_warehouse(spark, data_dir, *STANDARD_BUILD)
    report = build_warehouse(warehouse, tests="skip", unique_keys=True)
    return report.models().select(
        "model_name", "namespace_name", "materialization", "row_count"
    )


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the models, skipping everything downstream of a failed test."""
    warehouse = scratch_warehouse(spark, data_dir, *STANDARD_BUILD)
    report = build_warehouse(warehouse, tests="gate", unique_keys=True)
    return report.models().select(
        "model_name", "build_status", "failed_tests", "row_count"
    )


def reporting_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and query it with SQL to compare weekend and weekday purchases."""
    models = ("fact_orders", "dim_date", "dim_customer")
    warehouse = scratch_warehouse(spark, data_dir, "fact_revenue", "dim_customer")
    # The query does not use reviews, so build the star schema with an empty reviews table.
    empty_reviews = create_local_dataframe(spark, [], SOURCE_TABLES["order_reviews"])
    warehouse.raw.replace_table("order_reviews", empty_reviews)
    build_warehouse(warehouse, models, tests="skip", unique_keys=True)
    return warehouse.sql(WEEKEND_OUTCOMES_SQL)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders staging view, with an `_at` suffix on every timestamp column."""
    return published(spark, data_dir, "stg_orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order items staging view."""
    return published(spark, data_dir, "stg_order_items")


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reviews staging view, which excludes comments."""
    return published(spark, data_dir, "stg_order_reviews")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customers staging view."""
    return published(spark, data_dir, "stg_customers")


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sellers staging view."""
    return published(spark, data_dir, "stg_sellers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the products staging view, with English category names."""
    return published(spark, data_dir, "stg_products")


def delivery_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each order's stage durations and delivery status."""
    return published(spark, data_dir, "int_order_delivery_stages")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test the customer dimension."""
    return published(spark, data_dir, "dim_customer")


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test the seller dimension."""
    return published(spark, data_dir, "dim_seller")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test the product dimension."""
    return published(spark, data_dir, "dim_products")


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the geolocation dimension: one coordinate pair, city and state per zip prefix."""
    return published(spark, data_dir, "dim_geolocation")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test the order fact table."""
    return published(spark, data_dir, "fact_orders")


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order item fact table."""
    return published(spark, data_dir, "fact_order_items")


def fact_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact table partitioned by month, then aggregate it by day and state."""
    read = create_reader(spark, data_dir)
    target = scratch_table(spark)
    layout.store_partitioned_fact(read("fact_orders"), read("dim_customer"), target)
    order_date = to_date("order_purchase_at").alias("order_date")
    return (
        target.read()
        .groupBy(order_date, "customer_state")
        .agg(
            count("*").alias("order_count"),
            count("review_count").alias("reviewed_count"),
            money_sum_or_zero("order_revenue").alias("total_revenue"),
        )
    )


def items_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count, revenue and freight per order."""
    return star.aggregate_items_by_order(
        create_reader(spark, data_dir)("stg_order_items")
    )


def items_by_order_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per order and seller."""
    return star.count_items_by_order_and_key(
        create_reader(spark, data_dir)("stg_order_items"), "seller_id"
    )


def items_by_order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units per order and product."""
    return star.count_items_by_order_and_key(
        create_reader(spark, data_dir)("stg_order_items"), "product_id"
    )


def reviews_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score and review count per order."""
    return star.aggregate_reviews_by_order(
        create_reader(spark, data_dir)("stg_order_reviews")
    )


def billable_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's billable weight band."""
    band = delivery.billable_weight_band().alias("billable_weight_band")
    return create_reader(spark, data_dir)("products").select("product_id", band)
