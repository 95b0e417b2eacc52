"""Analytics queries for the delivery network, sellers, buyers and customer satisfaction."""

from pyspark.sql import DataFrame, SparkSession

from ordertrail.analytics import (
    buyers,
    network,
    payments,
    satisfaction,
    sellers,
    sketches,
)
from ordertrail.plans.inputs import published, create_reader, scratch_table
from ordertrail.session import materialize
from ordertrail.warehouse.models import STAGES
from ordertrail.warehouse.star import compute_zip_coordinates


def calendar_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension and join daily purchases, deliveries and late rate to it."""
    calendar = published(spark, data_dir, "dim_date")
    return network.daily_orders(calendar, create_reader(spark, data_dir)(STAGES))


def delivery_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of orders, distinct buyers, late rate and revenue by month and state."""
    read = create_reader(spark, data_dir)
    return network.delivery_kpi_cube(read("fact_revenue"), read("customers"))


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per state at the start of each day."""
    read = create_reader(spark, data_dir)
    return network.order_backlog(read(STAGES), read("customers"))


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of delivery time per state."""
    read = create_reader(spark, data_dir)
    return network.delivery_time_percentiles(read(STAGES), read("customers"))


def delivery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each state's orders delivered, by elapsed days."""
    read = create_reader(spark, data_dir)
    return network.delivery_curve(read(STAGES), read("customers"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, amount paid, approval delay and late rate by month and payment method."""
    read = create_reader(spark, data_dir)
    return payments.payment_mix(read("order_payments"), read(STAGES))


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, lateness, transit time and freight by seller state and customer state."""
    read = create_reader(spark, data_dir)
    return network.lane_performance(
        *map(read, ["order_items", STAGES, "sellers", "customers"])
    )


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lateness and transit time by seller-to-customer distance."""
    read = create_reader(spark, data_dir)
    zip_coordinates = materialize(compute_zip_coordinates(read("geolocation")))
    tables = map(read, ["order_items", STAGES, "sellers", "customers"])
    return network.delivery_by_distance(*tables, zip_coordinates)


def late_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each late order's delay to the seller or the carrier."""
    read = create_reader(spark, data_dir)
    return network.late_order_attribution(read(STAGES), read("order_items"))


def seller_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-volume sellers with a higher late rate than their peers."""
    return sellers.seller_watchlist(
        materialize(create_reader(spark, data_dir)("mart_seller_perf"))
    )


def seller_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's monthly revenue, revenue rank and rolling three-month late rate."""
    read = create_reader(spark, data_dir)
    return sellers.seller_monthly_trend(read("order_items"), read(STAGES))


def seller_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time seller delivery performance as of each order's purchase."""
    read = create_reader(spark, data_dir)
    return sellers.seller_track_record(read("order_items"), read(STAGES))


def delay_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between review score and delivery delay, per state and overall."""
    read = create_reader(spark, data_dir)
    return satisfaction.delay_review_correlation(
        read("fact_reviews"), read("customers")
    )


def repeat_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by month of first purchase."""
    read = create_reader(spark, data_dir)
    return buyers.retention_cohorts(read(STAGES), read("customers"))


def repurchase_by_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repurchase rate by the delivery outcome of each buyer's first order."""
    read = create_reader(spark, data_dir)
    return buyers.repurchase_by_first_delivery(read(STAGES), read("customers"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer IDs to identities using shared accounts and reviews."""
    read = create_reader(spark, data_dir)
    return buyers.resolve_customer_identities(
        read("customers"), read("shop_orders"), read("order_reviews")
    )


def approx_stage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of each delivery stage's duration."""
    return sketches.stage_percentiles(create_reader(spark, data_dir)(STAGES))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buyer sketches per month and state, then estimate distinct buyers at every level."""
    read = create_reader(spark, data_dir)
    sketch_table = scratch_table(spark)
    sketch_table.replace(sketches.buyer_sketches(read(STAGES), read("customers")))
    return sketches.estimate_buyers(sketch_table.read())


def approx_frequent_late_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for more than 0.1% of all late order items."""
    read = create_reader(spark, data_dir)
    return sketches.frequent_late_products(read("order_items"), read(STAGES))
