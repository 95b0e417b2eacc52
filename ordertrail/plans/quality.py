"""Queries for data quality checks, profiling, cleansing and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from ordertrail.plans.inputs import create_reader, scratch_table
from ordertrail.quality import checks, cleansing, profiles, repair
from ordertrail.quality.audits import AUDITS, REVENUE_MARTS
from ordertrail.warehouse.models import MODEL_RULES


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data quality checks on the warehouse models and return their failure counts."""
    return checks.count_failures(create_reader(spark, data_dir), MODEL_RULES)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate candidate key values in the raw tables."""
    return AUDITS["check_unique"](create_reader(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the raw columns that the models require, reported by order ID."""
    return AUDITS["check_not_null"](create_reader(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the raw tables."""
    return AUDITS["check_relationships"](create_reader(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid order statuses, review scores and payment types in the raw tables."""
    return AUDITS["check_accepted_values"](create_reader(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the eleven core models."""
    return AUDITS["row_counts"](create_reader(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in the order fact table's timestamps, review score and delivery status."""
    return profiles.null_profile(create_reader(spark, data_dir)("fact_reviews"))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest purchase and delivery timestamps."""
    return profiles.date_coverage(create_reader(spark, data_dir)("fact_stages"))


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid orders, quarantine invalid ones and return the quarantine reasons."""
    read = create_reader(spark, data_dir)
    target = scratch_table(spark)
    quarantined = cleansing.quarantine_orders(
        read("shop_orders"), read("customers"), target
    )
    return quarantined.select("order_id", "reasons")


def review_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, keeping the latest response for each order."""
    return cleansing.get_latest_reviews(create_reader(spark, data_dir)("order_reviews"))


def customer_address_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dropped leading zeros, misspellings and missing values in customer addresses."""
    read = create_reader(spark, data_dir)
    return repair.repair_addresses(read("customers"), read("geolocation"))


def product_category_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled product categories to match the translation table."""
    read = create_reader(spark, data_dir)
    return repair.repair_categories(
        read("products"), read("product_category_name_translation")
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's revenue against the sum of all item prices."""
    marts = [model for model, _ in REVENUE_MARTS.values()]
    return AUDITS["mart_reconciliation"](create_reader(spark, data_dir, *marts))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments do not match price plus freight."""
    return AUDITS["payment_reconciliation"](create_reader(spark, data_dir))
