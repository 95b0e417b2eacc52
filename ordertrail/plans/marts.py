"""Queries that publish and test each reporting mart independently."""

from pyspark.sql import DataFrame, SparkSession

from ordertrail.plans.inputs import published


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, freight and average order value per month."""
    return published(spark, data_dir, "mart_monthly_sales")


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery outcomes, late rate, stage durations and revenue per month and state."""
    return published(spark, data_dir, "mart_delivery_kpis")


def satisfaction_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score and delay per delivery status."""
    return published(spark, data_dir, "mart_satisfaction_by_delivery")


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue, late-shipping rate and late-delivery rate per seller."""
    return published(spark, data_dir, "mart_seller_performance")


def seller_item_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's order item counts by delivery outcome, with the seller's location."""
    return published(spark, data_dir, "mart_seller_perf")


def product_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery outcomes per product category and billable weight band."""
    return published(spark, data_dir, "mart_pdt_delivery")


def delay_stage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's share of total delivery time for late orders."""
    return published(spark, data_dir, "mart_delivery_delay_stages")


def top_state_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per delivery status for the top 10 known states by revenue."""
    return published(spark, data_dir, "mart_delivery_revenue_risk")


def revenue_sunburst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per delivery status for the top 10 states by revenue.

    Unlike `top_state_outcomes`, this includes the unknown state in the ranking.
    """
    return published(spark, data_dir, "mart_delivery_sunburst")


def state_revenue_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late orders and their revenue per state."""
    return published(spark, data_dir, "mart_state_revenue_risk")
