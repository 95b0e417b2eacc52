"""Queries for the dashboard's tables and chart series."""

from pyspark.sql import DataFrame, SparkSession

from ordertrail.plans.inputs import create_reader
from ordertrail.warehouse import marts
from ordertrail.warehouse.dashboard import REPORTS


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue for the earliest 30 months."""
    return REPORTS["sales_trend"](create_reader(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by revenue, excluding unknown states."""
    return marts.top_states(create_reader(spark, data_dir)("state_totals"))


def top_risk_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-delivery exposure of the top ten states by revenue."""
    return REPORTS["top_risk_states"](create_reader(spark, data_dir))


def revenue_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by state and delivery outcome, with each node's share of its parent."""
    return REPORTS["revenue_hierarchy"](create_reader(spark, data_dir))


def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sellers by revenue among those with at least 20 orders."""
    return REPORTS["seller_leaderboard"](create_reader(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten leaderboard sellers with display labels."""
    return REPORTS["top_sellers"](create_reader(spark, data_dir))


def worst_shipping_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten leaderboard sellers with the highest late-shipping rate."""
    return REPORTS["worst_shipping_sellers"](create_reader(spark, data_dir))


def satisfaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review score per labelled delivery outcome, in business-defined order."""
    return REPORTS["satisfaction_report"](create_reader(spark, data_dir))
