"""Queries that train statistical models on historical data and compare them with later actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordertrail.ml import delivery, effects, forecast, reviews, segments, themes
from ordertrail.plans.inputs import create_reader
from ordertrail.warehouse.models import STAGES

TRAINING_CUTOFF = "2018-06-01"
FIRST_FORECAST_WEEK = date(2018, 10, 1)


def _load_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [STAGES, "order_items", "customers", "sellers", "products"]
    return delivery.purchase_features(*map(create_reader(spark, data_dir), tables))


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new order's probability of missing its delivery estimate, as of purchase."""
    return delivery.predict_late_delivery(
        _load_purchase_features(spark, data_dir), TRAINING_CUTOFF
    )


def delivery_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new order's expected delivery time and the time to quote to the customer."""
    return delivery.estimate_delivery_days(
        _load_purchase_features(spark, data_dir), TRAINING_CUTOFF
    )


def low_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's probability of a low review score, as of delivery."""
    read = create_reader(spark, data_dir)
    return reviews.predict_low_reviews(
        read("fact_orders"), read("order_items"), TRAINING_CUTOFF
    )


def review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect on review score of an extra day in each stage and of a late delivery."""
    return reviews.review_score_effects(create_reader(spark, data_dir)("fact_reviews"))


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established sellers into four segments by volume and service quality."""
    return segments.seller_segments(
        create_reader(spark, data_dir)("mart_seller_performance")
    )


def seller_state_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seller and state effects on delivery time, each controlling for the other."""
    read = create_reader(spark, data_dir)
    return effects.seller_state_effects(
        read("order_items"), read(STAGES), read("customers")
    )


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly order volume per state for the next four weeks."""
    read = create_reader(spark, data_dir)
    return forecast.forecast_weekly_orders(
        read(STAGES), read("customers"), FIRST_FORECAST_WEEK
    )


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from low-scoring reviews and measure their association with late delivery."""
    read = create_reader(spark, data_dir)
    return themes.complaint_themes(read("order_reviews"), read(STAGES))
