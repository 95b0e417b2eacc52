"""Predict delivery duration and late-delivery risk at purchase time.

Both models train on orders purchased and delivered before a cutoff, and score every order
purchased on or after it. Scoring uses only features available at purchase time.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, month

from ordertrail.functions.dates import elapsed_hours, timestamp_literal
from ordertrail.functions.delivery import missed_estimate
from ordertrail.ml.features import (
    basket_features,
    safe_log1p,
    predict_probability,
    with_feature_vector,
    with_group_effects,
)
from ordertrail.operators.quantiles import discrete_percentiles
from ordertrail.warehouse.staging import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from ordertrail.warehouse.star import with_customer

# Target encodings of historical handling and transit times by seller, destination, lane and month.
_GROUP_EFFECTS = {
    ("seller_id",): {
        "seller_handling": "log_handling",
        "seller_transit": "log_transit",
    },
    ("customer_state",): {"state_transit": "log_transit"},
    ("seller_state", "customer_state"): {"lane_transit": "log_transit"},
    ("calendar_month",): {"season_transit": "log_transit"},
}
_BASE_FEATURES = (
    "log_estimate",
    "log_shipping_limit",
    "log_lines",
    "log_freight",
    "log_weight",
    "several_sellers",
    "same_state",
)


def purchase_features(
    stages: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Add basket, route, shipping deadline and delivery estimate features to every order."""
    baskets = basket_features(
        items.join(products, "product_id", "left"),
        F.max(safe_log1p("product_weight_g")).alias("log_weight"),
        F.max("shipping_limit_date").alias("shipping_limit"),
    )
    return (
        with_customer(stages.join(baskets, "order_id", "left"), customers)
        .join(sellers, "seller_id", "left")
        .withColumns(
            {
                "log_estimate": safe_log1p(
                    elapsed_hours(PURCHASED_AT, ESTIMATED_DELIVERY_AT) / 24
                ),
                "log_shipping_limit": safe_log1p(
                    elapsed_hours(PURCHASED_AT, "shipping_limit") / 24
                ),
                "same_state": col("seller_state") == col("customer_state"),
                "calendar_month": month(PURCHASED_AT),
            }
        )
    )


def _build_feature_vectors(orders: DataFrame, cutoff: str, label: Column) -> DataFrame:
    """Build the training and scoring rows, each with `order_id`, `label` and a feature vector."""
    cutoff_ts = timestamp_literal(cutoff)
    is_training = (
        (col(PURCHASED_AT) < cutoff_ts)
        & (col(DELIVERED_AT) < cutoff_ts)
        & label.isNotNull()
    )
    group_cols = {column for group in _GROUP_EFFECTS for column in group}
    dataset = orders.filter(is_training | (col(PURCHASED_AT) >= cutoff_ts)).select(
        "order_id",
        (col(PURCHASED_AT) < cutoff_ts).alias("training"),
        label.alias("label"),
        safe_log1p("seller_handling_days").alias("log_handling"),
        safe_log1p("transit_days").alias("log_transit"),
        *sorted(group_cols),
        *_BASE_FEATURES,
    )
    feature_cols = [
        *_BASE_FEATURES,
        *(name for encodings in _GROUP_EFFECTS.values() for name in encodings),
    ]
    return with_feature_vector(
        with_group_effects(dataset, _GROUP_EFFECTS), feature_cols, "order_id", "label"
    )


def predict_late_delivery(orders: DataFrame, cutoff: str) -> DataFrame:
    """Predict the probability of late delivery for orders purchased on or after the cutoff.

    `orders` is the output of `purchase_features`. `is_late` holds the actual outcome, if known.
    """
    vectors = _build_feature_vectors(orders, cutoff, missed_estimate())
    predictions = predict_probability(vectors, "label", "late_probability")
    return predictions.select(
        "order_id", "late_probability", col("label").alias("is_late")
    )


def estimate_delivery_days(
    orders: DataFrame, cutoff: str, coverage_percent: int = 90
) -> DataFrame:
    """Return predicted and promised delivery days for orders purchased on or after the cutoff.

    `orders` is the output of `purchase_features`. The model is linear in log days, where residuals
    are roughly symmetric, so it estimates the median. `promised_days` adds a margin that covers
    `coverage_percent` of the training orders. Both estimates are zero if the training set is
    empty. `actual_days` holds the observed duration.
    """
    vectors = _build_feature_vectors(orders, cutoff, col("total_delivery_days"))
    train_df = vectors.filter("training").withColumn(
        "log_days", log1p(_clip_at_zero(col("label")))
    )
    scoring_df = vectors.filter("NOT training")
    margin = 0.0
    if train_df.isEmpty():
        scoring_df = scoring_df.withColumn("prediction", lit(0.0))
    else:
        model = LinearRegression(
            labelCol="log_days", regParam=1e-4, solver="normal"
        ).fit(train_df)
        residual = F.round(col("log_days") - col("prediction"), 3).alias("error")
        residuals = model.transform(train_df).select(residual)
        margins = discrete_percentiles(
            residuals, [], "error", {"margin": coverage_percent}
        )
        scoring_df = model.transform(scoring_df)
        margin = max(margins.first()["margin"], 0.0)
    return scoring_df.select(
        "order_id",
        _clip_at_zero(expm1("prediction")).alias("predicted_days"),
        _clip_at_zero(expm1(col("prediction") + margin)).alias("promised_days"),
        col("label").alias("actual_days"),
    )


def _clip_at_zero(days: Column) -> Column:
    return greatest(days, lit(0.0))
