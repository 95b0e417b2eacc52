"""Predict low review scores and estimate the effect of delivery delays on scores."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when

from ordertrail.functions.dates import timestamp_literal
from ordertrail.functions.delivery import STAGE_DAYS, missed_estimate
from ordertrail.ml.features import (
    basket_features,
    safe_log1p,
    predict_probability,
    with_feature_vector,
    with_group_effects,
)
from ordertrail.session import materialize, create_local_dataframe
from ordertrail.warehouse.staging import DELIVERED_AT, ORDER_TIMESTAMP_COLUMNS


def predict_low_reviews(
    order_facts: DataFrame, items: DataFrame, cutoff: str
) -> DataFrame:
    """Predict the probability of a mean review score <= 2 for orders delivered since the cutoff.

    The model trains on reviewed orders delivered before the cutoff and never uses the reviews of
    the orders it predicts. `is_low` holds the actual outcome where a review score exists.
    """
    is_low = col("avg_review_score") <= 2
    delay = col("delivery_delay_days")
    is_training = col(DELIVERED_AT) < timestamp_literal(cutoff)
    delivery_features = {
        "missed_estimate": missed_estimate(),
        "log_days_late": when(delay < 0, 0.0).otherwise(safe_log1p(delay)),
        "log_days": safe_log1p("total_delivery_days"),
    }
    basket_cols = ["log_lines", "log_price", "several_sellers"]
    dataset = (
        order_facts.filter(~is_training | (is_training & is_low.isNotNull()))
        .join(basket_features(items), "order_id", "left")
        .select(
            "order_id",
            "seller_id",
            is_training.alias("training"),
            is_low.alias("is_low"),
            is_low.cast("double").alias("low_share"),
            *(value.alias(name) for name, value in delivery_features.items()),
            *basket_cols,
        )
    )
    encoded_df = with_group_effects(
        dataset, {("seller_id",): {"seller_lows": "low_share"}}
    )
    feature_cols = [*delivery_features, *basket_cols, "seller_lows"]
    vectors = with_feature_vector(encoded_df, feature_cols, "order_id", "is_low")
    predictions = predict_probability(vectors, "is_low", "low_probability")
    return predictions.select("order_id", "low_probability", "is_low")


def review_score_effects(order_facts: DataFrame) -> DataFrame:
    """Estimate the change in review score per day in each stage and for a late delivery.

    Fits ordinary least squares on orders that have a review score and all five timestamps.
    """
    terms = [*STAGE_DAYS.values(), "is_late"]
    orders = materialize(
        order_facts.dropna(subset=[*ORDER_TIMESTAMP_COLUMNS, "avg_review_score"])
        .withColumn("is_late", missed_estimate().cast("double"))
        .select(*terms, col("avg_review_score").alias("label"))
    )
    order_count = orders.count()
    coefficients = [None] * (len(terms) + 1)
    if order_count:
        vectors = orders.withColumn("features", array_to_vector(array(*terms)))
        model = LinearRegression(solver="normal").fit(vectors)
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    term_coefficients = zip(["intercept", *terms], coefficients, strict=True)
    return create_local_dataframe(
        order_facts.sparkSession,
        [(term, coefficient, order_count) for term, coefficient in term_coefficients],
        "term string, coefficient double, order_count bigint",
    )
