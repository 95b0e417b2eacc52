"""Order features and preprocessing shared by the predictive models.

DataFrames here carry a boolean `training` column. All fitted statistics, including group effects
and imputed values, are computed from training rows only.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    struct,
    when,
)

from ordertrail.operators.joins import null_safe_join
from ordertrail.session import materialize, run_concurrently

# Smoothing strength: each group gets this many pseudo-observations at the global mean.
_PRIOR_ROWS = 5


def safe_log1p(value: Column | str) -> Column:
    """Return log(1 + value) to compress long tails, or null for negative or non-finite values."""
    value = col(value) if isinstance(value, str) else value
    return when((value >= 0) & (value < float("inf")), log1p(value))


def basket_features(items: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each order's size, price, freight and first item's seller, plus `extra_aggs`."""
    return items.groupBy("order_id").agg(
        safe_log1p(F.count("*")).alias("log_lines"),
        safe_log1p(avg("price")).alias("log_price"),
        safe_log1p(avg("freight_value")).alias("log_freight"),
        (F.min("seller_id") != F.max("seller_id")).alias("several_sellers"),
        min_by("seller_id", "order_item_id").alias("seller_id"),
        *extra_aggs,
    )


def with_group_effects(
    df: DataFrame, effects: Mapping[tuple[str, ...], Mapping[str, str]]
) -> DataFrame:
    """Add target encodings: each group's training mean minus the global training mean.

    `effects` maps grouping columns to {output column: target column}. Small groups are shrunk
    toward zero. Training rows use leave-one-out encoding to prevent target leakage.
    """
    materialized_df = encoded_df = materialize(df)
    train_df = materialized_df.filter("training")
    targets = sorted(
        {target for encodings in effects.values() for target in encodings.values()}
    )
    means = train_df.agg(*(avg(target).alias(target) for target in targets)).first()

    def center(target: str) -> Column:
        return when(col("training"), col(target) - (means[target] or 0.0))

    def encode_target(target: str) -> Column:
        loo_sum = col(f"_sums.{target}.total") - coalesce(center(target), lit(0.0))
        loo_count = col(f"_sums.{target}.rows") - center(target).isNotNull().cast("int")
        return coalesce(loo_sum / (loo_count + _PRIOR_ROWS), lit(0.0))

    def aggregate_target(target: str) -> Column:
        total = F.sum(center(target))
        count = F.count(center(target))
        return struct(total.alias("total"), count.alias("rows")).alias(target)

    # Materialize the sums so Spark knows their size and avoids shuffling orders by state or month.
    def compute_group_sums(group_cols: tuple[str, ...]) -> DataFrame:
        sums = struct(*map(aggregate_target, effects[group_cols].values())).alias(
            "_sums"
        )
        return materialize(train_df.groupBy(*group_cols).agg(sums))

    all_sums = run_concurrently(df.sparkSession, compute_group_sums, effects)
    for (group_cols, encodings), sums in zip(effects.items(), all_sums, strict=True):
        columns = {name: encode_target(target) for name, target in encodings.items()}
        encoded_df = (
            null_safe_join(encoded_df, sums, group_cols)
            .withColumns(columns)
            .drop("_sums")
        )
    return encoded_df


def with_feature_vector(
    df: DataFrame, feature_cols: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Assemble a `features` vector column and return it with `training` and `passthrough_cols`.

    Nulls are imputed with the training mean. Values are clipped to the training range so that
    outliers cannot produce extreme predictions.
    """
    numeric_cols = [col(name).cast("double").alias(name) for name in feature_cols]
    materialized_df = materialize(
        df.select("training", *passthrough_cols, *numeric_cols)
    )
    summaries = [array(F.min(name), avg(name), F.max(name)) for name in feature_cols]
    train_stats = materialized_df.filter("training").agg(*summaries).first()
    values = []
    for name, summary in zip(feature_cols, train_stats, strict=True):
        low, mean, high = (lit(stat or 0.0) for stat in summary)
        values.append(least(greatest(coalesce(name, mean), low), high))
    return materialized_df.select(
        "training", *passthrough_cols, array_to_vector(array(*values)).alias("features")
    )


def predict_probability(
    vectors: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Fit a logistic regression on a boolean label and predict probabilities for non-training rows.

    The probability defaults to 0.5 if the training set is empty.
    """
    train_df = vectors.filter("training")
    scoring_df = vectors.filter("NOT training")
    if train_df.isEmpty():
        return scoring_df.withColumn(output_col, lit(0.5))
    estimator = LogisticRegression(family="binomial", regParam=0.001, tol=1e-5)
    model = estimator.fit(train_df.withColumn("label", col(label_col).cast("double")))
    return model.transform(scoring_df).withColumn(
        output_col, vector_to_array(col("probability"))[1]
    )
