"""Cluster established sellers by order volume and service quality."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log, stddev_pop, when

from ordertrail.session import materialize, run_concurrently

_SERVICE_METRICS = ("late_shipping_pct", "late_delivery_pct", "avg_delivery_days")


def seller_segments(
    seller_performance: DataFrame,
    num_segments: int = 4,
    min_orders: int = 20,
    restarts: int = 4,
) -> DataFrame:
    """Assign a zero-based `segment` to sellers with at least `min_orders` and no missing metrics.

    Runs k-means on the three service metrics and the log order count, each scaled to unit
    variance. Fits `restarts` seeded models and keeps the one with the lowest training cost.
    """
    eligible_sellers = seller_performance.filter(col("order_count") >= min_orders)
    sellers = materialize(
        eligible_sellers.select("seller_id", "order_count", *_SERVICE_METRICS).dropna()
    )

    features = [*map(col, _SERVICE_METRICS), log("order_count")]
    stddev_exprs = [
        when(F.min(value) < F.max(value), stddev_pop(value)) for value in features
    ]
    stddevs = sellers.agg(*stddev_exprs).first()
    scaled = [
        value / scale for value, scale in zip(features, stddevs, strict=True) if scale
    ]
    if not scaled:
        return sellers.withColumn("segment", lit(0))
    vectors = sellers.withColumn("features", array_to_vector(array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments, seed=seed, initSteps=3, maxIter=100, tol=0.005
        )
        return estimator.setPredictionCol("segment").fit(vectors)

    models = run_concurrently(vectors.sparkSession, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
