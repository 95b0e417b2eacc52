"""Customer support alerts for negative reviews of late deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from ordertrail.functions.dates import MICROS_PER_HOUR, elapsed_micros
from ordertrail.functions.delivery import missed_estimate
from ordertrail.sinks.table import Table
from ordertrail.streaming.runner import start_foreach_batch
from ordertrail.warehouse.staging import DELIVERED_AT, stage_orders

_ALERT_KEY = ["order_id", "review_id"]


def start_review_alerts(
    orders: DataFrame,
    reviews: DataFrame,
    target: Table,
    *,
    within_days: int = 30,
    salts: int = 8,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert alerts for reviews scored 1 or 2 and answered within `within_days` of a late delivery.

    Both inputs are streams of raw rows, and either side of the join may arrive first. An edited
    review remains a single alert in `target`, with its lowest score and earliest answer time.

    Spark cannot split a hot key in a stream-stream join, so the join key is salted: an order's
    reviews are spread over `salts` state partitions, and the relatively few late orders are
    replicated to each. `salts` must not change for the lifetime of the checkpoint.
    """
    late_orders = (
        stage_orders(orders)
        .filter(missed_estimate())
        .select("order_id", col(DELIVERED_AT).alias("delivered_at"))
        .withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
    )
    salt_hash = F.hash("review_id", "review_answer_timestamp", spark_partition_id())
    negative_reviews = reviews.filter(col("review_score").isin(1, 2)).select(
        *_ALERT_KEY,
        "review_score",
        col("review_answer_timestamp").alias("first_answered_at"),
        pmod(salt_hash, lit(salts)).alias("salt"),
    )
    gap_micros = F.abs(elapsed_micros("delivered_at", "first_answered_at"))
    matches = negative_reviews.join(late_orders, ["order_id", "salt"]).filter(
        gap_micros <= within_days * 24 * MICROS_PER_HOUR
    )
    return start_foreach_batch(
        matches,
        lambda batch, _: _merge_alerts(batch, target),
        target,
        interval,
        mode="append",
    )


def _merge_alerts(matches: DataFrame, target: Table) -> None:
    # Taking the minimum of each column makes the merge idempotent.
    min_cols = ["review_score", "first_answered_at", "delivered_at"]
    alerts = matches.groupBy(*_ALERT_KEY).agg(
        *(F.min(name).alias(name) for name in min_cols)
    )
    if target.exists():
        merged_cols = {name: least(name, col("stored")[name]) for name in min_cols}
        alerts = (
            target.with_stored(alerts, _ALERT_KEY)
            .withColumns(merged_cols)
            .drop("stored")
        )
    target.upsert(alerts, _ALERT_KEY)
