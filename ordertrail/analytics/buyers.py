"""Buyer analytics. Customer ids are generated per order; the account id is stable across orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    lead,
    lit,
    min_by,
    months_between,
    row_number,
    struct,
    to_date,
)

from ordertrail.functions.delivery import order_month
from ordertrail.operators.components import connected_components
from ordertrail.operators.joins import skew_join
from ordertrail.session import materialize
from ordertrail.warehouse.staging import PURCHASED_AT
from ordertrail.warehouse.star import with_customer

BUYER = "customer_unique_id"


def _get_buyer_purchases(stages: DataFrame, customers: DataFrame) -> DataFrame:
    orders = with_customer(stages, customers, BUYER, how="inner")
    return orders.filter(col(PURCHASED_AT).isNotNull() & col(BUYER).isNotNull())


def retention_cohorts(stages: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month."""
    buyer_months = (
        _get_buyer_purchases(stages, customers).groupBy(BUYER, order_month()).count()
    )
    cohort_month = F.min("order_month").over(Window.partitionBy(BUYER))
    months_since = months_between("order_month", "cohort_month").cast("int")
    # Every buyer is active in their first month, so that month's count is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        buyer_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.sum("count").alias("order_count"), count("*").alias("active_buyers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def repurchase_by_first_delivery(
    stages: DataFrame, customers: DataFrame, within_days: int = 180
) -> DataFrame:
    """Compute the repurchase rate by the delivery status of each buyer's first order.

    Same-day orders are not repurchases. Buyers observed for less than `within_days` are excluded.
    """
    purchase_date = to_date(PURCHASED_AT)
    max_date = stages.agg(F.max(purchase_date)).scalar()
    buyer_window = Window.partitionBy(BUYER).orderBy("day")
    first_purchases = (
        _get_buyer_purchases(stages, customers)
        .groupBy(BUYER, purchase_date.alias("day"))
        .agg(
            min_by("delivery_status", struct(PURCHASED_AT, "order_id")).alias(
                "delivery_status"
            )
        )
        .withColumns(
            {
                "visit": row_number().over(buyer_window),
                "next": lead("day").over(buyer_window),
            }
        )
        .filter((col("visit") == 1) & (datediff(max_date, "day") >= within_days))
    )
    return (
        first_purchases.groupBy("delivery_status")
        .agg(
            count("*").alias("buyer_count"),
            count_if(datediff("next", "day") <= within_days).alias("returning_count"),
        )
        .withColumn("repurchase_rate", col("returning_count") / col("buyer_count"))
    )


def _find_multivalued_reviews(df: DataFrame, column: str) -> DataFrame:
    """Return reviews with multiple distinct values in `column`, with the minimum as `smallest`."""
    return (
        df.groupBy("review_id")
        .agg(F.min(column).alias("smallest"), F.max(column).alias("largest"))
        .filter(col("smallest") != col("largest"))
    )


def resolve_customer_identities(
    customers: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Resolve customer ids into identity groups, each keyed by its smallest customer id.

    Two ids are linked if they share an account or if one review covers orders from both. Links are
    transitive, so each group is a connected component.
    """
    # Map each account to a single node, so the graph only needs edges for shared reviews.
    node = coalesce(concat(lit("a"), BUYER), concat(lit("c"), "customer_id"))
    customer_nodes = customers.select("customer_id", BUYER, node.alias("node"))

    # Only reviews that cover multiple orders can produce edges, and these are rare.
    multi_order_reviews = materialize(_find_multivalued_reviews(reviews, "order_id"))
    review_nodes = materialize(
        reviews.join(multi_order_reviews, "review_id", "left_semi")
        .join(orders, "order_id")
        .join(customer_nodes, "customer_id")
        .select("review_id", "node")
    )
    # Connect each node to its review's smallest node to avoid generating all pairs.
    edges = skew_join(
        review_nodes,
        _find_multivalued_reviews(review_nodes, "node"),
        "review_id",
        "inner",
    )
    components = connected_components(
        edges.select("node", "smallest").toDF("source", "target")
    )

    customer_components = customer_nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    groups = customer_components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct(BUYER).alias("account_count"),
    )
    identities = skew_join(
        customer_components.select("customer_id", "component"),
        groups,
        "component",
        "inner",
    )
    return identities.drop("component")
