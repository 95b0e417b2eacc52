"""Reconciliation of monetary amounts between tables, exact to the cent."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ordertrail.functions.measures import to_cents, money_sum_or_zero
from ordertrail.operators.joins import union_all


def reconcile_revenue(
    marts: Mapping[str, tuple[DataFrame, str]], items: DataFrame
) -> DataFrame:
    """Compare each mart's total revenue to the sum of all item prices.

    `marts` maps each name to a (DataFrame, revenue column) pair. A negative difference is revenue
    dropped by the mart's joins and filters; a positive difference is double-counted revenue.
    """
    mart_totals = union_all(
        df.agg(
            lit(name).alias("mart_name"),
            money_sum_or_zero(column).alias("mart_revenue"),
        )
        for name, (df, column) in marts.items()
    )
    comparison = mart_totals.withColumn(
        "source_revenue", items.agg(money_sum_or_zero("price")).scalar()
    )
    difference = (to_cents("mart_revenue") - to_cents("source_revenue")) / 100
    return comparison.withColumn("difference", difference)


def _cents_or_zero(column: str) -> Column:
    return coalesce(to_cents(column), lit(0))


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders with no items, no payments, or payments that differ from price plus freight.

    Line items and payments are deduplicated, and null amounts are treated as zero.
    """
    amounts_due = items.select(
        "order_id",
        col("order_item_id").alias("entry"),
        (_cents_or_zero("price") + _cents_or_zero("freight_value")).alias("due"),
    )
    amounts_paid = payments.select(
        "order_id",
        col("payment_sequential").alias("entry"),
        _cents_or_zero("payment_value").alias("paid"),
    )
    balances = (
        amounts_due.unionByName(amounts_paid, allowMissingColumns=True)
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"))
    )
    mismatch_type = (
        when(col("paid").isNull(), "no_payment")
        .when(col("due").isNull(), "no_items")
        .when(col("paid") > col("due"), "overpaid")
        .when(col("paid") < col("due"), "underpaid")
    )
    return (
        balances.withColumn("finding", mismatch_type)
        .dropna(subset="finding")
        .fillna(0, ["due", "paid"])
        .select(
            "order_id",
            (col("due") / 100).alias("amount_due"),
            (col("paid") / 100).alias("amount_paid"),
            ((col("paid") - col("due")) / 100).alias("difference"),
            "finding",
        )
    )
