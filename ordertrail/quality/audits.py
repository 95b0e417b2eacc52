"""Registry of warehouse audits. Each takes a reader function for the raw tables and models."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ordertrail.quality import checks, profiles, reconciliation
from ordertrail.quality.source_rules import SOURCE_RULES
from ordertrail.sources.tables import ReadTable
from ordertrail.warehouse.models import MODELS

# Models whose row counts serve as the first sanity check after a run.
COUNTED_MODELS = (
    "stg_orders",
    "stg_order_items",
    "stg_order_reviews",
    "stg_customers",
    "int_order_delivery_stages",
    "dim_customer",
    "dim_date",
    "fact_orders",
    "mart_delivery_kpis",
    "mart_satisfaction_by_delivery",
    "mart_monthly_sales",
)

# Marts that report revenue, as display name -> (model, revenue column).
REVENUE_MARTS = {
    "monthly_sales": ("mart_monthly_sales", "total_revenue"),
    "delivery_kpis": ("mart_delivery_kpis", "total_revenue"),
    "seller_performance": ("mart_seller_performance", "total_revenue"),
    "seller_item_outcomes": ("mart_seller_perf", "seller_total_revenue"),
    "state_revenue_risk": ("mart_state_revenue_risk", "total_revenue"),
    "top_state_outcomes": ("mart_delivery_revenue_risk", "revenue"),
    "revenue_sunburst": ("mart_delivery_sunburst", "revenue"),
}


def _row_counts(read: ReadTable) -> DataFrame:
    tables = {(MODELS[name].namespace, name): read(name) for name in COUNTED_MODELS}
    return profiles.row_counts(tables)


def _mart_reconciliation(read: ReadTable) -> DataFrame:
    marts = {
        name: (read(model), column) for name, (model, column) in REVENUE_MARTS.items()
    }
    return reconciliation.reconcile_revenue(marts, read("order_items"))


def _payment_reconciliation(read: ReadTable) -> DataFrame:
    return reconciliation.reconcile_payments(
        read("order_items"), read("order_payments")
    )


AUDITS: dict[str, Callable[[ReadTable], DataFrame]] = {
    "row_counts": _row_counts,
    "null_profile": lambda read: profiles.null_profile(read("fact_orders")),
    "date_coverage": lambda read: profiles.date_coverage(read("fact_orders")),
    "check_unique": lambda read: checks.find_duplicate_keys(read, SOURCE_RULES),
    "check_not_null": lambda read: checks.find_missing_values(
        read, SOURCE_RULES, "order_id"
    ),
    "check_relationships": lambda read: checks.find_orphaned_values(read, SOURCE_RULES),
    "check_accepted_values": lambda read: checks.find_unaccepted_values(
        read, SOURCE_RULES
    ),
    "mart_reconciliation": _mart_reconciliation,
    "payment_reconciliation": _payment_reconciliation,
}
