"""Staging models: rename raw columns to warehouse conventions and drop loader metadata columns.

No rows are cleaned or filtered here. Each model is a list of SQL expressions used to build both its
DataFrame and its published view.
"""

from pyspark.sql import DataFrame

from ordertrail.functions.delivery import delivery_status_sql, stage_days_sql
from ordertrail.schemas import SOURCE_TABLES

PURCHASED_AT = "order_purchase_at"
APPROVED_AT = "order_approved_at"
CARRIER_HANDOFF_AT = "order_delivered_carrier_at"
DELIVERED_AT = "order_delivered_customer_at"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_at"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    CARRIER_HANDOFF_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    f"order_purchase_timestamp AS {PURCHASED_AT}",
    APPROVED_AT,
    f"order_delivered_carrier_date AS {CARRIER_HANDOFF_AT}",
    f"order_delivered_customer_date AS {DELIVERED_AT}",
    f"order_estimated_delivery_date AS {ESTIMATED_DELIVERY_AT}",
)
DELIVERY_STAGE_COLUMNS = (
    "*",
    f"{stage_days_sql(PURCHASED_AT, APPROVED_AT)} AS approval_delay_days",
    f"{stage_days_sql(APPROVED_AT, CARRIER_HANDOFF_AT)} AS seller_handling_days",
    f"{stage_days_sql(CARRIER_HANDOFF_AT, DELIVERED_AT)} AS transit_days",
    f"{stage_days_sql(PURCHASED_AT, DELIVERED_AT)} AS total_delivery_days",
    f"{stage_days_sql(ESTIMATED_DELIVERY_AT, DELIVERED_AT)} AS delivery_delay_days",
    f"{delivery_status_sql(DELIVERED_AT, ESTIMATED_DELIVERY_AT)} AS delivery_status",
)
ITEM_COLUMNS = tuple(SOURCE_TABLES["order_items"].names)
REVIEW_COLUMNS = tuple(
    name
    for name in SOURCE_TABLES["order_reviews"].names
    if not name.startswith("review_comment")
)
CUSTOMER_COLUMNS = tuple(SOURCE_TABLES["customers"].names)
SELLER_COLUMNS = tuple(SOURCE_TABLES["sellers"].names)
PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_category_name_english",
    *SOURCE_TABLES["products"].names[2:],
)


def stage_orders(orders: DataFrame) -> DataFrame:
    """Rename order timestamps to `..._at`, preserving extra columns such as a version."""
    extra_cols = [
        name
        for name in orders.columns
        if name not in SOURCE_TABLES["shop_orders"].names
    ]
    return orders.selectExpr(*ORDER_COLUMNS, *extra_cols)


def build_delivery_stages(orders: DataFrame) -> DataFrame:
    """Stage the orders and add the five stage durations and the delivery status.

    Each duration is truncated independently, so the stages may not sum to the total.
    """
    return stage_orders(orders).selectExpr(*DELIVERY_STAGE_COLUMNS)


def stage_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add each product's English category name, or null if there is no translation."""
    return products.join(translations, "product_category_name", "left").select(
        *PRODUCT_COLUMNS
    )
