"""Validation rules for finding raw rows that violate the models' assumptions."""

from ordertrail.quality.checks import ColumnRules

ORDER_STATUSES = (
    "created",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
REVIEW_SCORES = (1, 2, 3, 4, 5)
PAYMENT_TYPES = ("card", "wallet", "bank_slip", "gift_code")

SOURCE_RULES = {
    "shop_orders": [
        ColumnRules("order_id", unique=True),
        ColumnRules("customer_id", not_null=True, parent="customers"),
        ColumnRules("order_status", accepted=ORDER_STATUSES),
        ColumnRules("order_purchase_timestamp", not_null=True),
        ColumnRules("order_estimated_delivery_date", not_null=True),
    ],
    "order_items": [
        ColumnRules("order_id", parent="shop_orders"),
        ColumnRules("product_id", not_null=True, parent="products"),
        ColumnRules("seller_id", not_null=True, parent="sellers"),
        ColumnRules("price", not_null=True),
    ],
    "order_reviews": [
        ColumnRules("review_id", unique=True),
        ColumnRules("order_id", unique=True, parent="shop_orders"),
        ColumnRules("review_score", not_null=True, accepted=REVIEW_SCORES),
    ],
    "order_payments": [
        ColumnRules("order_id", parent="shop_orders"),
        ColumnRules("payment_type", accepted=PAYMENT_TYPES),
    ],
    "customers": [
        ColumnRules("customer_id", unique=True),
        ColumnRules("customer_unique_id", unique=True),
    ],
    "products": [
        ColumnRules(
            "product_category_name", parent="product_category_name_translation"
        ),
    ],
}
