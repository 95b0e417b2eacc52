"""Schemas for the marketplace tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
TIMESTAMP = TimestampNTZType()

# Candidate types for schema inference when a load has no declared schema.
INFERRED_TYPES = {
    "string": STRING,
    "bigint": LONG,
    "double": DOUBLE,
    "timestamp": TIMESTAMP,
    "boolean": BooleanType(),
    "binary": BinaryType(),
}


def type_name(data_type: DataType) -> str:
    """Return the name of `data_type` in `INFERRED_TYPES`."""
    return next(
        name for name, inferred in INFERRED_TYPES.items() if inferred == data_type
    )


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_ORDER_COLUMNS = {
    "order_id": STRING,
    "customer_id": STRING,
    "order_status": STRING,
    "order_purchase_timestamp": TIMESTAMP,
    "order_approved_at": TIMESTAMP,
    "order_delivered_carrier_date": TIMESTAMP,
    "order_delivered_customer_date": TIMESTAMP,
    "order_estimated_delivery_date": TIMESTAMP,
}

# The nine tables exported by the marketplace. The "lenght" typo comes from the source data.
SOURCE_TABLES = {
    "shop_orders": columns(**_ORDER_COLUMNS),
    "order_items": columns(
        order_id=STRING,
        order_item_id=LONG,
        product_id=STRING,
        seller_id=STRING,
        shipping_limit_date=TIMESTAMP,
        price=MONEY,
        freight_value=MONEY,
    ),
    "order_payments": columns(
        order_id=STRING,
        payment_sequential=LONG,
        payment_type=STRING,
        payment_installments=LONG,
        payment_value=MONEY,
    ),
    "order_reviews": columns(
        review_id=STRING,
        order_id=STRING,
        review_score=LONG,
        review_comment_title=STRING,
        review_comment_message=STRING,
        review_creation_date=TIMESTAMP,
        review_answer_timestamp=TIMESTAMP,
    ),
    "customers": columns(
        customer_id=STRING,
        customer_unique_id=STRING,
        customer_zip_code_prefix=STRING,
        customer_city=STRING,
        customer_state=STRING,
    ),
    "sellers": columns(
        seller_id=STRING,
        seller_zip_code_prefix=STRING,
        seller_city=STRING,
        seller_state=STRING,
    ),
    "products": columns(
        product_id=STRING,
        product_category_name=STRING,
        product_name_lenght=LONG,
        product_description_lenght=LONG,
        product_photos_qty=LONG,
        product_weight_g=DOUBLE,
        product_length_cm=DOUBLE,
        product_height_cm=DOUBLE,
        product_width_cm=DOUBLE,
    ),
    "geolocation": columns(
        geolocation_zip_code_prefix=STRING,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=STRING,
        geolocation_state=STRING,
    ),
    "product_category_name_translation": columns(
        product_category_name=STRING,
        product_category_name_english=STRING,
    ),
}

# Order change feed: each row is a full snapshot of an order.
ORDER_UPDATES = columns(
    update_id=LONG, **_ORDER_COLUMNS, updated_at=TIMESTAMP, arrived_at=TIMESTAMP
)

# Change feed columns that sort an order's versions from oldest to newest.
ORDER_VERSION = ("updated_at", "update_id")

# JSON Lines exports, with one document per line.
DOCUMENT_LINES = columns(line_id=LONG, collection_name=STRING, doc_json=STRING)

# Incremental exports: each line is a full document snapshot with the time it became available.
DOCUMENT_CHANGES = columns(
    line_id=LONG, collection_name=STRING, doc_json=STRING, exported_at=TIMESTAMP
)

# Unparsed CSV records, each with the header of its file.
CSV_RECORDS = columns(
    record_id=LONG, dataset_name=STRING, header_line=STRING, record_text=STRING
)

TABLES = {
    **SOURCE_TABLES,
    "order_updates": ORDER_UPDATES,
    "landing_documents": DOCUMENT_LINES,
    "document_changes": DOCUMENT_CHANGES,
    "csv_records": CSV_RECORDS,
}
