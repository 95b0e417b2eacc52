"""Extraction queries for exported documents, raw CSV records and the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, map_keys, sort_array

from ordertrail.schemas import SOURCE_TABLES, LONG
from ordertrail.sources import collections, csv_types
from ordertrail.sources.collections import KEY
from ordertrail.sources.cursor import Cursor, extract_rows
from ordertrail.sources.tables import TableFolder


def _read_landing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("landing_documents")


def collections_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the next 100 documents per collection since 2018-12-01, without the `audit` field."""
    batch = collections.extract_documents(
        _read_landing_documents(spark, data_dir),
        cursor=Cursor("updated_at", "2018-12-01", row_order="asc"),
        projection={"audit": False, KEY: False},
        limit=-100,
    )
    return batch.select(
        "collection_name",
        col("row_rank").cast("int").alias("row_rank"),
        col(KEY).alias("doc_id"),
        "updated_at",
        array_join(sort_array(map_keys("document")), ",").alias("field_names"),
    )


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract reviews with a score of at most 2, updated from 2018-11-15 until 2018-12-15."""
    field_names = ["order_id", "review_score", "review_comment_message"]
    reviews = collections.extract_documents(
        _read_landing_documents(spark, data_dir),
        ["order_reviews"],
        cursor=Cursor("updated_at", "2018-11-15", "2018-12-15"),
        where=collections.field("review_score", LONG) <= 2,
        projection=field_names,
    )
    schema = SOURCE_TABLES["order_reviews"]
    fields = [collections.field(name, schema[name].dataType) for name in field_names]
    return reviews.select(col(KEY).alias("doc_id"), *fields)


def collection_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the exported order items, cast to their declared schema."""
    schema = SOURCE_TABLES["order_items"]
    items = collections.extract_documents(
        _read_landing_documents(spark, data_dir), ["order_items"], schema=schema
    )
    return items.select("line_id", col(KEY).alias("doc_id"), *schema.names)


def document_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested shipping rules to one row per fee tier."""
    return collections.shipping_rule_tiers(_read_landing_documents(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column and count the values that match each candidate type."""
    records = TableFolder(spark, data_dir).read("csv_records")
    return csv_types.infer_types(csv_types.parse_record_cells(records)).drop(
        "stored_type"
    )


def incremental_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract delivered-status updates from 2018-11-15 until 2018-12-15.

    Updates at exactly 2018-12-01 00:00:00 are excluded.
    """
    cursor = Cursor("updated_at", "2018-11-15", "2018-12-15")
    is_delivered = col("order_status") == "delivered"
    predicate = is_delivered & (col("updated_at") != cursor.literal("2018-12-01"))
    updates = TableFolder(spark, data_dir).read("order_updates")
    return extract_rows(updates, cursor, where=predicate).drop("arrived_at")


def incremental_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract updates from 2018-12-15 back to 2018-11-15, numbered newest first."""
    cursor = Cursor(
        "updated_at", "2018-12-15", "2018-11-15", "backward", row_order="asc"
    )
    columns = ["update_id", "order_id", "order_status", "updated_at"]
    updates = TableFolder(spark, data_dir).read("order_updates").select(*columns)
    return extract_rows(updates, cursor, key=("update_id",)).select(
        "row_rank", *columns
    )
