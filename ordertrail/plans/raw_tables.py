"""Queries that sync the raw tables and downstream warehouse from document store exports.

The exports arrive in three batches: the initial export, the changes exported before
`SECOND_DELIVERY_END`, and the remaining changes.
"""

from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from ordertrail.functions.dates import timestamp_literal
from ordertrail.ingest import refresh
from ordertrail.ingest.raw import SYNC_OPTIONS, LoadOptions, load_raw_tables
from ordertrail.operators.joins import union_all
from ordertrail.plans.inputs import create_reader
from ordertrail.schemas import SOURCE_TABLES
from ordertrail.sources.collections import KEY, UPDATED_AT
from ordertrail.warehouse.catalog import Warehouse

SECOND_DELIVERY_END = "2019-01-16"
PERSONAL_FIELDS = (
    "customer_unique_id",
    "customer_zip_code_prefix",
    "seller_zip_code_prefix",
    "review_comment_title",
    "review_comment_message",
)


def _read_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    read = create_reader(spark, data_dir)
    before_cutoff = col("exported_at") < timestamp_literal(SECOND_DELIVERY_END)
    changes = (
        read("document_changes").filter(cond).drop("exported_at")
        for cond in (before_cutoff, ~before_cutoff)
    )
    return [read("landing_documents"), *changes]


def _read_cumulative_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the cumulative export lines available after each batch."""
    return list(
        accumulate(
            _read_deliveries(spark, data_dir), lambda acc, df: acc.unionByName(df)
        )
    )


def collection_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders after three cursor-based incremental merges of their collection."""
    name = "shop_orders"
    raw = Warehouse.temporary(spark).raw
    for lines in _read_cumulative_deliveries(spark, data_dir):
        load_raw_tables(lines, raw, SYNC_OPTIONS, collections=[name])
    return raw.read(name).select(
        col(KEY).alias("doc_id"),
        *SOURCE_TABLES[name].names,
        UPDATED_AT,
        col("_load_number").alias("run_number"),
    )


def raw_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reviews after loading successive batches in replace, append and merge mode."""
    name = "order_reviews"
    raw = Warehouse.temporary(spark).raw
    modes = "replace", "append", "merge"
    for mode, lines in zip(modes, _read_deliveries(spark, data_dir), strict=True):
        load_raw_tables(lines, raw, LoadOptions(mode), collections=[name], load_id=mode)
    return raw.read(name).select(
        col("_load_number").alias("load_number"),
        col(KEY).alias("doc_id"),
        *SOURCE_TABLES[name].names,
        UPDATED_AT,
    )


def selective_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a limited load of three collections without PII, resume it and list the stored rows."""
    names = ("customers", "order_reviews", "sellers")
    raw = Warehouse.temporary(spark).raw
    lines = create_reader(spark, data_dir)("landing_documents")
    for limit in (100, None):
        options = replace(
            SYNC_OPTIONS, projection=dict.fromkeys(PERSONAL_FIELDS, False), limit=limit
        )
        load_raw_tables(lines, raw, options, collections=names)

    def summarize_documents(name: str) -> DataFrame:
        non_null_columns = (
            when(col(column).isNotNull(), column)
            for column in sorted(SOURCE_TABLES[name].names)
        )
        return raw.read(name).select(
            lit(name).alias("collection_name"),
            col(KEY).alias("doc_id"),
            UPDATED_AT,
            col("_load_number").alias("run_number"),
            concat_ws(",", *non_null_columns).alias("filled_columns"),
        )

    return union_all(map(summarize_documents, names))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product delivery mart after three incremental refreshes of the whole warehouse."""
    warehouse = Warehouse.temporary(spark)
    for lines in _read_cumulative_deliveries(spark, data_dir):
        refresh.incremental_refresh(lines, warehouse)
    return warehouse.read("mart_pdt_delivery")
