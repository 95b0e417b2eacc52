"""Tests for landing, raw loads and full refresh, using synthetic valid and malformed records."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array

from ordertrail.ingest.csv_tables import load_csv_table
from ordertrail.ingest.landing import land_csv_files, read_rejected_records
from ordertrail.ingest.raw import load_raw_tables, load_report
from ordertrail.ingest.refresh import full_refresh, run_reports
from ordertrail.schemas import SOURCE_TABLES
from ordertrail.sources.collections import read_collections
from ordertrail.sources.tables import TableFolder
from ordertrail.warehouse.catalog import Warehouse
from tests.support import assert_same_rows, index_by_key, crash_at_commit

ORDER_HEADER = (
    "order_id,customer_id,order_purchase_timestamp,"
    "order_delivered_customer_date,order_estimated_delivery_date\n"
)
LATE_ORDER = "o1,c1,2018-01-02 00:00:00,2018-01-12 00:00:00,2018-01-10 00:00:00\n"


@pytest.fixture
def delivery(tmp_path):
    source_dir = tmp_path / "delivery"
    source_dir.mkdir()
    files = {
        "shop_orders.csv": ORDER_HEADER + LATE_ORDER * 2 + "o2,,2018-01-03 00:00:00\n",
        "order_items-1.csv": 'order_id,seller_id,price\no1,s1,10.50\no1,s1,"1,50"\no1,s1,5,oops\n',
        "order_items-2.csv": "price,order_id,seller_id\n4.00,o1,s1\n",
        "customers.csv": "customer_id,customer_state,customer_zip_code_prefix\nc1,XA,01037\n",
        "geolocation.csv": "geolocation_zip_code_prefix\n",
        "depots.csv": "depot\nnorth\n",
    }
    for name, text in files.items():
        (source_dir / name).write_text(text)
    return source_dir


def documents(spark, landing_dir, *names) -> list[dict]:
    return [
        json.loads(row.doc_json)
        for row in read_collections(spark, landing_dir, names).collect()
    ]


def test_landing_reports_counts_assigns_ids_and_quarantines_rejects(
    spark, delivery, tmp_path
):
    landing_dir = tmp_path / "landing"
    expected = [
        ("shop_orders", 3, 0),
        ("order_items", 3, 1),
        ("customers", 1, 0),
        ("geolocation", 0, 0),
    ]
    for _ in range(2):
        assert_same_rows(land_csv_files(spark, delivery, landing_dir), expected)

    assert (
        len({document["_id"]["$oid"] for document in documents(spark, landing_dir)})
        == 7
    )
    assert (
        documents(spark, landing_dir, "customers")[0]["customer_zip_code_prefix"]
        == "01037"
    )
    assert_same_rows(
        read_rejected_records(spark, landing_dir, "order_items"), [("o1,s1,5,oops",)]
    )


def test_landing_truncates_header_only_table_and_preserves_omitted_table(
    spark, delivery, tmp_path
):
    landing_dir = tmp_path / "landing"
    next_batch_dir = tmp_path / "later"
    land_csv_files(spark, delivery, landing_dir)
    next_batch_dir.mkdir()
    (next_batch_dir / "shop_orders.csv").write_text(ORDER_HEADER)

    with crash_at_commit():
        land_csv_files(spark, next_batch_dir, landing_dir)
    assert len(documents(spark, landing_dir, "shop_orders")) == 3

    assert_same_rows(
        land_csv_files(spark, next_batch_dir, landing_dir), [("shop_orders", 0, 0)]
    )
    assert documents(spark, landing_dir, "shop_orders") == []
    assert len(documents(spark, landing_dir, "customers")) == 1


def test_spark_ml_works_in_same_session_after_landing(
    spark, delivery, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    land_csv_files(spark, delivery, tmp_path / "landing")
    train_df = spark.range(4).select(
        array_to_vector(array("id")).alias("features"), "id"
    )
    assert (
        len(LinearRegression(labelCol="id").fit(train_df).transform(train_df).collect())
        == 4
    )


def test_csv_load_quarantines_rejected_records(delivery, table):
    items_df = load_csv_table(
        delivery, SOURCE_TABLES["order_items"], table, "order_items-*"
    )
    assert_same_rows(
        items_df.select("price"), [(Decimal("10.50"),), (None,), (Decimal("4.00"),)]
    )
    assert_same_rows(
        table.read_quarantine().select("rejected_record"), [("o1,s1,5,oops",)]
    )


def test_raw_load_casts_columns_and_adds_lineage(spark, tmp_path):
    valid_json = '{"_id":{"$oid":"ab"},"order_item_id":3.0,"shipping_limit_date":"2018-01-02 03:04:05"}'
    for name, lines in {
        "order_items": [valid_json, valid_json, valid_json[:-5], "{}"],
        "notes": [valid_json],
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.jsonl").write_text("\n".join(lines))
    raw = Warehouse.temporary(spark).raw

    for load_id in ("monday", "tuesday"):
        assert load_raw_tables(tmp_path, raw, load_id=load_id) == ["order_items"]

    loaded_df = raw.read("order_items")
    assert_same_rows(
        loaded_df.select("_id", "_load_id", "order_item_id", "shipping_limit_date"),
        [("ab", "tuesday", 3, datetime(2018, 1, 2, 3, 4, 5))] * 2,
    )
    assert len(index_by_key(loaded_df, "_row_id")) == 2
    rejected_df = raw.stored("order_items").read_quarantine().select("rejected_line")
    assert_same_rows(rejected_df, [(valid_json[:-5],), ("{}",)])
    report = index_by_key(load_report(raw, ["order_items"]), "column_name")
    assert report["price"][2:] == (2, 2, 2) and report["order_item_id"].null_count == 0


def test_full_refresh_resumes_after_crash(spark, delivery):
    warehouse = Warehouse.temporary(spark)

    def read_kpis():
        mart_df = warehouse.read("mart_delivery_kpis")
        return mart_df.select(
            "order_month", "order_count", "late_count", "total_revenue"
        )

    report = full_refresh(delivery, warehouse, run_id="first")
    assert not report.passed
    assert_same_rows(read_kpis(), [(date(2018, 1, 1), 2, 2, 29.0)])

    (delivery / "shop_orders.csv").write_text(ORDER_HEADER + LATE_ORDER)
    with crash_at_commit("mart_delivery_kpis"):
        full_refresh(delivery, warehouse, run_id="second")
    assert_same_rows(read_kpis(), [(date(2018, 1, 1), 2, 2, 29.0)])

    full_refresh(delivery, warehouse, run_id="second")
    assert_same_rows(read_kpis(), [(date(2018, 1, 1), 1, 1, 14.5)])
    assert warehouse.core.stored("fact_orders").snapshot().version == 2

    metrics = {row[:4]: row.value for row in run_reports(warehouse).read().collect()}
    assert metrics["first", "test", "fact_orders.order_id", "unique_failures"] == 1
    assert metrics["second", "model", "fact_orders", "row_count"] == 1
    assert metrics["second", "landing", "order_items", "rejected_count"] == 1


def test_missing_source_path_raises_file_not_found(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    missing_path = str(tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError):
        full_refresh(missing_path, warehouse)
    with pytest.raises(FileNotFoundError):
        load_raw_tables(missing_path, warehouse.raw)
    with pytest.raises(FileNotFoundError):
        warehouse.link_raw_tables(TableFolder(spark, missing_path), ["shop_orders"])
    with pytest.raises(FileNotFoundError):
        TableFolder(spark, missing_path).stream("order_updates")
