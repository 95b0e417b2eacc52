"""Tests for warehouse models against hand-calculated results, and for the warehouse build."""

import re
from datetime import date

import pytest

from ordertrail.plans.inputs import create_reader
from ordertrail.quality import checks
from ordertrail.schemas import SOURCE_TABLES
from ordertrail.session import create_local_dataframe
from ordertrail.sources.tables import TableFolder
from ordertrail.warehouse import layout, marts, star
from ordertrail.warehouse.build import build_warehouse, check_warehouse
from ordertrail.warehouse.catalog import Warehouse
from ordertrail.warehouse.dashboard import REPORTS
from ordertrail.warehouse.models import MODELS, STAGES, STANDARD_BUILD
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_customer,
    get_final_plan,
    item,
    order,
    review,
    write_tables,
)

ORDER_START_DATES = {
    "bought": "2018-01-01",
    "approved": "2018-01-02",
    "handed": "2018-01-04",
}

# o1 is late and has two sellers, o2 is undelivered, o3 is early, and o4 has no line items.
VALID_TABLES = {
    "shop_orders": [
        order("o1", "c1", **ORDER_START_DATES, arrived="2018-01-11", due="2018-01-10"),
        order("o2", "c2", bought="2018-02-01"),
        order("o3", "c3", **ORDER_START_DATES, arrived="2018-01-05", due="2018-01-10"),
        order("o4", "c4"),
    ],
    "order_items": [
        item("o1", 1, "s1", 10),
        item("o1", 2, "s1", 10),
        item("o1", 3, "s2", 30),
        item("o2", 1, "s1", 15),
        item("o3", 1, "s1", 15),
    ],
    "order_reviews": [review("r1", "o1", 1), review("r2", "o1", 4)],
    "customers": [
        make_customer("c1", None),
        make_customer("c2", "XB"),
        make_customer("c3"),
        make_customer("c4", "XC"),
    ],
    "sellers": [{"seller_id": "s1"}, {"seller_id": "s2"}],
}


@pytest.fixture
def read(spark, tmp_path):
    items = [*VALID_TABLES["order_items"], item("unknown", 1, "s3", 7)]
    return create_reader(
        spark, write_tables(tmp_path / "shop", **{**VALID_TABLES, "order_items": items})
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    tables = TableFolder(
        spark, write_tables(tmp_path_factory.mktemp("sound"), **VALID_TABLES)
    )
    warehouse = Warehouse.temporary(spark)
    warehouse.link_raw_tables(tables, SOURCE_TABLES)
    assert build_warehouse(warehouse, list(MODELS), tests="gate").passed
    return warehouse, create_reader(spark, tables.path)


def test_fact_orders_has_one_row_per_order(read):
    orders_by_id = index_by_key(read("fact_orders"), "order_id")
    assert orders_by_id["o1"][-5:] == (3, 50.0, 0.0, 2.5, 2)
    assert orders_by_id["o4"][-5:] == (0, 0.0, 0.0, None, None)
    assert len(orders_by_id) == 4


@pytest.mark.parametrize("hot_orders", [False, True])
def test_fact_order_items_drops_only_exact_duplicates_and_keeps_null_keys(
    spark, tmp_path, hot_orders
):
    late_item = item("o1", 1, "s1", shipping_limit_date="2018-01-03")
    items = [
        late_item,
        late_item,
        {**late_item, "price": 11},
        item("o1", 2, "s2"),
        *[item(None, 1, None)] * 2,
    ]
    tables = {
        **VALID_TABLES,
        "order_items": items,
        "shop_orders": [*VALID_TABLES["shop_orders"], order(None, **ORDER_START_DATES)],
        "sellers": [*VALID_TABLES["sellers"], {"seller_id": "s2"}],
    }
    read = create_reader(spark, write_tables(tmp_path, **tables))
    items_df, *parent_dfs = map(read, MODELS["fact_order_items"].reads)
    fact_df = star.fact_order_items(items_df, *parent_dfs, hot_orders)
    order_date = date(2018, 1, 1)

    assert_same_rows(
        fact_df.select("order_id", "order_item_id", "order_date", "shipped_late"),
        [
            *[("o1", 1, order_date, True), ("o1", 2, order_date, None)] * 2,
            (None, 1, None, None),
        ],
    )
    assert star.fact_order_items(items_df.limit(0), *parent_dfs, hot_orders).isEmpty()


def test_seller_performance_counts_distinct_orders_and_weights_delivery_days_by_item(
    read,
):
    sellers = index_by_key(read("mart_seller_performance"), "seller_id")
    seller = sellers["s1"]
    orphan_seller = sellers["s3"]
    assert (seller.order_count, seller.item_count, seller.total_revenue) == (3, 4, 50.0)
    assert (seller.late_delivery_pct, seller.avg_delivery_days) == (1 / 3, 8.0)
    assert (orphan_seller.delivered_order_count, orphan_seller.late_delivery_pct) == (
        0,
        None,
    )

    delivered_df = marts.seller_performance(
        read("order_items"), read(STAGES), delivered_only=True
    )
    assert index_by_key(delivered_df, "seller_id")["s1"].late_delivery_pct == 1 / 2


def test_multi_seller_order_is_fully_attributed_to_each_seller(read):
    assert_same_rows(
        read("mart_seller_perf").drop("seller_city", "seller_state"),
        [("s1", 4, 1, 1, 2, 0.5, 80.0), ("s2", 1, 0, 0, 1, 1.0, 50.0)],
    )


def test_stage_duration_shares_for_late_orders(read):
    expected = [
        ("approval", 1.0, 0.1),
        ("seller_handling", 2.0, 0.2),
        ("transit", 7.0, 0.7),
    ]
    assert_same_rows(read("mart_delivery_delay_stages"), expected)


def test_top_states_break_ties_alphabetically_and_null_state_can_count_toward_limit(
    read,
):
    def get_top_states(build_mart, top_n):
        return {
            row.customer_state
            for row in build_mart(read("state_totals"), top_n).collect()
        }

    assert get_top_states(marts.top_state_outcomes, 1) == {"XA"}
    assert get_top_states(marts.top_state_outcomes, 2) == {"XA", "XB"}
    assert get_top_states(marts.revenue_sunburst, 2) == {"XA"}


def test_dim_date_excludes_end_date_and_starts_weeks_on_sunday(spark):
    rows_by_date = index_by_key(star.build_dim_date(spark), "date_key")
    assert len(rows_by_date) == 1096 and max(rows_by_date) == date(2018, 12, 31)
    assert rows_by_date[date(2016, 1, 3)][1:] == (
        2016,
        1,
        "2016-01",
        "January",
        3,
        1,
        True,
    )


def test_failures_are_counted_per_quality_check(spark):
    tables = {
        "child": create_local_dataframe(
            spark, zip([*"aabbb", None, None]), "key string"
        ),
        "parent": create_local_dataframe(spark, zip(["a", "a", None]), "code string"),
    }
    rule = checks.primary_key(
        "key", accepted=["a"], parent="parent", parent_column="code"
    )
    failures_df = checks.count_failures(tables.get, {"child": [rule]})
    assert_same_rows(
        failures_df.select("check_name", "failures"),
        [("unique", 2), ("not_null", 2), ("accepted_values", 1), ("relationships", 3)],
    )


def test_date_range_filter_prunes_month_partitions(read, table):
    layout.store_partitioned_fact(read("fact_orders"), read("customers"), table)
    february_df = layout.read_purchases(table, date(2018, 2, 1), date(2018, 3, 1))

    assert table.read().count() == 4
    assert [row.order_id for row in february_df.collect()] == ["o2"]
    assert re.search(
        r"PartitionFilters: .*>= 2018-02-01.*< 2018-03-01", get_final_plan(february_df)
    )


def test_published_views_and_tables_match_model_definitions(built):
    warehouse, read_expected = built
    for name in MODELS:
        assert warehouse.read(name).dtypes == read_expected(name).dtypes
        assert_same_rows(warehouse.read(name), read_expected(name))


def test_reports_read_only_from_reporting_namespace(built):
    warehouse, read_expected = built
    for report in REPORTS.values():
        assert_same_rows(report(warehouse.reporting.read), report(read_expected))


def test_sql_resolves_model_names_after_reopening_warehouse(spark, built):
    warehouse, _ = built
    for name in ("fact_orders", "mart_monthly_sales"):
        spark.sql(f"DROP TABLE {warehouse.qualified(name)}")

    reopened = Warehouse.open(spark, warehouse.root, warehouse.prefix)
    query = """
        WITH total AS (SELECT sum(total_revenue) AS revenue FROM mart_monthly_sales)
        SELECT order_id FROM FACT_ORDERS WHERE order_revenue * 2 < (SELECT revenue FROM total)
        ORDER BY order_id DESC -- the smaller orders"""
    assert [row.order_id for row in reopened.sql(query).collect()] == ["o4", "o3", "o2"]
    assert len(check_warehouse(reopened).checks) == 23

    february_df = reopened.sql(
        "SELECT order_id FROM fact_orders WHERE order_month = '2018-02-01'"
    )
    assert_same_rows(february_df, [("o2",)])
    assert re.search(r"PartitionFilters: .*= 2018-02-01", get_final_plan(february_df))


def test_failed_quality_check_skips_only_downstream_models(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    orders_with_orphan = [
        *VALID_TABLES["shop_orders"],
        order("o5", "nobody", bought="2018-03-01"),
    ]
    for folder, orders in {
        "sound": VALID_TABLES["shop_orders"],
        "broken": orders_with_orphan,
    }.items():
        source_dir = write_tables(
            tmp_path / folder, **{**VALID_TABLES, "shop_orders": orders}
        )
        warehouse.link_raw_tables(TableFolder(spark, source_dir), SOURCE_TABLES)
        report = build_warehouse(warehouse, tests="gate")

    all_marts = {name for name in STANDARD_BUILD if name.startswith("mart_")}
    assert not report.passed and report.failed_tests("fact_orders") == 1
    assert set(report.skipped) == all_marts - {"mart_seller_performance"}
    assert warehouse.read("fact_orders").count() == 5
    assert (
        warehouse.sql("SELECT sum(order_count) FROM mart_monthly_sales").first()[0] == 4
    )
