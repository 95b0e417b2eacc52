"""Tests for diffing warehouse builds, using hand-computed cases and a row-by-row reference."""

import math

import pytest

from ordertrail.plans import incremental
from ordertrail.plans.inputs import create_reader
from ordertrail.session import create_local_dataframe
from ordertrail.warehouse.catalog import Warehouse
from ordertrail.warehouse.diff import STANDARD_TABLES, diff_warehouses, diff_rows
from ordertrail.warehouse.models import MODELS, build_model_reader
from tests.support import assert_same_rows, count_scanned_rows, count_shuffled_rows


def test_rows_are_matched_by_key_and_doubles_compared_with_tolerance(spark):
    versions_by_key = {
        None: [(1.0, "a"), (1.0, None)],
        "near": [(1e12, None), (1e12 + 1, None)],
        "tiny": [(0.0, ""), (1e-9, "")],
        "apart": [(0.0, "a"), (2e-9, "A")],
        "nan": [(math.nan, ""), (math.nan, "")],
        "was nan": [(math.nan, ""), (1.0, "")],
        "endless": [(math.inf, ""), (1e308, "")],
    }
    old_rows, new_rows = (
        [(key, *pair[side]) for key, pair in versions_by_key.items()] for side in (0, 1)
    )
    old_rows += [
        ("gone", 1.0, ""),
        *[("twice", 1.0, ""), ("twice", 2.0, "")],
        ("grows", 1.0, ""),
    ]
    new_rows += [
        ("come", 1.0, ""),
        *[("twice", 2.0, ""), ("twice", 1.0, "")],
        *[("grows", 1.0, "")] * 2,
    ]
    dfs = (
        create_local_dataframe(spark, rows, "k string, amount double, note string")
        for rows in (old_rows, new_rows)
    )

    assert_same_rows(
        diff_rows(*dfs, ["k"]),
        [
            ('{"k":null}', "changed", ["note"], 0, 0, 1),
            ('{"k":"apart"}', "changed", ["amount", "note"], 0, 0, 1),
            ('{"k":"was nan"}', "changed", ["amount"], 0, 0, 1),
            ('{"k":"endless"}', "changed", ["amount"], 0, 0, 1),
            ('{"k":"gone"}', "removed", [], 0, 1, 0),
            ('{"k":"come"}', "added", [], 1, 0, 0),
            ('{"k":"grows"}', "changed", ["amount", "note"], 1, 0, 1),
        ],
    )


def test_small_diff_avoids_full_shuffle(spark):
    old_df = spark.range(0, 100_000, numPartitions=2).selectExpr("id", "id AS amount")
    new_df = old_df.selectExpr("id", "if(id = 7, -1, amount) AS amount")
    actual = []

    shuffled_count = count_shuffled_rows(
        spark, lambda: actual.extend(diff_rows(old_df, new_df, ["id"]).collect())
    )

    assert_same_rows(actual, [('{"id":7}', "changed", ["amount"], 0, 0, 1)])
    assert 0 < shuffled_count < 10_000


def test_detects_value_and_null_swapped_between_columns(spark):
    old_df, new_df = (
        create_local_dataframe(spark, [row], "k int, a string, b string")
        for row in ((1, "x", None), (1, None, "x"))
    )
    assert_same_rows(
        diff_rows(old_df, new_df, ["k"]), [('{"k":1}', "changed", ["a", "b"], 0, 0, 1)]
    )
    assert_same_rows(diff_rows(old_df, old_df, ["k"]), [])


def test_hot_key_is_aggregated_before_shuffle(spark):
    old_df, new_df = (
        spark.range(0, count, numPartitions=2).selectExpr("'hot' AS k", "1 AS amount")
        for count in (50_000, 50_002)
    )
    actual = []

    shuffled_count = count_shuffled_rows(
        spark, lambda: actual.extend(diff_rows(old_df, new_df, ["k"]).collect())
    )

    assert_same_rows(actual, [('{"k":"hot"}', "changed", ["amount"], 2, 0, 50_000)])
    assert 0 < shuffled_count < 100


def make_warehouse(spark, **tables) -> Warehouse:
    """Create a temporary warehouse whose tables have only a key column and a `note` column."""
    warehouse = Warehouse.temporary(spark)
    for name, rows in tables.items():
        ddl = f"{MODELS[name].key[0]} string, note string"
        warehouse.publish_table(MODELS[name], create_local_dataframe(spark, rows, ddl))
    return warehouse


def test_unchanged_table_is_scanned_once_per_warehouse(spark, table):
    old_warehouse, new_warehouse = (
        make_warehouse(spark, dim_seller=[(f"s{n}", "") for n in range(500)])
        for _ in range(2)
    )
    actual = []

    def run_diff() -> None:
        actual.extend(
            diff_warehouses(
                old_warehouse, new_warehouse, table, ["dim_seller"]
            ).collect()
        )

    assert count_scanned_rows(spark, run_diff) == 2 * 500
    assert_same_rows(actual, [("dim_seller", 0, 0, 0, 500)])


def test_per_model_counts_handle_null_keys_duplicates_and_empty_tables(spark, table):
    edge_cases = [(None, None), ("twice", "a"), ("twice", "a"), ("", "")]
    model_names = ["dim_customer", "dim_seller", "dim_products", "mart_seller_perf"]
    old_warehouse = make_warehouse(
        spark,
        **dict(zip(model_names, [[*edge_cases, ("c", "was")], edge_cases, [], []])),
    )
    new_warehouse = make_warehouse(
        spark,
        **dict(zip(model_names, [[*edge_cases, ("c", "is")], [], edge_cases, []])),
    )

    assert_same_rows(
        diff_warehouses(old_warehouse, new_warehouse, table, model_names),
        [
            ("dim_customer", 0, 0, 1, 4),
            ("dim_seller", 0, 4, 0, 0),
            ("dim_products", 4, 0, 0, 0),
            ("mart_seller_perf", 0, 0, 0, 0),
        ],
    )


def test_diff_after_merging_updates_matches_row_by_row_comparison(spark, sample_dir):
    read_prod = create_reader(spark, sample_dir)
    merged_df = incremental.load_merge(spark, sample_dir)
    read_dev = build_model_reader(
        spark, lambda name: merged_df if name == "shop_orders" else read_prod(name)
    )
    expected = []
    for name in STANDARD_TABLES:
        old_by_key, new_by_key = (
            {
                tuple(row[column] for column in MODELS[name].key): row
                for row in read(name).collect()
            }
            for read in (read_prod, read_dev)
        )
        matched_keys = old_by_key.keys() & new_by_key.keys()
        n_unchanged = sum(
            all(
                a == b or isinstance(a, float) and b == pytest.approx(a, 1e-9, 1e-9)
                for a, b in value_pairs
            )
            for value_pairs in (
                zip(old_by_key[key], new_by_key[key]) for key in matched_keys
            )
        )
        n_matched = len(matched_keys)
        expected.append(
            (
                name,
                len(new_by_key) - n_matched,
                len(old_by_key) - n_matched,
                n_matched - n_unchanged,
                n_unchanged,
            )
        )

    assert len(expected) == 14 and any(n_changed for *_, n_changed, _ in expected)
    assert_same_rows(incremental.warehouse_diff(spark, sample_dir), expected)
