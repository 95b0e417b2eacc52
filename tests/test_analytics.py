"""Brute-force checks for analytics with no SQL equivalent, and tests for multi-slice execution."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from ordertrail.analytics import sketches
from ordertrail.plans import analytics
from ordertrail.plans.expected import expected_sql
from ordertrail.plans.registry import named_queries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    fetch_sql_rows,
    merge_overlapping_sets,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name",
    [
        "dim_geolocation",
        "incremental_backfill",
        "order_status_history",
        "seller_monthly_trend",
        "seller_track_record",
    ],
)
def test_result_is_unchanged_when_groups_span_slices(
    spark, awkward_dir, many_slices, name
):
    assert_matches_sql(
        named_queries()[name](spark, awkward_dir), expected_sql(name), awkward_dir
    )


def test_identity_groups_match_connected_components(spark, data_dir):
    account_by_customer = dict(
        fetch_sql_rows(
            data_dir, "SELECT customer_id, customer_unique_id FROM customers"
        )
    )
    linked_groups = fetch_sql_rows(
        data_dir,
        """SELECT list(customer_id) FROM customers
           GROUP BY customer_unique_id, if(customer_unique_id IS NULL, customer_id, '')
           UNION ALL
           SELECT list(customer_id)
           FROM order_reviews NATURAL JOIN shop_orders NATURAL JOIN customers
           GROUP BY review_id HAVING count(DISTINCT customer_id) > 1""",
    )
    expected = [
        (
            customer_id,
            min(component),
            len(component),
            len({account_by_customer[member] for member in component} - {None}),
        )
        for component in merge_overlapping_sets(members for (members,) in linked_groups)
        for customer_id in component
    ]
    assert_same_rows(analytics.customer_identity_groups(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_stage_percentiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_durations = fetch_sql_rows(
        data_dir,
        """-- uses: wide_orders
        SELECT order_month, stage, list(days ORDER BY days) FROM wide_orders
        UNPIVOT (days FOR stage IN (
            approval_delay_days AS approval, seller_handling_days AS seller_handling,
            transit_days AS transit, total_delivery_days AS total))
        GROUP BY ALL""",
    )
    rows = analytics.approx_stage_percentiles(spark, data_dir).collect()
    estimates = {row[:2]: row[2:] for row in rows}
    assert len(estimates) == len(exact_durations)
    for month, stage, values in exact_durations:
        count, *quantiles = estimates[month, stage]
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.001) * count + 1
            assert bisect_right(values, value) >= (probability - 0.001) * count - 1


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_distinct_buyer_estimates_are_within_tolerance_at_every_cube_level(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    cube_rows = fetch_sql_rows(data_dir, expected_sql("delivery_kpi_cube"))
    exact_counts = {row[:3]: row[4] for row in cube_rows if row[4]}
    estimates = analytics.approx_distinct_buyers(spark, data_dir).collect()
    assert {row[:3] for row in estimates} == set(exact_counts)
    for row in estimates:
        assert row.buyer_estimate == pytest.approx(
            exact_counts[row[:3]], rel=0.03, abs=1
        )


def test_frequent_product_counts_are_exact_within_sketch_capacity(spark, data_dir):
    query = """-- uses: wide_orders
        SELECT product_id, count(*) AS lines, (sum(lines) OVER ())::BIGINT AS total
        FROM order_items JOIN wide_orders USING (order_id)
        WHERE late AND product_id IS NOT NULL
        GROUP BY product_id QUALIFY lines * 1000 > total"""
    actual_df = analytics.approx_frequent_late_products(spark, data_dir)
    assert_same_rows(actual_df, fetch_sql_rows(data_dir, query))


def test_frequent_products_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    line_id = col("id")
    product_col = when(line_id % 2 == 0, line_id).otherwise(-floor(sqrt(line_id)))
    items_df = spark.range(0, 600_000, numPartitions=12).select(
        lit("o1").alias("order_id"), product_col.cast("string").alias("product_id")
    )
    late_orders_df = spark.sql(
        "SELECT 'o1' AS order_id, 'late_1_3_days' AS delivery_status"
    )
    exact_counts = defaultdict(
        int, items_df.groupBy("product_id").count().filter("count > 1").collect()
    )

    estimates = index_by_key(
        sketches.frequent_late_products(items_df, late_orders_df), "product_id"
    )

    assert {
        product_id for product_id, count in exact_counts.items() if count > 600
    } <= set(estimates)
    for product_id, (_, estimate, total) in estimates.items():
        assert total == 600_000 and 0 <= estimate - exact_counts[product_id] <= 150
