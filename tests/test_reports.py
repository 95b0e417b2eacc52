"""Tests for tie-breaking, nulls and rounding in dashboard reports, using handcrafted marts."""

from datetime import date

import pytest

from ordertrail.session import create_local_dataframe
from ordertrail.warehouse import dashboard
from tests.support import assert_same_rows


@pytest.fixture
def leaderboard(spark):
    sellers = [
        ("too few", 19, 900.0, 1.0),
        ("b-long-seller-id", 20, 500.0, 0.25),
        ("a", 30, 500.0, None),
        ("c", 25, 100.0, 0.25),
        ("d", 25, 90.0, 0.5),
        ("too small", 25, 1.0, 0.9),
    ]
    ddl = "seller_id string, order_count long, total_revenue double, late_shipping_pct double"
    constant_cols = (
        "40L AS item_count",
        "0.1D AS late_delivery_pct",
        "9D AS avg_delivery_days",
    )
    return dashboard.seller_leaderboard(
        create_local_dataframe(spark, sellers, ddl).selectExpr("*", *constant_cols),
        20,
        4,
    )


def test_sales_trend_returns_earliest_months_with_nulls_first(spark):
    months = [(date(2018, 2, 1), 2, 20.0), (None, 9, 90.0), (date(2018, 1, 1), 1, 10.0)]
    sales = create_local_dataframe(
        spark, months, "order_month date, order_count long, total_revenue double"
    )
    assert_same_rows(
        dashboard.sales_trend(sales, 2), [(1, *months[1]), (2, *months[2])]
    )


def test_risk_states_break_ties_by_name_and_round_half_to_even(spark):
    states = [
        ("XC", 1.0, 1, 1, 1.0, 1.0, 1.0),
        ("XB", 2.5, 16, 3, 1.5, 0.1875, 0.6),
        ("XA", 2.5, 16, 1, 0.5, 0.0625, None),
    ]
    ddl = (
        "customer_state string, total_revenue double, total_orders long, late_orders long,"
        " late_revenue double, late_delivery_pct double, late_revenue_pct double"
    )
    assert_same_rows(
        dashboard.top_risk_states(create_local_dataframe(spark, states, ddl), 2),
        [(1, "XA", 2.0, 16, 1, 0.0, 6.2, None), (2, "XB", 2.0, 16, 3, 2.0, 18.8, 60.0)],
    )


def test_revenue_hierarchy_computes_share_of_parent(spark):
    revenue_rows = [
        ("XA", "early", 30.0),
        ("XA", "late_1_3_days", 10.0),
        ("XB", "lost", 0.0),
    ]
    mart = create_local_dataframe(
        spark,
        revenue_rows,
        "customer_state string, delivery_status string, revenue double",
    )
    assert_same_rows(
        dashboard.revenue_hierarchy(mart),
        [
            ("XA", None, 40.0, "state", 1.0),
            ("XA", "Early", 30.0, "outcome", 0.75),
            ("XA", "1–3 days late", 10.0, "outcome", 0.25),
            ("XB", None, 0.0, "state", 0.0),
            ("XB", "lost", 0.0, "outcome", None),
        ],
    )


def test_leaderboard_filters_by_min_orders_and_ranks_by_revenue_then_id(leaderboard):
    expected_ranks = enumerate(["a", "b-long-seller-id", "c", "d"], start=1)
    assert_same_rows(leaderboard.select("row_rank", "seller_id"), expected_ranks)
    labels = dashboard.top_sellers(leaderboard, 2).select("row_rank", "seller_label")
    assert_same_rows(labels, [(1, "Seller a"), (2, "Seller b-long-s")])


def test_worst_shipping_sellers_come_from_leaderboard_and_exclude_null_rates(
    leaderboard,
):
    worst_sellers = dashboard.worst_shipping_sellers(leaderboard)
    assert_same_rows(
        worst_sellers.select("row_rank", "seller_id", "late_shipping_display"),
        [(1, "d", 50.0), (2, "b-long-seller-id", 25.0), (3, "c", 25.0)],
    )


def test_satisfaction_report_is_labelled_rounded_and_in_business_order(spark):
    outcomes = [
        ("not_delivered", 1, 1.125, None),
        ("on_time", 2, 4.375, 2.25),
        ("early", 3, 4.0, 0.75),
    ]
    ddl = (
        "delivery_status string, order_count long,"
        " avg_review_score double, avg_delivery_days double"
    )
    assert_same_rows(
        dashboard.satisfaction_report(create_local_dataframe(spark, outcomes, ddl)),
        [
            (1, "Early", 3, 4.0, 0.8),
            (2, "On time", 2, 4.38, 2.2),
            (3, "Not delivered", 1, 1.12, None),
        ],
    )
