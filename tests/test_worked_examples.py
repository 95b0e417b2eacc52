"""Tests for named queries against hand-calculated results on a small synthetic shop dataset."""

from datetime import date, datetime
from math import pi

import pytest

from ordertrail.analytics.sellers import seller_watchlist
from ordertrail.plans.inputs import create_reader
from ordertrail.plans.registry import named_queries
from tests.support import (
    assert_same_rows,
    make_customer,
    item,
    order,
    review,
    update,
    write_tables,
)

JANUARY = date(2018, 1, 1)
MARCH = date(2018, 3, 1)


def january_date(day: int) -> str:
    return f"2018-01-{day:02}"


def days(**event_days: int) -> dict[str, str]:
    return {event: january_date(day) for event, day in event_days.items()}


def make_order_line(
    order_id: str,
    line_number: int,
    seller_id: str,
    product_id: str,
    price: int,
    limit: int = 31,
) -> dict:
    extra_fields = {
        "product_id": product_id,
        "freight_value": 1,
        "shipping_limit_date": january_date(limit),
    }
    return item(order_id, line_number, seller_id, price, **extra_fields)


def payment(
    order_id: str, sequence: int, payment_type: str, value: int, installments: int
) -> dict:
    fields = {
        "sequential": sequence,
        "type": payment_type,
        "value": value,
        "installments": installments,
    }
    return {
        "order_id": order_id,
        **{f"payment_{name}": value for name, value in fields.items()},
    }


def point(zip_prefix: str, latitude: float, city: str | None) -> dict:
    fields = {
        "zip_code_prefix": zip_prefix,
        "lat": latitude,
        "lng": 0.0,
        "city": city,
        "state": "XA",
    }
    return {f"geolocation_{name}": value for name, value in fields.items()}


def make_order_update(
    update_id: int, status: str, event_day: int, arrival_day: int
) -> dict:
    return update(
        update_id,
        january_date(event_day),
        order("open", status=status),
        january_date(arrival_day),
    )


PRODUCT_DIMENSIONS = {
    f"product_{dimension}_cm": 1.0 for dimension in ("length", "height", "width")
}

# One buyer in state XA placed `late` and `again`; two buyers in XB placed `early` and `open`.
# The `cancelled` order has no matching customer and is the latest event in the dataset.
SAMPLE_TABLES = {
    "shop_orders": [
        order("late", "c1", **days(bought=1, approved=2, handed=5, arrived=11, due=9)),
        order("early", "c2", **days(bought=1, approved=1, handed=2, arrived=5, due=9)),
        order("open", "c3", "shipped", **days(bought=20, due=22)),
        order(
            "again", "c4", bought="2018-03-01", arrived="2018-03-03", due="2018-03-03"
        ),
        order("cancelled", "nobody", "canceled", bought="2018-09-01"),
    ],
    "order_items": [
        *[make_order_line("late", 1, "s1", "p1", 10, limit=4)] * 2,
        make_order_line("late", 2, "s2", "p2", 30),
        make_order_line("early", 1, "s1", "p1", 15),
        make_order_line("open", 1, "s1", "p1", 5),
        make_order_line("again", 1, "s1", "p2", 50),
        make_order_line("unknown", 1, "s2", "p2", 7),
    ],
    "order_reviews": [
        review("r1", "late", 1),
        review("r2", "late", 3),
        review("r3", "early", 5),
    ],
    "order_payments": [
        *[payment("late", 1, "gift_code", 13, 1)] * 2,
        payment("late", 2, "card", 40, 4),
        payment("early", 1, "card", 8, 1),
        payment("early", 2, "wallet", 8, 1),
    ],
    "customers": [
        {**make_customer("c1", "XA", "first"), "customer_zip_code_prefix": "00010"},
        make_customer("c2", "XB", "second"),
        make_customer("c3", "XB", "third"),
        make_customer("c4", "XA", "first"),
    ],
    "sellers": [
        {"seller_id": "s1", "seller_state": "XA", "seller_zip_code_prefix": "00001"},
        {"seller_id": "s2", "seller_state": "XB"},
    ],
    "products": [
        {
            "product_id": "p1",
            "product_category_name": "casa",
            "product_weight_g": 250.0,
            **PRODUCT_DIMENSIONS,
        },
        {"product_id": "p2"},
    ],
    "product_category_name_translation": [
        {"product_category_name": "casa", "product_category_name_english": "home"}
    ],
    "geolocation": [
        *(point("00001", latitude, "vila") for latitude in (0.0, 0.0, 0.0, 1.0)),
        point("00001", 80.0, "VILA"),
        point("00010", 10.0, "porto"),
        point("99999", 91.0, None),
    ],
    "order_updates": [
        make_order_update(1, "created", 20, 20),
        make_order_update(3, "shipped", 23, 23),
        *[make_order_update(2, "created", 21, 24)] * 2,
        make_order_update(4, "created", 24, 24),
    ],
}

EXPECTED = {
    "product_delivery": [
        ("home", "1. Ultra-Light (<=250g)", 4, 7.0, 1, 1, 2, 0.5),
        (None, "5. Ultra-Heavy (>15kg)", 2, 6.0, 0, 1, 1, 0.5),
    ],
    "satisfaction_by_delivery": [
        ("late_1_3_days", 1, 2.0, 10.0, 2.0),
        ("early", 1, 5.0, 4.0, -4.0),
    ],
    "state_revenue_risk": [
        ("XA", 100.0, 2, 1, 50.0, 0.5, 0.5),
        ("XB", 20.0, 2, 0, 0.0, 0.0, 0.0),
    ],
    "dim_geolocation": [
        ("00001", 3, 1.0, 0.0, "vila", "XA"),
        ("00010", 1, 10.0, 0.0, "porto", "XA"),
        ("99999", 0, None, None, None, "XA"),
    ],
    "mart_reconciliation": [
        ("seller_performance", 127.0, 127.0, 0.0),
        ("seller_item_outcomes", 170.0, 127.0, 43.0),
        ("monthly_sales", 120.0, 127.0, -7.0),
        ("delivery_kpis", 120.0, 127.0, -7.0),
        ("state_revenue_risk", 120.0, 127.0, -7.0),
        ("top_state_outcomes", 120.0, 127.0, -7.0),
        ("revenue_sunburst", 120.0, 127.0, -7.0),
    ],
    "null_profile": [
        ("total_rows", 5, 100.0),
        ("null_purchase_at", 0, 0.0),
        ("null_approved_at", 3, 60.0),
        ("null_delivered_carrier_at", 3, 60.0),
        ("null_delivered_customer_at", 2, 40.0),
        ("null_estimated_delivery_at", 1, 20.0),
        ("null_avg_review_score", 3, 60.0),
        ("null_delivery_status", 0, 0.0),
    ],
    "date_coverage": [
        [datetime(2018, *day) for day in ((1, 1), (9, 1), (1, 5), (3, 3))]
    ],
    "repeat_customer_cohorts": [
        (JANUARY, 0, 3, 3, 3, 1.0),
        (JANUARY, 2, 1, 1, 3, 1 / 3),
    ],
    "repurchase_by_first_delivery": [
        ("late_1_3_days", 1, 1, 1.0),
        ("early", 1, 0, 0.0),
        ("not_delivered", 1, 0, 0.0),
    ],
    "delivery_curve": [
        ("XA", 2, 2, 1, 0.5),
        ("XA", 10, 1, 1, 1.0),
        ("XB", 4, 2, 1, 0.5),
    ],
    "delivery_time_percentiles": [
        ("XA", 2, 2.0, 10.0, 10.0, 10.0),
        ("XB", 1, 4.0, 4.0, 4.0, 4.0),
    ],
    "payment_mix": [(JANUARY, "card", 2, 69.0, 2.5, 0.5, 0.5)],
    "lane_performance": [
        ("XA", "XA", 3, 3.0, 2, 1, 0.5, 6.0),
        ("XA", "XB", 2, 2.0, 2, 0, 0.0, 3.0),
        ("XB", "XA", 1, 1.0, 1, 1, 1.0, 6.0),
    ],
    "late_order_attribution": [("late", 48.0, 24.0, "both")],
    "seller_monthly_trend": [
        ("s1", JANUARY, 3, 1, 40.0, 1, 1 / 3),
        ("s2", JANUARY, 1, 1, 30.0, 2, 1.0),
        ("s1", MARCH, 1, 0, 50.0, 1, 1 / 4),
    ],
    "seller_track_record": [
        *(
            (*pair, 0, 0, None)
            for pair in (("late", "s1"), ("late", "s2"), ("early", "s1"))
        ),
        ("open", "s1", 2, 1, 0.5),
        ("again", "s1", 2, 1, 0.5),
    ],
    "order_status_history": [
        ("open", 1, "created", datetime(2018, 1, 20), datetime(2018, 1, 23), 2),
        ("open", 2, "shipped", datetime(2018, 1, 23), datetime(2018, 1, 24), 1),
        ("open", 3, "created", datetime(2018, 1, 24), None, 1),
    ],
    "cursor_missed_rows": [
        (date(2018, 1, 20), None, 1, 0, 0, 0),
        (date(2018, 1, 23), datetime(2018, 1, 20), 1, 0, 0, 0),
        (date(2018, 1, 24), datetime(2018, 1, 23), 2, 1, 1, 2 * 86_400),
    ],
}

# Partial checks for larger results: (filter condition, select expressions, expected rows).
EXPECTED_SUBSETS = {
    "fact_order_items": (
        "order_id IN ('late', 'unknown')",
        [
            "order_id",
            "seller_state",
            "customer_state",
            "shipped_late",
            "delivery_status",
        ],
        [
            ("late", "XA", "XA", True, "late_1_3_days"),
            ("late", "XB", "XA", False, "late_1_3_days"),
            ("unknown", "XB", None, None, None),
        ],
    ),
    "row_counts": (
        "dataset = 'reporting' OR table_name IN ('fact_orders', 'stg_order_items')",
        ["table_name", "row_count"],
        [
            ("fact_orders", 5),
            ("stg_order_items", 7),
            ("mart_delivery_kpis", 3),
            ("mart_satisfaction_by_delivery", 2),
            ("mart_monthly_sales", 3),
        ],
    ),
    "calendar_daily_orders": (
        "date_key IN (DATE '2018-01-01', DATE '2018-01-11', DATE '2018-02-01', DATE '2018-02-02')",
        [
            "day_of_month",
            "purchased_count",
            "delivered_count",
            "late_count",
            "late_pct_28d",
        ],
        [(1, 2, 0, 0, None), (11, 0, 1, 1, 0.5), (1, 0, 0, 0, 0.5), (2, 0, 0, 0, 1.0)],
    ),
    "delivery_kpi_cube": (
        "level IN ('state', 'all')",
        ["customer_state", "order_count", "buyer_count", "late_pct", "total_revenue"],
        [("XA", 2, 1, 0.5, 100.0), ("XB", 2, 2, 0.0, 20.0), (None, 4, 3, 0.25, 120.0)],
    ),
    "order_backlog": (
        "customer_state = 'XA'",
        ["day(date_key)", "open_orders", "overdue_orders"],
        [*((day, 1, int(day > 9)) for day in range(2, 12)), (2, 1, 0), (3, 1, 0)],
    ),
    "delivery_by_distance": (
        "true",
        ["band_start_km", "shipment_count", "round(avg_distance_km)", "late_pct"],
        [(1000, 1, float(round(6371 * pi * 9 / 180)), 1.0), (None, 4, None, 0.25)],
    ),
    "delay_review_correlation": (
        "true",
        ["customer_state", "order_count", "correlation", "score_per_day"],
        [("XA", 1, None, None), ("XB", 1, None, None), (None, 2, -1.0, -0.5)],
    ),
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(spark, shop_dir, name):
    assert_same_rows(named_queries()[name](spark, shop_dir), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_query_matches_expected_subset(spark, shop_dir, name):
    condition, select_exprs, expected_rows = EXPECTED_SUBSETS[name]
    result_df = named_queries()[name](spark, shop_dir)
    assert_same_rows(
        result_df.filter(condition).selectExpr(*select_exprs), expected_rows
    )


def test_seller_watchlist_requires_high_volume_and_late_rate(spark, shop_dir):
    outcomes_df = create_reader(spark, shop_dir)("mart_seller_perf")
    assert seller_watchlist(outcomes_df).isEmpty()
    assert_same_rows(
        seller_watchlist(outcomes_df, 50), [("s2", "XB", 1, 1, 1.0, 0.5, 1 / 3)]
    )
