"""Tests for quarantine, deduplication, repair and reconciliation on handcrafted synthetic rows."""

from datetime import datetime

from ordertrail.quality import cleansing, reconciliation, repair
from tests.support import assert_same_rows, make_customer, make_df, item, order, review


def test_orders_are_split_unmodified_into_valid_and_quarantined(spark, table):
    valid_order = order(
        "sound", bought="2018-01-01", arrived="2018-01-01", due="2018-01-05"
    )
    invalid_orders = [
        order("backwards", bought="2018-01-03", arrived="2018-01-02", due="2018-01-05"),
        order("bare", "nobody"),
    ]
    orders = make_df(spark, "shop_orders", valid_order, *invalid_orders)
    customers = make_df(spark, "customers", make_customer("c1"))

    quarantined_df = cleansing.quarantine_orders(orders, customers, table)

    assert_same_rows(table.read(), make_df(spark, "shop_orders", valid_order))
    assert_same_rows(
        quarantined_df.drop("reasons"), make_df(spark, "shop_orders", *invalid_orders)
    )
    assert dict(quarantined_df.select("order_id", "reasons").collect()) == {
        "backwards": "out_of_order",
        "bare": "no_customer,no_estimate,no_purchase_time,status_mismatch",
    }


def test_keeps_latest_review_and_deduplicates_only_exact_matches(spark):
    reviews = [
        review("r0", "o1", 1),
        review("r2", "o1", 2, "2018-01-02"),
        *[review("r1", "o1", 4, "2018-01-02")] * 2,
        review("r1", "o1", 4, "2018-01-02", review_comment_title=""),
        review("r3", "o1", None, "2018-01-03"),
    ]
    assert_same_rows(
        cleansing.get_latest_reviews(make_df(spark, "order_reviews", *reviews)),
        [("o1", "r1", 4, datetime(2018, 1, 2), 4, True)],
    )


def test_payment_reconciliation_reports_discrepancies(spark):
    amounts = {"even": "0.30", "short": "0.29", "extra": None}
    payments = [
        {"order_id": key, "payment_sequential": 1, "payment_value": amount}
        for key, amount in amounts.items()
    ]
    items = [
        item(key, 1, price="0.10", freight_value="0.20")
        for key in ("even", "short", "free")
    ]
    discrepancies = reconciliation.reconcile_payments(
        make_df(spark, "order_items", *items * 2),
        make_df(spark, "order_payments", *payments * 2),
    )
    assert_same_rows(
        discrepancies,
        [
            ("short", 0.3, 0.29, -0.01, "underpaid"),
            ("free", 0.3, 0.0, -0.3, "no_payment"),
            ("extra", 0.0, 0.0, 0.0, "no_items"),
        ],
    )


def test_address_repair_fixes_spelling_and_nulls_but_keeps_conflicting_values(spark):
    fields = "zip_code_prefix", "city", "state"
    addresses = {
        "sound": ("01037", "são joão", "XA"),
        "misspelt": ("1037", "SÃO JOAO ", "xa "),
        "gaps": ("01037", None, None),
        "elsewhere": ("01037", "vila", "XB"),
        "unknown": (None, None, None),
    }
    customers = [
        {
            "customer_id": key,
            **{f"customer_{field}": value for field, value in zip(fields, address)},
        }
        for key, address in addresses.items()
    ]
    # The most frequent spelling is wrong within the customers' zip prefix but correct overall.
    locations = [("01037", "SÃO JOÃO", "XA")] * 2 + [
        addresses["sound"],
        ("01038", "são joão", "XA"),
    ]
    geo_rows = [
        {f"geolocation_{field}": value for field, value in zip(fields, location)}
        for location in locations
    ]

    repaired_df = repair.repair_addresses(
        make_df(spark, "customers", *customers),
        make_df(spark, "geolocation", *geo_rows),
    )

    assert_same_rows(
        repaired_df.drop("customer_unique_id"),
        [
            ("misspelt", *addresses["sound"], "zip_code_prefix,city,state"),
            ("gaps", *addresses["sound"], "city,state"),
            *(
                (key, *addresses[key], None)
                for key in ("sound", "elsewhere", "unknown")
            ),
        ],
    )


def test_category_repair_corrects_only_unambiguous_matches(spark):
    def make_category_df(table, *names):
        return make_df(
            spark, table, *({"product_category_name": name} for name in names)
        )

    translations = make_category_df(
        "product_category_name_translation", "móveis", "avó", "avô"
    )
    products = repair.repair_categories(
        make_category_df("products", "MOVEIS ", "avo", None), translations
    )
    assert_same_rows(
        products.select("product_category_name"), zip(["móveis", "avo", None])
    )
