"""Test that incremental loads match a full build despite replays, reordering and crashes."""

from datetime import date

import pytest

from ordertrail.incremental import loads
from ordertrail.incremental.facts import (
    IncrementalDeliveryKpis,
    IncrementalOrderFact,
    with_null_versions,
)
from ordertrail.plans.expected import expected_sql
from ordertrail.plans.incremental import LOAD_BOUNDARIES
from ordertrail.schemas import ORDER_VERSION, LONG
from ordertrail.session import create_local_dataframe
from ordertrail.sources.cursor import Cursor
from ordertrail.sources.tables import TableFolder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_customer,
    make_df,
    order,
    crash_at_commit,
    update,
)


@pytest.fixture
def read(spark, awkward_dir):
    return TableFolder(spark, awkward_dir).read


@pytest.fixture
def feed(read):
    return loads.split_by_arrival(read("order_updates"), LOAD_BOUNDARIES)


def test_append_is_idempotent_across_crashes_and_retries(table, feed):
    for after_commit in (False, True):
        with crash_at_commit(after=after_commit):
            loads.append_load(table, feed[0], 1)
    loads.append_load(table, feed[0], 1)
    assert_same_rows(table.read().drop("load_number"), feed[0])


def test_merge_is_idempotent_and_order_independent(table, read, feed, awkward_dir):
    columns = [*read("shop_orders").columns, "update_id", "updated_at"]
    for batch_df in (
        feed[2],
        with_null_versions(read("shop_orders")),
        feed[0],
        feed[1],
        feed[0],
    ):
        loads.merge_load(table, batch_df.select(*columns), ["order_id"], ORDER_VERSION)

    assert_matches_sql(table.read(), expected_sql("load_merge"), awkward_dir)
    assert table.read_upserted(4, 5).isEmpty()


def test_cursor_load_deduplicates_boundary_rows_and_skips_older_rows(spark, table):
    def run_load(*rows):
        source_df = create_local_dataframe(spark, rows, "key string, position long")
        loads.load_from_cursor(
            table, source_df, Cursor("position", data_type=LONG), ["key"]
        )

    initial_rows = [("a", -1), ("b", 0), ("b", 0)]
    all_rows = [*initial_rows, ("behind", -1), ("on", 0), ("beyond", 1)]
    run_load()
    run_load(*initial_rows)
    with crash_at_commit():
        run_load(*all_rows)
    run_load(*all_rows)
    run_load(*all_rows)
    assert_same_rows(
        table.read(), [("a", -1, 2), ("b", 0, 2), ("on", 0, 3), ("beyond", 1, 3)]
    )


def test_fact_matches_full_build_after_out_of_order_loads(
    table, read, feed, awkward_dir
):
    fact = IncrementalOrderFact(table, read("order_items"), read("order_reviews"))
    fact.start(read("shop_orders"))
    with crash_at_commit():
        fact.apply(feed[1])
    for batch_df in (feed[2], feed[0], feed[1], feed[2]):
        fact.apply(batch_df)
    assert_matches_sql(
        fact.read(), expected_sql("incremental_fact_orders"), awkward_dir
    )


def test_kpis_recover_from_partially_committed_load(tmp_path, read, feed, awkward_dir):
    kpis = IncrementalDeliveryKpis(tmp_path, read("order_items"), read("customers"))
    kpis.start(read("shop_orders"))
    with crash_at_commit("mart_delivery_kpis"):
        kpis.apply(feed[1])
    for batch_df in (feed[2], feed[0], feed[2]):
        kpis.apply(batch_df)
    assert_matches_sql(
        kpis.read(), expected_sql("incremental_delivery_kpis"), awkward_dir
    )


def test_grouping_key_change_refreshes_only_old_and_new_groups(spark, tmp_path):
    customers_df = make_df(
        spark, "customers", make_customer("c1", "XA"), make_customer("c2", "XB")
    )
    kpis = IncrementalDeliveryKpis(
        tmp_path, make_df(spark, "order_items"), customers_df
    )
    orders = order("moves", bought="2018-01-05"), order("stays", bought="2018-03-05")
    kpis.start(make_df(spark, "shop_orders", *orders))

    correction = update(1, "2018-11-01", order("moves", "c2", bought="2018-02-05"))
    kpis.apply(make_df(spark, "order_updates", correction))

    january, february, march = (date(2018, month, 1) for month in (1, 2, 3))
    columns = "order_month", "customer_state", "order_count"
    assert_same_rows(
        kpis.read().select(*columns), [(february, "XB", 1), (march, "XA", 1)]
    )
    upserted_df = kpis.mart.read_upserted(1, 2).select(*columns)
    assert_same_rows(upserted_df, [(january, "XA", 0), (february, "XB", 1)])
