"""Incremental maintenance of the order fact table and delivery KPI mart from the order feed."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ordertrail.functions.delivery import order_month
from ordertrail.incremental.totals import StoredTotals, VersionedTotals
from ordertrail.operators.joins import filter_by_load_keys
from ordertrail.operators.versions import get_superseding_versions
from ordertrail.schemas import ORDER_UPDATES, ORDER_VERSION, SOURCE_TABLES
from ordertrail.session import materialize, scratch_scope
from ordertrail.sinks.table import Table
from ordertrail.warehouse import marts, staging, star

_KEY = ["order_id"]


def with_null_versions(orders: DataFrame) -> DataFrame:
    """Add null version columns to an orders snapshot so that any update supersedes it."""
    nulls = {
        name: lit(None).cast(ORDER_UPDATES[name].dataType) for name in ORDER_VERSION
    }
    return orders.withColumns(nulls)


def _select_order_versions(df: DataFrame) -> DataFrame:
    return df.select(*SOURCE_TABLES["shop_orders"].names, *ORDER_VERSION)


@dataclass(frozen=True)
class IncrementalOrderFact:
    """Maintains the order fact in `table`, storing each row with its source order version.

    After any sequence of loads, the table matches a full rebuild from each order's latest version.
    """

    table: Table
    items: DataFrame
    reviews: DataFrame

    def start(self, orders: DataFrame) -> None:
        """Build the fact table from a snapshot of raw orders."""
        totals = star.aggregate_items_by_order(
            self.items
        ), star.aggregate_reviews_by_order(self.reviews)
        stages = staging.build_delivery_stages(
            _select_order_versions(with_null_versions(orders))
        )
        self.table.replace_bucketed(star.fact_orders(stages, *totals), _KEY)

    @scratch_scope()
    def apply(self, updates: DataFrame) -> None:
        """Upsert the orders that have a newer version in `updates`."""
        self.table.upsert(self.changes(updates), _KEY)

    def changes(self, updates: DataFrame) -> DataFrame:
        """Return the rows to upsert, aggregating items and reviews only for the batch's orders."""
        batch = materialize(_select_order_versions(updates))
        existing = self.table.lookup(batch, _KEY).select(*_KEY, *ORDER_VERSION)
        changed = get_superseding_versions(batch, existing, _KEY, ORDER_VERSION)
        return star.fact_orders(
            staging.build_delivery_stages(changed.drop("previous")),
            star.aggregate_items_by_order(
                filter_by_load_keys(self.items, batch, _KEY, hot=True)
            ),
            star.aggregate_reviews_by_order(
                filter_by_load_keys(self.reviews, batch, _KEY, hot=True)
            ),
        )

    def read(self) -> DataFrame:
        """Read the current fact table without its version columns."""
        return self.table.read().drop(*ORDER_VERSION)


class IncrementalDeliveryKpis:
    """Maintains the delivery KPI mart in a folder, refreshing only the affected groups.

    After any sequence of loads, the mart matches a full rebuild from each order's latest version.
    """

    def __init__(self, folder: str, items: DataFrame, customers: DataFrame):
        spark = items.sparkSession
        self._items, self._customers = items, customers
        self.mart = Table(spark, f"{folder}/mart_delivery_kpis")
        totals = StoredTotals(
            self.mart, marts.KPI_KEY, list(marts.kpi_measures()), marts.with_kpis
        )
        ledger = Table(spark, f"{folder}/order_contributions")
        self._totals = VersionedTotals(ledger, totals, _KEY, ORDER_VERSION)

    def start(self, orders: DataFrame) -> None:
        """Build the mart from a snapshot of raw orders."""
        versions = _select_order_versions(with_null_versions(orders))
        item_totals = star.aggregate_items_by_order(self._items)
        self._totals.start(_kpi_contributions(versions, item_totals, self._customers))

    @scratch_scope()
    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of order updates to the mart."""
        batch = materialize(_select_order_versions(updates))
        item_totals = star.aggregate_items_by_order(
            filter_by_load_keys(self._items, batch, _KEY, hot=True)
        )
        customers = filter_by_load_keys(
            self._customers, batch, ["customer_id"], hot=True
        )
        contribution_fn = partial(
            _kpi_contributions, item_totals=item_totals, customers=customers
        )
        self._totals.apply(batch, contribution_fn)

    def read(self) -> DataFrame:
        """Read the current mart."""
        return self.mart.read().select(*marts.KPI_COLUMNS)


def _kpi_contributions(
    versions: DataFrame, item_totals: DataFrame, customers: DataFrame
) -> DataFrame:
    orders = star.with_item_totals(staging.build_delivery_stages(versions), item_totals)
    # Orders with no matching customer contribute zero, but their versions must still be tracked.
    orders = star.with_customer(
        orders, customers.withColumn("known", lit(True)), "known"
    )
    measures = {
        name: when(col("known"), measure).otherwise(0)
        for name, measure in marts.kpi_measures().items()
    }
    return orders.select("*", order_month()).withColumns(measures)
