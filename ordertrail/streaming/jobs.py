"""Registry of live tables and the source tables they read from a landing folder."""

from pyspark.sql.streaming import StreamingQuery

from ordertrail.sinks.table import Table
from ordertrail.sources.tables import TableFolder
from ordertrail.streaming import orders, reviews, sellers

# Live table name -> (start function, streaming sources, static sources).
LIVE_TABLES = {
    "current_orders": (orders.start_current_orders, ["order_updates"], []),
    "delivery_outcomes": (
        orders.start_delivery_outcomes,
        ["order_updates"],
        ["customers"],
    ),
    "status_windows": (orders.start_status_windows, ["order_updates"], []),
    "overdue_orders": (orders.start_overdue_orders, ["order_updates"], []),
    "seller_shipping": (
        sellers.start_seller_shipping,
        ["order_items"],
        ["shop_orders"],
    ),
    "review_alerts": (
        reviews.start_review_alerts,
        ["shop_orders", "order_reviews"],
        [],
    ),
}


def start_live_table(
    name: str,
    tables: TableFolder,
    target: Table,
    interval: str | None = None,
    **options: int
) -> StreamingQuery:
    """Start or resume the streaming query that maintains the named table in `target`.

    `options` are forwarded to the table's start function, e.g. `salts` for review alerts.
    """
    start_query, streaming_sources, static_sources = LIVE_TABLES[name]
    inputs = *map(tables.stream, streaming_sources), *map(tables.read, static_sources)
    return start_query(*inputs, target, interval=interval, **options)
