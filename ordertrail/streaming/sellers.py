"""Streaming late-shipping metrics per seller."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from ordertrail.functions.delivery import shipped_late
from ordertrail.incremental.totals import StoredTotals
from ordertrail.sinks.table import Table
from ordertrail.streaming.runner import start_foreach_batch
from ordertrail.warehouse.staging import CARRIER_HANDOFF_AT, stage_orders

# Windows are aligned to 1970-01-01, a Thursday; this offset makes them start on Mondays.
_MONDAY_OFFSET = "4 days"


def start_seller_shipping(
    items: DataFrame,
    orders: DataFrame,
    target: Table,
    weeks: int = 4,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each seller's late-shipping rate in `target`, over sliding windows starting Mondays.

    `items` is a stream of order lines with the shipping limit as event time; `orders` is the
    static raw table. Lines without a carrier handoff cannot be evaluated yet and are skipped.

    Handoffs are written to a bucketed table on each start to avoid shuffling them in every batch.
    """
    count_cols = ["shipping_item_count", "late_shipping_item_count"]
    window = F.window("shipping_limit_date", f"{weeks} weeks", "1 week", _MONDAY_OFFSET)

    def with_late_rate(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "late_shipping_pct", try_divide(count_cols[1], count_cols[0])
        )

    totals = StoredTotals(
        target, ["seller_id", "window_start"], count_cols, with_late_rate
    )
    lookup_table = target.companion("hand_offs")
    handoffs = stage_orders(orders).select("order_id", CARRIER_HANDOFF_AT).dropna()
    lookup_table.replace_bucketed(handoffs, ["order_id"])
    bucketed_handoffs = lookup_table.read()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if totals.position() == batch_id:
            return
        # Pre-aggregate to reduce join skew: an order's lines share few sellers and shipping limits.
        item_counts = batch.groupBy(
            "order_id", "seller_id", "shipping_limit_date"
        ).count()
        shipped = item_counts.join(bucketed_handoffs, "order_id").filter(
            shipped_late().isNotNull()
        )
        windowed_counts = shipped.select("*", window.alias("window")).select(
            "seller_id",
            to_date("window.start").alias("window_start"),
            col("count").alias(count_cols[0]),
            when(shipped_late(), col("count")).otherwise(0).alias(count_cols[1]),
        )
        totals.add(windowed_counts, batch_id)

    items_with_seller = items.filter(col("seller_id").isNotNull())
    return start_foreach_batch(
        items_with_seller, write_batch, target, interval, mode="append"
    )
