"""Business rules for delivery status, billable weight and shipping distance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    asin,
    coalesce,
    col,
    cos,
    greatest,
    isnan,
    lit,
    map_from_arrays,
    nullif,
    radians,
    sin,
    sqrt,
    try_element_at,
    when,
)

from ordertrail.functions.dates import month_start

# Delivery status codes and their display labels, in business sort order.
STATUS_LABELS = {
    "early": "Early",
    "on_time": "On time",
    "late_1_3_days": "1–3 days late",
    "late_4_7_days": "4–7 days late",
    "late_8_plus_days": "8+ days late",
    "not_delivered": "Not delivered",
}

# The three consecutive delivery stages, mapped to their duration columns.
STAGE_DAYS = {
    "approval": "approval_delay_days",
    "seller_handling": "seller_handling_days",
    "transit": "transit_days",
}

# Order statuses for which delivery is no longer expected.
ABANDONED_STATUSES = ("canceled", "unavailable")

# Billable weight bands keyed by inclusive upper bound in grams, then the unbounded top band.
WEIGHT_BANDS = {
    250: "1. Ultra-Light (<=250g)",
    1000: "2. Light (251g-1kg)",
    5000: "3. Medium (1.01kg-5kg)",
    15000: "4. Heavy (5.01kg-15kg)",
}
HEAVIEST_BAND = "5. Ultra-Heavy (>15kg)"

EARTH_RADIUS_KM = 6371


def stage_days_sql(start: str, end: str) -> str:
    """Build SQL for a stage duration in days, truncated toward zero to whole hours."""
    return f"(({end} - {start}) DIV INTERVAL '1' HOUR) / 24D"


def delivery_status_sql(delivered_at: str, estimated_at: str) -> str:
    """Build SQL for the status code. Any delay, or delivery with no estimate, counts as late."""
    delay = f"{delivered_at} - {estimated_at}"
    return f"""CASE
        WHEN {delivered_at} IS NULL THEN 'not_delivered'
        WHEN {delay} <= INTERVAL '-1' DAY THEN 'early'
        WHEN {delay} <= INTERVAL '0' DAY THEN 'on_time'
        WHEN {delay} < INTERVAL '4' DAY THEN 'late_1_3_days'
        WHEN {delay} < INTERVAL '8' DAY THEN 'late_4_7_days'
        ELSE 'late_8_plus_days'
    END"""


def is_late() -> Column:
    """Check whether the order was delivered after its estimate, or without one."""
    return col("delivery_status").startswith("late")


def missed_estimate() -> Column:
    """Check whether delivery was after the estimate; null if either timestamp is null."""
    return col("order_delivered_customer_at") > col("order_estimated_delivery_at")


def shipped_late() -> Column:
    """Check whether the order line reached the carrier late; null if either timestamp is null."""
    return col("order_delivered_carrier_at") > col("shipping_limit_date")


def is_abandoned() -> Column:
    """Check whether the order is canceled or unavailable; false if its status is null."""
    return coalesce(col("order_status").isin(*ABANDONED_STATUSES), lit(False))


def outcome_conditions() -> dict[str, Column]:
    """Map each of the three delivery outcomes to its predicate on the status code."""
    status = col("delivery_status")
    return {
        "not_delivered": status == "not_delivered",
        "on_time": status.isin("early", "on_time"),
        "late": is_late(),
    }


def order_month() -> Column:
    """Return the first day of the purchase month, aliased as `order_month`."""
    return month_start("order_purchase_at").alias("order_month")


def status_label(status: Column) -> Column:
    """Map a status code to its display label, leaving unknown codes unchanged."""
    labels = map_from_arrays(
        lit(list(STATUS_LABELS)), lit(list(STATUS_LABELS.values()))
    )
    return coalesce(try_element_at(labels, status), status)


def status_sort_order(status: Column) -> Column:
    """Return the 1-based business sort order of a status code, or null if it is unknown."""
    return nullif(array_position(lit(list(STATUS_LABELS)), status), lit(0))


def billable_weight_band(
    cm3_per_gram: float = 5, unknown_label: str = HEAVIEST_BAND
) -> Column:
    """Return the band for the greater of a product's actual and volumetric weight.

    Products missing a weight or dimension get `unknown_label`, by default the heaviest band.
    """
    weight = col("product_weight_g")
    volume = (
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm")
    )
    billable_grams = greatest(weight, volume / cm3_per_gram)
    band = when(
        weight.isNull() | volume.isNull() | isnan(billable_grams), unknown_label
    )
    for max_grams, label in WEIGHT_BANDS.items():
        band = band.when(billable_grams <= max_grams, label)
    return band.otherwise(HEAVIEST_BAND)


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Compute the haversine distance in km between `latitude`/`longitude` structs in degrees."""
    lat1 = radians(origin["latitude"])
    lat2 = radians(destination["latitude"])
    dlon = radians(destination["longitude"] - origin["longitude"])
    haversine = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin(dlon / 2) ** 2
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
