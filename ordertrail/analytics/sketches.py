"""Approximate monitoring metrics from mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ordertrail.analytics.buyers import BUYER
from ordertrail.analytics.network import cube_level
from ordertrail.functions.delivery import STAGE_DAYS, is_late, order_month
from ordertrail.operators.subtotals import with_grand_total
from ordertrail.warehouse.marts import KPI_KEY
from ordertrail.warehouse.star import with_customer

# A frequent-items sketch of m counters overestimates a count by at most 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5

# Number of intermediate sketches before the final merge, so no task receives every partial sketch.
_MERGE_FAN_IN = 256


def stage_percentiles(stages: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of each delivery stage per purchase month.

    Each estimate is an observed value with a relative rank error of at most `rank_error`.
    """
    duration_columns = {**STAGE_DAYS, "total": "total_delivery_days"}
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx(
        "days", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        stages.select(
            order_month(),
            *(col(column).alias(stage) for stage, column in duration_columns.items()),
        )
        .unpivot("order_month", list(duration_columns), "stage", "days")
        .filter(col("days").isNotNull())
        .groupBy("order_month", "stage")
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def buyer_sketches(
    stages: DataFrame, customers: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of buyers and an exact order count per month and state.

    At 14 bits a sketch takes at most 16 KB and has a standard error below 1%.
    """
    return (
        with_customer(stages, customers, BUYER, how="inner")
        .filter(col(BUYER).isNotNull())
        .groupBy(order_month(), "customer_state")
        .agg(
            count("*").alias("order_count"),
            # Hash the id first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64(BUYER), precision_bits).alias("buyers"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a month and state cube by merging `buyer_sketches` output."""
    buyer_cube = sketches.cube(*KPI_KEY).agg(
        cube_level(),
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
    )
    return with_grand_total(buyer_cube, KPI_KEY, ["order_count", "buyer_estimate"])


def frequent_late_products(
    items: DataFrame, stages: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find every product that accounts for more than `min_share` of all late items.

    The result may include false positives just below the threshold. `late_item_estimate` never
    underestimates, and overestimates by at most `min_share * total_late_items / 4`.
    """
    num_counters = lit(math.ceil(_FREQUENT_ITEMS_ERROR * 4 / min_share))
    partial_sketches = (
        items.filter(col("product_id").isNotNull())
        .join(stages.filter(is_late()), "order_id")
        .select(
            "product_id", pmod(spark_partition_id(), lit(_MERGE_FAN_IN)).alias("branch")
        )
        .groupBy("branch")
        .agg(
            call_function("approx_top_k_accumulate", "product_id", num_counters).alias(
                "sketch"
            ),
            count("*").alias("lines"),
        )
    )
    # The sketch merge fails on empty input, so group by a constant to return no rows instead.
    merged_sketch = partial_sketches.groupBy(lit(0).alias("everything")).agg(
        call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("lines").alias("total_late_items"),
    )
    top_products = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    return merged_sketch.select(
        inline(top_products).alias("product_id", "late_item_estimate"),
        "total_late_items",
    ).filter(col("late_item_estimate") > col("total_late_items") * min_share)
