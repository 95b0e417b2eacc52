"""Exact quantiles that, unlike Spark's `percentile`, never buffer a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from ordertrail.operators.ordered import OrderedGroups


def discrete_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute `value_count` and the given nearest-rank percentiles (0-100) for each group.

    Uses a histogram, so it is best suited to low-cardinality values such as whole hours or counts.
    """
    histogram = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    group_window = Window.partitionBy(*group_by)
    cumulative_df = histogram.withColumns(
        {
            "_through": F.sum("count").over(group_window.orderBy(value_col)),
            "_total": F.sum("count").over(group_window),
        }
    )
    candidates = {
        name: when(col("_through") * 100 >= col("_total") * percentile, col(value_col))
        for name, percentile in percentiles.items()
    }
    return cumulative_df.groupBy(*group_by).agg(
        F.sum("count").alias("value_count"),
        *(F.min(candidate).alias(name) for name, candidate in candidates.items()),
    )


def medians(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Compute `value_count` and `median` per group, averaging the middle two for even counts."""
    values_df = df.filter(col(value_col).isNotNull()).select(*group_by, value_col)
    ordered_groups = OrderedGroups.sliced_if_skewed(values_df, group_by, [value_col])
    ranked_df = ordered_groups.with_place("_place", "value_count").rows
    is_middle = (col("_place") * 2 - col("value_count")).between(0, 2)
    return (
        ranked_df.filter(is_middle)
        .groupBy(*group_by, "value_count")
        .agg(avg(value_col).alias("median"))
    )
