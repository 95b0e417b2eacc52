"""Top-k reports and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, lit, row_number

from ordertrail.operators.joins import null_safe_join
from ordertrail.operators.ordered import OrderedGroups


def top_rows(df: DataFrame, limit: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first `limit` rows in sort order, with a 1-based `row_rank` column prepended."""
    rank = row_number().over(Window.orderBy(*order_by)).alias("row_rank")
    return df.orderBy(*order_by).limit(limit).select(rank, *df.columns)


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based `row_rank` within each group, optionally keeping its first `limit` rows."""
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit is not None and limit <= threshold:
        # Up to this threshold Spark limits each group before the shuffle, so a window is safe.
        rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        top_df = df.withColumn("row_rank", rank).filter(col("row_rank") <= limit)
        return top_df.withColumn("row_rank", col("row_rank").cast("long"))
    ranked_df = (
        OrderedGroups.of(df, group_by, order_by)
        .with_running_totals(row_rank=lit(1))
        .rows
    )
    return ranked_df if limit is None else ranked_df.filter(col("row_rank") <= limit)


def with_descending_rank(
    df: DataFrame, group_by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending value, with gaps after ties. Scans `df` twice."""
    tie_counts = df.groupBy(*group_by, value_col).agg(count("*").alias("_ties"))
    ordered_groups = OrderedGroups.of(tie_counts, group_by, [desc(value_col)])
    ranks = ordered_groups.with_running_totals(_through=col("_ties")).rows.select(
        *group_by, value_col, (col("_through") - col("_ties") + 1).alias(rank_col)
    )
    return null_safe_join(df, ranks, [*group_by, value_col], "inner")
