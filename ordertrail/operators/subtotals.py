"""Helpers for cube and rollup results with multiple aggregation levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def with_grand_total(
    df: DataFrame, keys: Sequence[str], zero_fill_cols: Sequence[str]
) -> DataFrame:
    """Ensure a grand total row (`level` = 'all'), which a cube or rollup omits for empty input.

    If the row has to be added, its `zero_fill_cols` are zero and its other measures are null.
    """
    placeholder_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        lit("all").alias("level")
    )
    measures = [name for name in df.columns if name not in ("level", *keys)]
    return (
        df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(*(F.max(name).alias(name) for name in measures))
        .fillna(0, list(zero_fill_cols))
    )
