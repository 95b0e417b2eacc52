"""Shared join and union helpers.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs
come directly from a shuffle and the next operator does not rely on the join's partitioning. A plain
join between two tables qualifies. A join preceded or followed by an aggregation on the same key
does not, and would process the hot key in a single task. `null_safe_join` and `skew_join` partition
on null-safe key expressions, which no adjacent aggregation shares, so AQE can still split them.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

_NUM_BUCKETS = 1024
# A bucket is skewed if it exceeds both this multiple of the mean size and the minimum row count.
_SKEW_FACTOR = 4
_MIN_SKEW_ROWS = 1000


def key_bucket(keys: Sequence[str]) -> Column:
    """Hash the key columns into one of a fixed number of buckets."""
    return pmod(xxhash64(*keys), lit(_NUM_BUCKETS))


def is_skewed(sizes: Sequence[int]) -> bool:
    """Return whether any `key_bucket` is far larger than average, given each bucket's row count."""
    return max(sizes, default=0) > max(
        _MIN_SKEW_ROWS, _SKEW_FACTOR * sum(sizes) / _NUM_BUCKETS
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task.

    Scans the key columns and shuffles only the per-bucket counts.
    """
    return is_skewed(
        [size for _, size in df.groupBy(key_bucket(keys)).count().collect()]
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null keys match as they do in a `groupBy`."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def skew_join(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform an equi-join that AQE can split on a hot key. Null keys never match."""
    return null_safe_join(left_df, right_df.filter(col(key).isNotNull()), [key], how)


def filter_by_load_keys(
    df: DataFrame, load_df: DataFrame, keys: Sequence[str], hot: bool = False
) -> DataFrame:
    """Return the rows of `df` whose keys appear in `load_df`.

    Applied before an outer join with a small load, this lets Spark scan a large table without
    shuffling it. Spark decides whether to broadcast from the load's estimated size, which is most
    accurate if the load is materialized, and falls back to the shuffle the outer join needs anyway.
    Set `hot` if either input may have a hot key, so that AQE can split this join and the next one.
    """
    load_keys = load_df.select(*keys).distinct()
    if hot:
        return null_safe_join(df, load_keys, keys, "left_semi")
    return df.join(load_keys, list(keys), "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
