"""Deduplication and change detection for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct


def get_latest_versions(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by `version_cols`, treating null as the oldest.

    Uses an aggregation, so keys with many versions are partially aggregated before the shuffle and
    streaming DataFrames are supported.
    """
    payload = struct(*(name for name in df.columns if name not in key))
    latest_df = df.groupBy(*key).agg(
        max_by(payload, struct(*version_cols)).alias("_newest")
    )
    return latest_df.select(*key, "_newest.*").select(*df.columns)


def get_superseding_versions(
    load_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return each key's latest record in `load_df` if it is new or supersedes the target's.

    The `previous` struct holds the target row being replaced, or null for a new key. Keys must not
    be null. `target_df` only needs to cover the keys in the load.
    """
    previous_df = target_df.select(*key, struct(*target_df.columns).alias("previous"))
    target_version = struct(
        *(col("previous")[name].alias(name) for name in version_cols)
    )
    candidates = get_latest_versions(load_df, key, version_cols).join(
        previous_df, list(key), "left"
    )
    is_newer = col("previous").isNull() | (struct(*version_cols) > target_version)
    return candidates.filter(is_newer).select(*load_df.columns, "previous")
