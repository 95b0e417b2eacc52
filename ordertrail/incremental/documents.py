"""Change detection for document versions loaded into raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordertrail.operators.joins import null_safe_join
from ordertrail.sinks.table import Table
from ordertrail.sources.collections import KEY


def filter_new_versions(
    batch: DataFrame, target: Table, version: str, supersede: bool
) -> DataFrame:
    """Return the batch rows with no match in `target` on id, version and `_row_hash`.

    With `supersede`, also drop rows older than the stored version, treating null as the oldest.
    The batch must then have one row per id. The target is scanned once, and is not shuffled for
    small batches.
    """
    join_keys = [KEY, version, "_row_hash"]
    existing = target.lookup(batch, [KEY]).select(*join_keys)
    if not supersede:
        return null_safe_join(batch, existing.distinct(), join_keys, "left_anti")
    existing = existing.toDF("_stored_id", "_stored", "_stored_hash")
    incoming = col(version)
    stored = col("_stored")
    is_duplicate = incoming.eqNullSafe(stored) & col("_row_hash").eqNullSafe(
        col("_stored_hash")
    )
    is_stale = (
        col(KEY).isNotNull()
        & stored.isNotNull()
        & (incoming.isNull() | (incoming < stored))
    )
    skip_condition = col(KEY).eqNullSafe(col("_stored_id")) & (is_duplicate | is_stale)
    if not target.snapshot().data:
        return batch.join(existing, skip_condition, "left_anti")
    # Unmerged rows may repeat a hot key, and Spark splits skew only on the left side of this join.
    skipped_ids = existing.join(batch, skip_condition, "left_semi").select(
        col("_stored_id").alias(KEY)
    )
    return null_safe_join(batch, skipped_ids.distinct(), [KEY], "left_anti")
