"""Compare two published builds to find the rows a release would add, remove or change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    shiftleft,
    shiftright,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField

from ordertrail.operators.joins import is_skewed, key_bucket, union_all
from ordertrail.session import run_concurrently, create_local_dataframe
from ordertrail.sinks.table import Table
from ordertrail.warehouse.catalog import Warehouse
from ordertrail.warehouse.models import MODELS, STANDARD_BUILD

STANDARD_TABLES = tuple(
    name for name in STANDARD_BUILD if MODELS[name].materialization == "table"
)

_COUNTS = ("added_count", "removed_count", "changed_count")


def diff_warehouses(
    old: Warehouse,
    new: Warehouse,
    target: Table,
    names: Sequence[str] = STANDARD_TABLES,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Overwrite `target` with the `diff_rows` of the named models, and return counts per model.

    Neither build is modified. Models with no differences are included in the counts.
    """
    pairs = {name: (old.read(name), new.read(name), MODELS[name].key) for name in names}
    bucket_stats = dict(
        zip(pairs, _compare_buckets([_row_hashes(*pair) for pair in pairs.values()]))
    )

    def diff_model(name: str) -> DataFrame:
        df = diff_rows(*pairs[name], tolerance, bucket_stats[name])
        return df.select(lit(name).alias("model_name"), "*")

    target.replace(union_all(run_concurrently(target.spark, diff_model, names)))
    old_counts = [
        (name, sum(bucket.old_rows for bucket in bucket_stats[name])) for name in names
    ]
    old_counts_df = create_local_dataframe(
        target.spark, old_counts, "model_name string, old_rows bigint"
    )
    totals = (
        target.read()
        .groupBy("model_name")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )
    unchanged_count = col("old_rows") - col("removed_count") - col("changed_count")
    summary = old_counts_df.join(totals, "model_name", "left").fillna(0, list(_COUNTS))
    return summary.select(
        "model_name", *_COUNTS, unchanged_count.alias("unchanged_count")
    )


def diff_rows(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    tolerance: float = 1e-9,
    bucket_stats: Sequence[Row] | None = None,
) -> DataFrame:
    """Return each differing `key` as JSON, with its `difference` type and `changed_columns`.

    Null matches null and NaN matches NaN. Doubles are equal within `tolerance` times the greatest
    of 1 and their absolute values. Rows with a duplicate key are compared as a group, column by
    column and without tolerance; the counts show how many were added, removed, or matched and
    changed.

    Unless precomputed `bucket_stats` are given, both sides are eagerly scanned once to find the
    key buckets whose checksums match.
    """
    if bucket_stats is None:
        [bucket_stats] = _compare_buckets([_row_hashes(old, new, key)])
    value_fields = [field for field in old.schema if field.name not in key]
    is_new = col("_is_new")
    row = struct(*old.columns)
    sign = _sign()
    # Grouping the union of both sides requires only one shuffle.
    candidates = _filter_changed_buckets(_union_sides(old, new), key, bucket_stats)
    paired = candidates.groupBy(*key).agg(
        count_if(~is_new).alias("_olds"),
        count_if(is_new).alias("_news"),
        any_value(when(~is_new, row), True).alias("_old"),
        any_value(when(is_new, row), True).alias("_new"),
        array(*(F.sum(sign * F.hash(field.name)) for field in value_fields)).alias(
            "_balances"
        ),
    )
    old_count = col("_olds")
    new_count = col("_news")
    matched_count = least(old_count, new_count)
    is_unique = greatest(old_count, new_count) == 1
    diff_flags = [
        when(is_unique, ~_values_match(field, tolerance)).otherwise(
            col("_balances")[i] != 0
        )
        for i, field in enumerate(value_fields)
    ]
    names = (
        when((matched_count > 0) & differs, field.name)
        for differs, field in zip(diff_flags, value_fields)
    )
    has_changes = size("changed_columns") > 0
    diff_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return (
        paired.withColumn(
            "changed_columns", array_compact(array(*names).cast("array<string>"))
        )
        .filter(has_changes | (old_count != new_count))
        .select(
            to_json(struct(*key), {"ignoreNullFields": "false"}).alias("key"),
            diff_type.alias("difference"),
            "changed_columns",
            (new_count - matched_count).alias("added_count"),
            (old_count - matched_count).alias("removed_count"),
            when(has_changes, matched_count).otherwise(0).alias("changed_count"),
        )
    )


def _union_sides(old: DataFrame, new: DataFrame) -> DataFrame:
    return union_all(
        df.withColumn("_is_new", lit(is_new))
        for is_new, df in ((False, old), (True, new))
    )


def _sign() -> Column:
    return when(col("_is_new"), 1).otherwise(-1).cast("long")


def _row_hashes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each row's `key_bucket`, sign (-1 for old, 1 for new) and two content hashes."""
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    hash_inputs = [*old.columns, *(isnull(name) for name in old.columns)]
    hashes = [
        xxhash64(lit(seed), *hash_inputs).alias(seed) for seed in ("first", "second")
    ]
    return _union_sides(old, new).select(
        key_bucket(key).alias("slice"), _sign().alias("sign"), *hashes
    )


def _compare_buckets(tables: Sequence[DataFrame]) -> list[list[Row]]:
    """Compute per-bucket statistics from each table's `_row_hashes` in a single pass.

    Each bucket has `rows` and `old_rows` counts, and a `differs` flag that is set if its two sides
    differ in row count or 128-bit checksum.
    """
    hashed = union_all(df.withColumn("table", lit(i)) for i, df in enumerate(tables))
    # Sum each hash as two 32-bit halves to avoid overflow.
    hash_halves = [
        half
        for name in ("first", "second")
        for half in (shiftright(name, 32), shiftright(shiftleft(name, 32), 32))
    ]
    diff_flags = (F.sum(col("sign") * value) != 0 for value in (1, *hash_halves))
    bucket_stats = hashed.groupBy("table", "slice").agg(
        count("*").alias("rows"),
        count_if(col("sign") < 0).alias("old_rows"),
        greatest(*diff_flags).alias("differs"),
    )
    stats_by_table = [[] for _ in tables]
    for bucket in bucket_stats.collect():
        stats_by_table[bucket.table].append(bucket)
    return stats_by_table


def _filter_changed_buckets(
    combined: DataFrame, key: Sequence[str], bucket_stats: Sequence[Row]
) -> DataFrame:
    """Keep only the rows in buckets that differ."""
    df = combined.filter(
        key_bucket(key).isin(
            [bucket.slice for bucket in bucket_stats if bucket.differs]
        )
    )
    # Partial aggregation before the shuffle doubles row width, so it only pays off for a hot key.
    return (
        df
        if is_skewed([bucket.rows for bucket in bucket_stats])
        else df.repartition(*key)
    )


def _values_match(field: StructField, tolerance: float) -> Column:
    old = col("_old")[field.name]
    new = col("_new")[field.name]
    if not isinstance(field.dataType, DoubleType):
        return old.eqNullSafe(new)
    abs_diff = F.abs(old - new)
    magnitude = greatest(lit(1.0), F.abs(old), F.abs(new))
    is_close = (abs_diff < float("inf")) & (abs_diff <= tolerance * magnitude)
    return old.eqNullSafe(new) | is_close.eqNullSafe(True)
