"""Skew-tolerant running totals and lag/lead over ordered groups of any size.

A Spark window sorts each group in a single task, which fails when one seller, order or month holds
a large share of a table. This module first range-partitions the rows evenly along the sort order,
so a large group spans many partitions. Windows run within each partition, and values carried over
from other partitions are computed from one summary row per partition and group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from ordertrail.operators.joins import null_safe_join
from ordertrail.session import materialize

_PARTITION_ID = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned by group and sort order. Create with `of` and read with `rows`."""

    sliced: DataFrame
    edge_groups: DataFrame | None
    group: Sequence[str]
    order: Sequence[Column | str]
    # Whether a repartition is still needed to give each range partition its own task.
    scattered: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        """Range-partition `df`. Rows that tie on `order_by` are adjacent, in arbitrary order."""
        # Use the input partition ID as a tiebreaker so that long runs of equal rows are split too.
        ranged_df = df.withColumn(
            _PARTITION_ID, spark_partition_id()
        ).repartitionByRange(*group_by, *order_by, _PARTITION_ID)
        # Range bounds are resampled on every evaluation; materialize to keep partition IDs stable.
        partitioned_df = materialize(
            ranged_df.withColumn(_PARTITION_ID, spark_partition_id())
        )
        boundary_groups = (
            _get_boundary_groups(partitioned_df, group_by) if group_by else None
        )
        return cls(partitioned_df, boundary_groups, group_by, order_by, scattered=True)

    @classmethod
    def sliced_if_skewed(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        """Range-partition `df` as in `of`, but only if its groups are skewed.

        Intended for inputs that are cheap to scan twice and usually have small groups. The groups
        are counted first. If none exceeds half the average rows per shuffle partition, all rows get
        the same partition ID and the plan reduces to plain windows.
        """
        has_large_group = F.max("count") * 2 * _get_shuffle_partitions(df) > F.sum(
            "count"
        )
        if df.groupBy(*group_by).count().agg(has_large_group).first()[0]:
            return cls.of(df, group_by, order_by)
        unsplit_df = df.withColumn(_PARTITION_ID, lit(0))
        return cls(
            unsplit_df,
            unsplit_df.select(*group_by, _PARTITION_ID).limit(0),
            group_by,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self.sliced.drop(_PARTITION_ID)

    def with_running_totals(self, **amounts: Column) -> Self:
        """Add each amount's inclusive running total within the group. Amounts must not be null."""
        offsets = {
            name: self._in_earlier_slices(amount) for name, amount in amounts.items()
        }
        totals = {name: self._running(amount, name) for name, amount in amounts.items()}
        return self._with_columns(totals, carried=offsets)

    def with_place(self, row_number_col: str, size_col: str) -> Self:
        """Add the 1-based row number within the group and the group's row count."""
        one = lit(1)
        carried = {
            row_number_col: self._in_earlier_slices(one),
            size_col: F.sum(F.sum(one)).over(Window.partitionBy(*self.group)),
        }
        size_in_partition = F.sum(one).over(
            Window.partitionBy(*self.group, _PARTITION_ID)
        )
        columns = {
            row_number_col: self._running(one, row_number_col),
            size_col: coalesce(col("_carried")[size_col], size_in_partition),
        }
        return self._with_columns(columns, carried)

    def with_neighbours(self, *columns: str) -> Self:
        """Add `previous` (lag) and `next` (lead) structs of the sort columns and `columns`.

        They are null at group boundaries. The sort order must be given as column names.
        """
        row = struct(*self.order, *columns)
        carried = {
            "previous": lag(F.max(row)).over(self._across_slices),
            "next": lead(F.min(row)).over(self._across_slices),
        }
        neighbours = {
            "previous": coalesce(
                lag(row).over(self._within_slice), "_carried.previous"
            ),
            "next": coalesce(lead(row).over(self._within_slice), "_carried.next"),
        }
        return self._with_columns(neighbours, carried)

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group, _PARTITION_ID).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_PARTITION_ID)

    def _in_earlier_slices(self, amount: Column) -> Column:
        window = self._across_slices.rowsBetween(Window.unboundedPreceding, -1)
        return F.sum(F.sum(amount)).over(window)

    def _running(self, amount: Column, offset_field: str) -> Column:
        window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(amount).over(window) + coalesce(
            col("_carried")[offset_field], lit(0)
        )

    def _with_columns(
        self, columns: Mapping[str, Column], carried: Mapping[str, Column]
    ) -> Self:
        """Add columns that may reference `_carried`, a struct of windows over partition aggregates.

        Only a partition's first and last groups can span other partitions, and the struct is null
        for the rest. Both broadcasts therefore hold at most two rows per shuffle partition,
        regardless of data size.
        """
        keys = [*self.group, _PARTITION_ID]
        boundary_df = self.sliced
        if self.edge_groups is not None:
            boundary_df = null_safe_join(
                boundary_df, broadcast(self.edge_groups), keys, "left_semi"
            )
        carried_struct = struct(*(expr.alias(name) for name, expr in carried.items()))
        summary_df = boundary_df.groupBy(*keys).agg(carried_struct.alias("_carried"))
        df = self.sliced
        if self.scattered:
            # Hash partitioning would assign several ranges to some tasks and none to others.
            df = df.repartitionById(_get_shuffle_partitions(df), _PARTITION_ID)
        result_df = null_safe_join(df, broadcast(summary_df), keys).withColumns(columns)
        return replace(self, sliced=result_df.drop("_carried"), scattered=False)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_boundary_groups(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    key = struct(*group_by)
    bounds = df.groupBy(_PARTITION_ID).agg(array(F.min(key), F.max(key)).alias("ends"))
    return bounds.select(_PARTITION_ID, inline("ends"))
