"""Materialized aggregates maintained incrementally from a change feed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ordertrail.operators.versions import get_superseding_versions
from ordertrail.session import scratch_scope
from ordertrail.sinks.table import Table


@dataclass(frozen=True)
class StoredTotals:
    """An aggregate table of integer `amounts` summed by `group`.

    The first amount is a row count; a group is deleted when it reaches zero. `finish` adds derived
    columns, such as rates, which are stored alongside the sums.
    """

    table: Table
    group: Sequence[str]
    amounts: Sequence[str]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def position(self) -> int | None:
        """Return the last committed `position`, a checkpoint of the input already aggregated."""
        return self.table.snapshot().notes.get("position")

    def reset(self, df: DataFrame, position: int) -> None:
        """Overwrite the table with totals computed from `df`."""
        sums = self._summed(df).filter(col(self.amounts[0]) != 0)
        self.table.replace(self.finish(sums), notes={"position": position})

    @scratch_scope()
    def add(self, deltas: DataFrame, position: int) -> None:
        """Add `deltas`, which may be negative, to the totals. Only affected groups are written."""
        sums = self._summed(deltas)
        if self.table.exists():
            updated = {
                name: col(name) + coalesce(col("stored")[name], lit(0))
                for name in self.amounts
            }
            sums = (
                self.table.with_stored(sums, self.group)
                .withColumns(updated)
                .drop("stored")
            )
        is_empty_group = col(self.amounts[0]) == 0
        state = {"position": position}
        self.table.upsert(
            self.finish(sums), self.group, delete_where=is_empty_group, notes=state
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.group).agg(
            *(F.sum(name).alias(name) for name in self.amounts)
        )


@dataclass(frozen=True)
class VersionedTotals:
    """Totals that include only the latest version of each `key`.

    The `ledger` stores each key's current and previous contribution. A new version adds the current
    one and retracts the previous one, which also handles keys that change group. The ledger is
    written first and the totals record the ledger version they include, so the next run recovers
    from a failure between the two writes.
    """

    ledger: Table
    totals: StoredTotals
    key: Sequence[str]
    version: Sequence[str]

    def start(self, contributions: DataFrame) -> None:
        """Rebuild the ledger and totals from `contributions`, which must have one row per key."""
        null_previous = when(lit(False), struct(*self._columns))
        initial_rows = contributions.select(
            *self._columns, null_previous.alias("previous")
        )
        self.ledger.replace_bucketed(initial_rows, self.key)
        self._catch_up()

    def apply(
        self, batch: DataFrame, contribution_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply a batch of versions, ignoring duplicate and stale ones.

        `contribution_fn` adds the group and amount columns to the new or updated rows.
        """
        if self.ledger.exists():
            existing = self.ledger.lookup(batch, self.key).select(*self._columns)
        else:
            existing = contribution_fn(batch).select(*self._columns).limit(0)
        changed = contribution_fn(
            get_superseding_versions(batch, existing, self.key, self.version)
        )
        self.ledger.upsert(changed.select(*self._columns, "previous"), self.key)
        self._catch_up()

    @property
    def _columns(self) -> list[str]:
        return [*self.key, *self.version, *self.totals.group, *self.totals.amounts]

    def _catch_up(self) -> None:
        checkpoint = self.totals.position() or 0
        ledger_version = self.ledger.snapshot().version
        changes = self.ledger.read_upserted(checkpoint, ledger_version)
        if changes is None:
            self.totals.reset(self.ledger.read(), ledger_version)
            return
        negated = {name: -col(name) for name in self.totals.amounts}
        retractions = (
            changes.dropna(subset="previous").select("previous.*").withColumns(negated)
        )
        self.totals.add(
            changes.drop("previous").unionByName(retractions), ledger_version
        )
