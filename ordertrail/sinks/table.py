"""A versioned Parquet table with atomic writes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from ordertrail.filesystem import Folder
from ordertrail.functions.names import quote_identifier
from ordertrail.operators.joins import null_safe_join, filter_by_load_keys
from ordertrail.operators.versions import get_latest_versions
from ordertrail.session import materialize, create_local_dataframe
from ordertrail.sinks.commits import (
    QUARANTINED,
    read_bucketed,
    read_commit,
    write_bucketed,
    write_commit,
    write_data,
    write_with_quarantine,
)

# Compaction merges upserted rows into the base data once they reach this fraction of its row count,
# which keeps the rewrite cost proportional to the number of changed rows.
_REWRITE_THRESHOLD = 0.25

# Filters a DataFrame to a subset of keys.
_RowFilter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. Version 0 is the table before its first write."""

    version: int = 0
    schema: dict | None = None
    # Base data folders, and change folders whose upserted rows override them by `key`.
    data: Sequence[str] = ()
    changes: Sequence[str] = ()
    key: Sequence[str] = ()
    # The folder written by this version's upsert, even if it was compacted immediately.
    upserted: str | None = None
    # Layout of the first data folder: partitioned by columns or bucketed by `key`.
    partition_by: Sequence[str] = ()
    buckets: int = 0
    # Quarantine folders since the last replace, and the column holding the rejection reason.
    quarantine: Sequence[str] = ()
    quarantine_by: str | None = None
    # Committed load IDs, and custom metadata that the writing job stores with them.
    loads: Sequence[str] = ()
    notes: Mapping = field(default_factory=dict)

    @property
    def is_compact(self) -> bool:
        """Whether this version has a single data folder and no change folders."""
        return len(self.data) == 1 and not self.changes

    @property
    def folders(self) -> set[str]:
        """All folders referenced by this version."""
        return {*self.data, *self.changes, self.upserted, *self.quarantine} - {None}


class Table:
    """A single-writer table that supports replace, append and upsert.

    A write is skipped if its `load_id` is already committed, which makes retries idempotent.
    `notes`, such as a cursor, are committed atomically with the data. Rows with a non-null value
    in the string column `quarantine_by` are quarantined instead, in the same pass and the same
    commit; that column is not part of the table schema.

    Upserts are merge-on-read: each writes only its own rows. To keep reads cheap, changes are
    compacted whenever the number of change folders reaches `compact_after`.

    With `keep_versions`, this instance deletes data it wrote once that many newer versions no
    longer reference it. Readers must finish with a version before then. Data written by earlier
    runs is never deleted; see `unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: int = 20,
        keep_versions: int | None = None,
    ):
        if keep_versions is not None and keep_versions < 2:
            raise ValueError(
                "At least two versions must be kept, as a write reads the one before"
            )
        self.spark = spark
        self.folder = Folder(spark, path)
        self.compact_after = compact_after
        self.keep_versions = keep_versions

    def companion(self, name: str) -> Self:
        """Return an auxiliary table in a subfolder, with the same compaction and retention."""
        return Table(
            self.spark, self.folder.child(name), self.compact_after, self.keep_versions
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for `version`, defaulting to the current version."""
        return Snapshot(**(read_commit(self.folder, version) or {}))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.snapshot().version > 0

    def read(self, schema_if_missing: StructType | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes.

        If the table has no commits, return an empty DataFrame with `schema_if_missing`, or raise
        `FileNotFoundError` if no schema is given.
        """
        current = self.snapshot()
        if current.version:
            return self._rows(current)
        if schema_if_missing is None:
            raise FileNotFoundError(
                f"No table has been committed at {self.folder.path}"
            )
        return create_local_dataframe(self.spark, [], schema_if_missing)

    def lookup(
        self,
        load_df: DataFrame,
        key: Sequence[str],
        schema_if_missing: StructType | None = None,
    ) -> DataFrame:
        """Like `read`, but return only rows whose key is in `load_df`, using null-safe equality.

        Rows are filtered before the base data is merged with the changes, so a small load avoids
        a large shuffle regardless of how many upserted rows await compaction.
        """
        current = self.snapshot()
        if not current.version:
            return self.read(schema_if_missing)
        self._require_key(current, key)
        return self._rows(
            current,
            lambda rows: filter_by_load_keys(
                rows, load_df, key, hot=not current.buckets
            ),
        )

    def with_stored(self, batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Materialize the batch and add a `stored` struct with this table's row for each key."""
        batch_df = materialize(batch_df)
        stored_df = self.lookup(batch_df, key).select(*key, struct("*").alias("stored"))
        return null_safe_join(batch_df, stored_df, key)

    def read_quarantine(self) -> DataFrame:
        """Read rows quarantined by the last replace and later writes, with the reason column."""
        current = self.snapshot()
        if not current.quarantine:
            raise FileNotFoundError(
                f"The table at {self.folder.path} has no quarantine"
            )
        return self._scan(
            current, current.quarantine, **{current.quarantine_by: "string"}
        )

    def read_upserted(
        self, after_version: int, through_version: int
    ) -> DataFrame | None:
        """Read all rows upserted after `after_version`, up to and including `through_version`.

        Return None if the range is empty, or if it includes a commit other than an upsert, since
        the upserted rows would then be an incomplete change set.
        """
        snapshots = [
            self.snapshot(version)
            for version in range(after_version + 1, through_version + 1)
        ]
        folders = [snapshot.upserted for snapshot in snapshots]
        return self._scan(snapshots[-1], folders) if folders and all(folders) else None

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        quarantine_by: str | None = None,
        load_id: str | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the table with `rows`."""
        current = self.snapshot()
        if load_id in current.loads:
            return
        empty_snapshot = Snapshot(current.version, partition_by=partition_by)
        next_snapshot, folder = self._write(empty_snapshot, rows, quarantine_by)
        self._commit(replace(next_snapshot, data=[folder]), load_id, notes)

    def replace_bucketed(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Overwrite the table with `rows`, bucketed by `key` with one bucket per shuffle partition.

        Joins on the key and upserts of any size then avoid shuffling the stored rows. The key must
        never be null.
        """
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        empty_snapshot = Snapshot(self.snapshot().version, key=key, buckets=num_buckets)
        folder = write_bucketed(self.folder, rows, key, num_buckets)
        self._commit(replace(self._following(empty_snapshot, rows), data=[folder]))

    def append(
        self,
        rows: DataFrame,
        *,
        quarantine_by: str | None = None,
        load_id: str | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Append `rows`, first compacting earlier upserts so they cannot override the new rows."""
        current = self.snapshot()
        if load_id in current.loads:
            return
        if current.buckets or current.partition_by:
            raise ValueError(f"Appending would break the layout of {self.folder.path}")
        base_snapshot = self._rewritten(current) if current.changes else current
        next_snapshot, folder = self._write(base_snapshot, rows, quarantine_by)
        self._commit(
            replace(next_snapshot, data=[*base_snapshot.data, folder]), load_id, notes
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        delete_where: Column | None = None,
        quarantine_by: str | None = None,
        load_id: str | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert `rows`, which must be unique by `key`, replacing all stored rows with those keys.

        Rows matching `delete_where` delete their key from the table instead.
        """
        current = self.snapshot()
        if load_id in current.loads:
            return
        self._require_key(current, key)
        if current.partition_by:
            raise ValueError(
                f"The table at {self.folder.path} is partitioned; replace it instead"
            )
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        metadata_cols = {
            "_version": lit(current.version + 1).cast("long"),
            "_deleted": is_deleted,
        }
        next_snapshot, folder = self._write(
            current, rows, quarantine_by, **metadata_cols
        )
        next_snapshot = replace(
            next_snapshot, changes=[*current.changes, folder], key=key, upserted=folder
        )
        if len(next_snapshot.changes) >= self.compact_after:
            next_snapshot = self._with_changes_compacted(next_snapshot)
        self._commit(next_snapshot, load_id, notes)

    def compact(self) -> None:
        """Rewrite the table into a single Parquet folder unless it is already compact."""
        current = self.snapshot()
        if not current.is_compact:
            self._commit(self._rewritten(self._following(current, self.read())))

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data folders not referenced by the latest versions, for a retention job to delete.

        The result includes the folder of any in-progress write, so call this only when no writer
        is running.
        """
        unused = set(self.folder.subfolders("data/*")) - self._used_folders(
            keep_versions
        )
        return [self.folder.child(folder) for folder in sorted(unused)]

    def _require_key(self, snapshot: Snapshot, key: Sequence[str]) -> None:
        if snapshot.key and list(snapshot.key) != list(key):
            raise ValueError(
                f"The table at {self.folder.path} is keyed by {snapshot.key}"
            )

    def _used_folders(self, keep_versions: int) -> set[str]:
        latest_version = self.snapshot().version
        versions = range(latest_version, max(latest_version - keep_versions, 0), -1)
        used = {name for version in versions for name in self.snapshot(version).folders}
        return {name.partition(f"/{QUARANTINED}=")[0] for name in used}

    def _write(
        self,
        current: Snapshot,
        rows: DataFrame,
        quarantine_by: str | None,
        **metadata_cols: Column,
    ) -> tuple[Snapshot, str]:
        """Write `rows` and return the next snapshot and the folder of valid rows.

        The snapshot includes any new quarantine folder.
        """
        if quarantine_by is None:
            next_snapshot = self._following(current, rows)
            return next_snapshot, write_data(
                self.folder, rows.withColumns(metadata_cols), current.partition_by
            )
        next_snapshot = self._following(current, rows.drop(quarantine_by))
        flagged_df = rows.withColumns(
            {**metadata_cols, QUARANTINED: col(quarantine_by).isNotNull()}
        )
        valid_folder, quarantine_folder = write_with_quarantine(
            self.folder, flagged_df, current.partition_by
        )
        quarantine = [*current.quarantine, quarantine_folder]
        return (
            replace(next_snapshot, quarantine=quarantine, quarantine_by=quarantine_by),
            valid_folder,
        )

    def _following(self, current: Snapshot, rows: DataFrame) -> Snapshot:
        schema = current.schema or rows.schema.jsonValue()
        expected = StructType.fromJson(schema).simpleString()
        actual = rows.schema.simpleString()
        if actual != expected:
            raise ValueError(
                f"The table at {self.folder.path} holds {expected}, not {actual}"
            )
        return replace(
            current, version=current.version + 1, schema=schema, upserted=None
        )

    def _commit(
        self,
        snapshot: Snapshot,
        load_id: str | None = None,
        notes: Mapping | None = None,
    ) -> None:
        load_ids = snapshot.loads if load_id is None else [*snapshot.loads, load_id]
        notes = {**snapshot.notes, **(notes or {})}
        write_commit(
            self.folder, asdict(replace(snapshot, loads=load_ids, notes=notes))
        )
        if self.keep_versions:
            self.folder.remove_own(but=self._used_folders(self.keep_versions))

    def _rewritten(self, snapshot: Snapshot) -> Snapshot:
        merged_df = self._rows(snapshot)
        if snapshot.buckets:
            folder = write_bucketed(
                self.folder, merged_df, snapshot.key, snapshot.buckets
            )
        else:
            folder = write_data(self.folder, merged_df)
        return replace(snapshot, data=[folder], changes=())

    def _with_changes_compacted(self, snapshot: Snapshot) -> Snapshot:
        change_count = self._scan(snapshot, snapshot.changes).count()
        if (
            change_count
            >= _REWRITE_THRESHOLD * self._scan(snapshot, snapshot.data).count()
        ):
            return self._rewritten(snapshot)
        return replace(
            snapshot, changes=[write_data(self.folder, self._net_changes(snapshot))]
        )

    def _scan(
        self, snapshot: Snapshot, folders: Sequence[str], /, **extra: str
    ) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        for name, data_type in extra.items():
            schema.add(name, data_type)
        paths = [self.folder.child(name) for name in folders]
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select(*map(quote_identifier, schema.names))
        )

    def _net_changes(
        self, snapshot: Snapshot, row_filter: _RowFilter = _identity
    ) -> DataFrame:
        changes_df = row_filter(
            self._scan(snapshot, snapshot.changes, _version="long", _deleted="boolean")
        )
        if len(snapshot.changes) == 1:
            return changes_df
        return get_latest_versions(changes_df, snapshot.key, ["_version"])

    def _base(self, snapshot: Snapshot) -> DataFrame:
        if not snapshot.buckets:
            return self._scan(snapshot, snapshot.data)
        path = self.folder.child(snapshot.data[0])
        schema = StructType.fromJson(snapshot.schema)
        return read_bucketed(self.spark, path, schema, snapshot.key, snapshot.buckets)

    def _rows(
        self, snapshot: Snapshot, row_filter: _RowFilter = _identity
    ) -> DataFrame:
        if not snapshot.changes:
            return row_filter(self._base(snapshot))
        net_changes_df = self._net_changes(snapshot, row_filter)
        upserted_df = net_changes_df.filter("NOT _deleted").drop("_version", "_deleted")
        if not snapshot.data:
            return upserted_df
        base_df = row_filter(self._base(snapshot))
        key = list(snapshot.key)
        changed_keys_df = row_filter(
            self._scan(snapshot, snapshot.changes).select(*key)
        )
        if snapshot.buckets:
            unchanged_df = base_df.join(changed_keys_df, key, "left_anti")
        else:
            unchanged_df = null_safe_join(base_df, changed_keys_df, key, "left_anti")
        return upserted_df.unionByName(unchanged_df)
