"""Catalog databases that expose stored tables and views by name."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertrail.filesystem import Folder
from ordertrail.functions.names import quote_identifier, quote_literal
from ordertrail.sinks.table import Snapshot, Table


class Namespace:
    """A database in the session catalog whose tables are stored under `root/name`."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"A namespace takes lower-case letters, digits and _, not {name!r}"
            )
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, f"{root}/{name}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_literal(self.folder.path)}"
        )

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this namespace."""
        return f"{self.name}.{name}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a published table or view."""
        return self.spark.table(self.qualified(name))

    def stored(self, name: str) -> Table:
        """Return the underlying `Table` for a table name."""
        return Table(self.spark, self.folder.child(name))

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        quarantine_by: str | None = None,
        load_id: str | None = None,
    ) -> None:
        """Overwrite the table with `df` and publish the new version to the catalog."""
        self.stored(name).replace(
            df, partition_by=partition_by, quarantine_by=quarantine_by, load_id=load_id
        )
        self.publish(name)

    def publish(self, name: str) -> None:
        """Register a stored table's current snapshot in the catalog without rewriting data."""
        table = self.stored(name)
        snapshot = table.snapshot()
        if snapshot.is_compact:
            path = table.folder.child(snapshot.data[0])
            self.link(
                name, path, StructType.fromJson(snapshot.schema), snapshot.partition_by
            )
        else:
            self._publish_folders(name, table.folder, snapshot)

    def replace_view(self, name: str, query: str) -> None:
        """Publish a SELECT statement as a view."""
        if self._kind(name) == "EXTERNAL":
            self._drop(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def link(
        self, name: str, path: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Register existing Parquet data as an external table. No data is copied or deleted."""
        data_folder = Folder(self.spark, path)
        # Spark would silently treat a mistyped location as an empty table.
        data_folder.require()
        table = self.qualified(name)
        table_type = self._kind(name)
        if table_type not in (None, "EXTERNAL", "VIEW"):
            raise ValueError(f"{table} exists and is not an external table")
        if partition_by:
            # Stage the table so that readers cannot see it before its partitions are recovered.
            staging_name = f"{name}__draft"
            self._create(staging_name, data_folder.path, schema, partition_by)
            self.spark.catalog.recoverPartitions(self.qualified(staging_name))
            self._drop(name)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(staging_name)} RENAME TO {table}"
            )
        elif (
            table_type == "EXTERNAL"
            and self.read(name).schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {quote_literal(data_folder.path)}"
            )
            self.spark.catalog.refreshTable(table)
        else:
            self._create(name, data_folder.path, schema)

    def register_stored(self) -> None:
        """Register every table stored in this namespace's folder with a new catalog."""
        for name in self.folder.subfolders():
            if self.stored(name).exists():
                self.publish(name)

    def _publish_folders(self, name: str, folder: Folder, snapshot: Snapshot) -> None:
        """Publish a merge-on-read view over a backing table with one partition per folder."""
        schema = StructType.fromJson(snapshot.schema)
        backing_table = f"{name}__folders"
        columns = ", ".join(map(quote_identifier, schema.names))
        backing_schema = (
            schema.add("_version", "long")
            .add("_deleted", "boolean")
            .add("_folder", "string")
        )
        if (
            not self.has(backing_table)
            or self.read(backing_table).schema.simpleString()
            != backing_schema.simpleString()
        ):
            self._create(backing_table, folder.path, backing_schema, ["_folder"])
        partition_specs = " ".join(
            f"PARTITION (_folder = {quote_literal(subfolder)}) LOCATION {quote_literal(folder.child(subfolder))}"
            for subfolder in (*snapshot.data, *snapshot.changes)
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(backing_table)} ADD IF NOT EXISTS {partition_specs}"
        )

        def build_subquery(subfolders: Sequence[str]) -> str:
            in_list = ", ".join(map(quote_literal, subfolders)) or "NULL"
            return f"(SELECT * FROM {self.qualified(backing_table)} WHERE _folder IN ({in_list}))"

        query = f"SELECT {columns} FROM {build_subquery(snapshot.data)} older"
        if snapshot.changes:
            join_condition = " AND ".join(
                f"older.{key} <=> newer.{key}" for key in snapshot.key
            )
            query += f" ANTI JOIN {build_subquery(snapshot.changes)} newer ON {join_condition} UNION ALL "
        if len(snapshot.changes) == 1:
            # Keys are unique within a single upsert, so no deduplication is needed.
            query += f"SELECT {columns} FROM {build_subquery(snapshot.changes)} WHERE NOT _deleted"
        elif snapshot.changes:
            query += f"""
                SELECT newest.* FROM (
                    SELECT max_by(struct({columns}), _version) AS newest
                    FROM {build_subquery(snapshot.changes)}
                    GROUP BY {", ".join(snapshot.key)}
                    HAVING NOT max_by(_deleted, _version)
                )"""
        self.replace_view(name, query)

    def _kind(self, name: str) -> str | None:
        catalog = self.spark.catalog
        return (
            catalog.getTable(self.qualified(name)).tableType if self.has(name) else None
        )

    def _create(
        self, name: str, path: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        self._drop(name)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({schema.toNullable().toDDL()}) USING parquet"
            f" {partition_clause} LOCATION {quote_literal(path)}"
        )

    def _drop(self, name: str) -> None:
        """Drop a view or external table from the catalog without deleting its data."""
        if object_type := {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(self._kind(name)):
            self.spark.sql(f"DROP {object_type} {self.qualified(name)}")
