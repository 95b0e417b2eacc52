"""The warehouse's three namespaces, and SQL access to their published tables and views."""

import re
from collections.abc import Iterable
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordertrail.filesystem import Folder
from ordertrail.functions.delivery import order_month
from ordertrail.schemas import SOURCE_TABLES
from ordertrail.session import scratch_folder
from ordertrail.sinks.namespace import Namespace
from ordertrail.sources.tables import TableFolder
from ordertrail.warehouse.models import MODELS, VIEWS, Model

_MONTH = "order_month"


class Warehouse:
    """The databases `<prefix>_raw`, `<prefix>_warehouse` and `<prefix>_reporting` under a folder.

    Loaders own the raw database, the warehouse database holds the staging views and star schema,
    and dashboards only need access to reporting. The prefix isolates environments such as dev and
    prod.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "dev"):
        self.spark = spark
        self.root = root
        self.prefix = prefix

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "dev") -> Self:
        """Open an existing warehouse and register it in this session's catalog."""
        Folder(spark, root).require()
        warehouse = cls(spark, root, prefix)
        for namespace in (warehouse.raw, warehouse.core, warehouse.reporting):
            namespace.register_stored()
        for view in VIEWS:
            if all(map(warehouse.has, view.reads)):
                warehouse.publish_view(view)
        return warehouse

    @classmethod
    def temporary(cls, spark: SparkSession, base_prefix: str = "dev") -> Self:
        """Create an isolated warehouse in scratch space for the lifetime of the application."""
        return cls(spark, scratch_folder(spark), f"{base_prefix}_{uuid4().hex[:12]}")

    @cached_property
    def raw(self) -> Namespace:
        """The namespace of the typed source tables."""
        return Namespace(self.spark, self.root, f"{self.prefix}_raw")

    @cached_property
    def core(self) -> Namespace:
        """The namespace of the staging views and the star schema."""
        return Namespace(self.spark, self.root, f"{self.prefix}_warehouse")

    @cached_property
    def reporting(self) -> Namespace:
        """The namespace of the marts."""
        return Namespace(self.spark, self.root, f"{self.prefix}_reporting")

    def namespace_of(self, name: str) -> Namespace:
        """Return the namespace in which a model or raw table is published."""
        if name not in MODELS:
            return self.raw
        return self.reporting if MODELS[name].namespace == "reporting" else self.core

    def qualified(self, name: str) -> str:
        """Return the fully qualified SQL name of a model or raw table."""
        return self.namespace_of(name).qualified(name)

    def has(self, name: str) -> bool:
        """Check if a model or raw table is published."""
        return self.namespace_of(name).has(name)

    def read(self, name: str) -> DataFrame:
        """Read a published model or raw table."""
        df = self.namespace_of(name).read(name)
        return df.drop(_MONTH) if name in MODELS and MODELS[name].by_month else df

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return the `model_name` and `row_count` of one or more published models."""
        count_queries = (
            f"SELECT '{name}' AS model_name, count(*) AS row_count FROM {self.qualified(name)}"
            for name in names
        )
        return self.spark.sql(" UNION ALL ".join(count_queries))

    def link_raw_tables(self, tables: TableFolder, names: Iterable[str]) -> None:
        """Register existing Parquet tables as raw tables without copying their data."""
        for name in names:
            self.raw.link(name, tables.location(name), SOURCE_TABLES[name])

    def publish_view(self, model: Model) -> None:
        """Create or replace a model's view over its published inputs."""
        query = model.view_sql.format(*map(self.qualified, model.reads))
        self.namespace_of(model.name).replace_view(model.name, query)

    def publish_table(
        self, model: Model, df: DataFrame, load_id: str | None = None
    ) -> None:
        """Overwrite a model's table with `df`."""
        partition_by = [_MONTH] if model.by_month else []
        if model.by_month:
            # Rebalance to write few files per month while splitting large months across tasks.
            df = df.select("*", order_month()).hint("rebalance", _MONTH)
        namespace = self.namespace_of(model.name)
        namespace.replace_table(
            model.name, df, partition_by=partition_by, load_id=load_id
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SELECT that may reference published models by their unqualified names.

        Filtering on the fact table's `order_month` column enables partition pruning.
        """
        tokens = set(re.findall(r"\w+", query.lower()))
        referenced = [name for name in MODELS if name in tokens and self.has(name)]
        ctes = ", ".join(
            f"{name} AS (TABLE {self.qualified(name)})" for name in referenced
        )
        body = query.strip().removesuffix(";")
        return self.spark.sql(f"WITH {ctes} ({body}\n)" if referenced else body)
