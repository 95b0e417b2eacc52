"""Input and output helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from ordertrail.session import scratch_folder
from ordertrail.sinks.table import Table
from ordertrail.sources.tables import ReadTable, TableFolder
from ordertrail.warehouse.build import build_warehouse
from ordertrail.warehouse.catalog import Warehouse
from ordertrail.warehouse.models import build_model_reader, get_raw_dependencies


def create_reader(spark: SparkSession, data_dir: str, *models: str) -> ReadTable:
    """Create a reader for the tables in `data_dir` and lazily evaluated warehouse models over them.

    Models listed together in `models` share their common intermediate steps.
    """
    return build_model_reader(
        spark, TableFolder(spark, data_dir).read, wanted=models, unique_keys=True
    )


def scratch_table(spark: SparkSession) -> Table:
    """Return a handle to a new, unwritten table in scratch space."""
    return Table(spark, scratch_folder(spark))


def scratch_warehouse(
    spark: SparkSession, data_dir: str, *models: str, role: str = "dev"
) -> Warehouse:
    """Create a warehouse in scratch space and link the raw tables that `models` depend on."""
    warehouse = Warehouse.temporary(spark, role)
    warehouse.link_raw_tables(
        TableFolder(spark, data_dir), get_raw_dependencies(models)
    )
    return warehouse


def published(spark: SparkSession, data_dir: str, *models: str) -> DataFrame:
    """Publish and test the models in a scratch warehouse, and read the last one back."""
    warehouse = scratch_warehouse(spark, data_dir, *models)
    build_warehouse(warehouse, models, unique_keys=True)
    return warehouse.read(models[-1])
