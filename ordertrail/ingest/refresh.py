"""Restartable pipelines that build and test marts: full from CSV, or incremental from exports."""

import logging
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, lit

from ordertrail.ingest.landing import DEFAULT_MANIFEST, land_csv_files
from ordertrail.ingest.raw import SYNC_OPTIONS, load_raw_tables, sync_report
from ordertrail.operators.joins import union_all
from ordertrail.schemas import SOURCE_TABLES
from ordertrail.sinks.table import Table
from ordertrail.sources.collections import find_collections
from ordertrail.warehouse.build import BuildReport, build_warehouse
from ordertrail.warehouse.catalog import Warehouse
from ordertrail.warehouse.models import STANDARD_BUILD, get_raw_dependencies

logger = logging.getLogger(__name__)


def full_refresh(
    csv_folder: str,
    warehouse: Warehouse,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    run_id: str | None = None,
    models: Sequence[str] = STANDARD_BUILD,
) -> BuildReport:
    """Land the files, overwrite the raw tables, publish and test the models, and record the run.

    Test failures are reported but do not abort the run. A table missing from the delivery keeps its
    existing rows, or is created empty. Every table stays readable throughout. After an
    interruption, rerun with the same `run_id` to resume from the first incomplete table.
    """
    spark = warehouse.spark
    run_id = run_id or uuid4().hex
    logger.info("Refreshing %s as run %s", warehouse.prefix, run_id)

    landing_folder = f"{warehouse.root}/{warehouse.prefix}_landing"
    counts_df = land_csv_files(
        spark, csv_folder, landing_folder, manifest, load_id=run_id
    )
    missing = SOURCE_TABLES.keys() - find_collections(spark, landing_folder)
    retained = {name for name in missing if warehouse.raw.stored(name).exists()}
    to_overwrite = [name for name in SOURCE_TABLES if name not in retained]
    load_raw_tables(
        landing_folder, warehouse.raw, collections=to_overwrite, load_id=run_id
    )
    for name in retained:
        warehouse.raw.publish(name)

    report = build_warehouse(warehouse, models, load_id=run_id)
    run_reports(warehouse).append(
        _build_report_rows(run_id, counts_df, report), load_id=run_id
    )
    return report


def incremental_refresh(
    landing: str | DataFrame,
    warehouse: Warehouse,
    run_id: str | None = None,
    models: Sequence[str] = STANDARD_BUILD,
) -> BuildReport:
    """Upsert new and changed documents from an export into the raw tables, and refresh the models.

    `landing` is the export folder or a DataFrame of its lines. Each collection has its own cursor,
    and a missing collection is treated as unchanged. A model is rebuilt only if an upstream raw
    table has changed, and the result matches a full build. All tests run and the run is recorded;
    test failures do not abort it. Every table stays readable throughout, and an interrupted run
    can be restarted with any `run_id`.
    """
    raw, run_id = warehouse.raw, run_id or uuid4().hex
    logger.info("Updating %s as run %s", warehouse.prefix, run_id)
    names = load_raw_tables(
        landing, raw, SYNC_OPTIONS, collections=SOURCE_TABLES, load_id=run_id
    )
    versions = {
        name: raw.stored(name).snapshot().notes.get("changed_in") for name in names
    }

    def fingerprint_inputs(model: str) -> str:
        return " ".join(
            f"{name}@{versions[name]}" for name in sorted(get_raw_dependencies([model]))
        )

    report = build_warehouse(warehouse, models, load_id=fingerprint_inputs)
    counts_df = sync_report(raw, names).drop("cursor")
    run_reports(warehouse).append(
        _build_report_rows(run_id, counts_df, report), load_id=run_id
    )
    return report


def run_reports(warehouse: Warehouse) -> Table:
    """Return the table of row counts and test results for all refreshes, one row per metric."""
    return Table(warehouse.spark, f"{warehouse.root}/{warehouse.prefix}_run_reports")


def _build_report_rows(
    run_id: str, counts_df: DataFrame, report: BuildReport
) -> DataFrame:
    metrics_by_stage = {
        "landing": counts_df.unpivot("table_name", None, "measure", "value"),
        "model": report.models().select("model_name", lit("row_count"), "row_count"),
        "test": report.check_results().select(
            concat_ws(".", "model_name", "column_name"),
            concat("check_name", lit("_failures")),
            "failures",
        ),
    }
    return union_all(
        df.toDF("subject", "measure", "value").select(
            lit(run_id).alias("run_id"), lit(stage).alias("stage"), "*"
        )
        for stage, df in metrics_by_stage.items()
    ).hint("rebalance")
