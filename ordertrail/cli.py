"""Run the marketplace's data jobs. The exit status is 1 when `check` or `build --gate` fails."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordertrail.incremental.facts import IncrementalDeliveryKpis, IncrementalOrderFact
from ordertrail.ingest.csv_tables import load_inferred_csv, summarize_datasets
from ordertrail.ingest.document_tables import load_inferred_documents, summarize_tables
from ordertrail.ingest.landing import DEFAULT_MANIFEST, land_csv_files
from ordertrail.ingest.raw import LoadOptions, load_raw_tables, load_report, sync_report
from ordertrail.ingest.refresh import full_refresh, incremental_refresh
from ordertrail.plans.registry import named_queries
from ordertrail.quality.audits import AUDITS
from ordertrail.schemas import ORDER_UPDATES
from ordertrail.session import create_session
from ordertrail.sinks.namespace import Namespace
from ordertrail.sinks.table import Table
from ordertrail.sources.collections import UPDATED_AT, stream_collections
from ordertrail.sources.csv_files import CsvDataset
from ordertrail.sources.csv_types import read_csv_cells, infer_types
from ordertrail.sources.cursor import Cursor
from ordertrail.sources.tables import TableFolder
from ordertrail.streaming.documents import read_loaded_documents, start_document_load
from ordertrail.streaming.jobs import LIVE_TABLES, start_live_table
from ordertrail.warehouse.build import build_warehouse, check_warehouse
from ordertrail.warehouse.catalog import Warehouse
from ordertrail.warehouse.dashboard import REPORTS
from ordertrail.warehouse.diff import diff_warehouses
from ordertrail.warehouse.models import MODELS, get_raw_dependencies


class CommandResult(NamedTuple):
    """Output rows and success status of a CLI command."""

    rows: DataFrame
    succeeded: bool = True


Options = argparse.Namespace
Command = Callable[[SparkSession, Options], CommandResult]


def _land(spark: SparkSession, options: Options) -> CommandResult:
    """Land CSV files as document collections."""
    return CommandResult(
        land_csv_files(
            spark, options.csv_folder, options.landing, _read_manifest(options)
        )
    )


def _infer(spark: SparkSession, options: Options) -> CommandResult:
    """Infer the column types of CSV files from all their values."""
    datasets = {
        name: CsvDataset.find(spark, options.csv_folder, pattern)
        for name, pattern in _read_manifest(options).items()
    }
    return CommandResult(infer_types(read_csv_cells(spark, datasets)))


def _load(spark: SparkSession, options: Options) -> CommandResult:
    """Replace, append to or merge into the raw tables from landed or exported collections."""
    raw = _get_raw_namespace(spark, options)
    load_options = _build_load_options(options, options.mode)
    table_names = load_raw_tables(
        options.landing, raw, load_options, collections=options.collections
    )
    return CommandResult(load_report(raw, table_names))


def _sync(spark: SparkSession, options: Options) -> CommandResult:
    """Load only the documents that each raw table lacks, from its stored cursor on."""
    raw = _get_raw_namespace(spark, options)
    mode = "merge" if options.merge else "append"
    load_options = _build_load_options(options, mode, Cursor(options.cursor))
    table_names = load_raw_tables(
        options.landing, raw, load_options, collections=options.collections
    )
    return CommandResult(sync_report(raw, table_names))


def _import_csv(spark: SparkSession, options: Options) -> CommandResult:
    """Load every dataset of a CSV delivery into a raw table with inferred types."""
    raw = _get_raw_namespace(spark, options)
    return CommandResult(
        summarize_datasets(raw, load_inferred_csv(options.csv_folder, raw))
    )


def _import_documents(spark: SparkSession, options: Options) -> CommandResult:
    """Load every collection into flat raw tables with inferred fields and types."""
    raw = _get_raw_namespace(spark, options)
    return CommandResult(
        summarize_tables(raw, load_inferred_documents(options.landing, raw))
    )


def _stream_documents(spark: SparkSession, options: Options) -> CommandResult:
    """Stream the export files that have not been seen yet into a store of whole documents."""
    lines = stream_collections(spark, options.landing)
    start_document_load(lines, options.target, options.interval).awaitTermination()
    return CommandResult(
        read_loaded_documents(spark, options.target).groupBy("collection_name").count()
    )


def _build(spark: SparkSession, options: Options) -> CommandResult:
    """Publish and test the models."""
    model_names = options.models or list(MODELS)
    if options.tables:
        warehouse = Warehouse(spark, options.warehouse, options.prefix)
        warehouse.link_raw_tables(
            TableFolder(spark, options.tables), get_raw_dependencies(model_names)
        )
    else:
        warehouse = _open_warehouse(spark, options)
    report = build_warehouse(
        warehouse, model_names, tests="gate" if options.gate else "report"
    )
    return CommandResult(report.models(), report.passed or not options.gate)


def _check(spark: SparkSession, options: Options) -> CommandResult:
    """Run the data tests on the published models."""
    report = check_warehouse(_open_warehouse(spark, options))
    return CommandResult(report.check_results(), report.passed)


def _refresh(spark: SparkSession, options: Options) -> CommandResult:
    """Rebuild everything from CSV files."""
    warehouse = Warehouse(spark, options.warehouse, options.prefix)
    model_names = options.models or list(MODELS)
    report = full_refresh(
        options.csv_folder,
        warehouse,
        _read_manifest(options),
        options.run_id,
        model_names,
    )
    return CommandResult(report.models())


def _catch_up(spark: SparkSession, options: Options) -> CommandResult:
    """Merge new documents into the raw tables, and rebuild and test the models that they affect."""
    warehouse = Warehouse(spark, options.warehouse, options.prefix)
    model_names = options.models or list(MODELS)
    return CommandResult(
        incremental_refresh(
            options.landing, warehouse, options.run_id, model_names
        ).models()
    )


def _diff(spark: SparkSession, options: Options) -> CommandResult:
    """Count and store the rows in which one published build differs from another."""
    baseline = Warehouse.open(spark, options.warehouse, options.against)
    return CommandResult(
        diff_warehouses(
            baseline, _open_warehouse(spark, options), Table(spark, options.target)
        )
    )


def _sql(spark: SparkSession, options: Options) -> CommandResult:
    """Run a SELECT over the published models."""
    return CommandResult(_open_warehouse(spark, options).sql(options.query))


def _report(spark: SparkSession, options: Options) -> CommandResult:
    """Serve a dashboard report from its published mart."""
    return CommandResult(REPORTS[options.report](_open_warehouse(spark, options).read))


def _audit(spark: SparkSession, options: Options) -> CommandResult:
    """Profile or reconcile the published tables, or list the raw rows that break a rule."""
    return CommandResult(AUDITS[options.audit](_open_warehouse(spark, options).read))


def _update(spark: SparkSession, options: Options) -> CommandResult:
    """Apply a load of the order feed to a stored order fact and delivery KPI mart."""
    read_table = TableFolder(spark, options.data_dir).read
    updates = spark.read.schema(ORDER_UPDATES).parquet(options.load)
    fact_table = Table(spark, f"{options.target}/fact_orders")
    fact_job = IncrementalOrderFact(
        fact_table, read_table("order_items"), read_table("order_reviews")
    )
    kpi_job = IncrementalDeliveryKpis(
        options.target, read_table("order_items"), read_table("customers")
    )
    for job, table in ((fact_job, fact_table), (kpi_job, kpi_job.mart)):
        if not table.exists():
            job.start(read_table("shop_orders"))
        job.apply(updates)
    return CommandResult(kpi_job.read())


def _stream(spark: SparkSession, options: Options) -> CommandResult:
    """Bring a live table up to date with the files that have arrived."""
    tables = TableFolder(spark, options.data_dir)
    target = Table(spark, options.target, keep_versions=options.keep_versions)
    tuning_kwargs = {"salts": options.salts} if options.salts else {}
    query = start_live_table(
        options.live_table, tables, target, options.interval, **tuning_kwargs
    )
    query.awaitTermination()
    return CommandResult(target.read())


def _run(spark: SparkSession, options: Options) -> CommandResult:
    """Run a named query over a folder of Parquet tables."""
    return CommandResult(named_queries()[options.name](spark, options.data_dir))


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse.open(spark, options.warehouse, options.prefix)


def _get_raw_namespace(spark: SparkSession, options: Options) -> Namespace:
    return Warehouse(spark, options.warehouse, options.prefix).raw


def _build_load_options(
    options: Options, mode: str, cursor: Cursor | None = None
) -> LoadOptions:
    projection = dict.fromkeys(options.fields, True) | dict.fromkeys(
        options.without, False
    )
    return LoadOptions(mode, cursor, projection=projection or None, limit=options.limit)


def _read_manifest(options: Options) -> dict[str, str]:
    return (
        json.loads(options.manifest.read_text())
        if options.manifest
        else DEFAULT_MANIFEST
    )


_ARGUMENTS = {
    "csv_folder": {"help": "folder of delivered CSV files"},
    "landing": {"help": "folder of document collections"},
    "warehouse": {"help": "folder under which the namespaces are stored"},
    "query": {"help": "SQL text, in which models are addressed by name"},
    "report": {"choices": list(REPORTS)},
    "audit": {"choices": list(AUDITS)},
    "name": {
        "choices": list(named_queries()),
        "metavar": "name",
        "help": "a query listed below",
    },
    "data_dir": {"help": "folder of <table>.parquet"},
    "load": {"help": "Parquet file or folder with new rows of the order feed"},
    "live_table": {"choices": list(LIVE_TABLES)},
    "target": {"help": "folder in which the result and the job's progress are kept"},
    "--mode": {"choices": ["replace", "append", "merge"], "default": "replace"},
    "--cursor": {
        "default": UPDATED_AT,
        "help": "date field to follow (default updated_at)",
    },
    "--collections": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "default: all that have a schema",
    },
    "--limit": {
        "type": int,
        "help": "load at most this many documents of each collection",
    },
    "--fields": {
        "nargs": "+",
        "default": [],
        "metavar": "FIELD",
        "help": "store only these",
    },
    "--without": {
        "nargs": "+",
        "default": [],
        "metavar": "FIELD",
        "help": "store all but these",
    },
    "--against": {
        "default": "prod",
        "help": "prefix of the build to compare with (default prod)",
    },
    "--keep-versions": {
        "type": int,
        "help": "remove older versions that this run has written",
    },
    "--salts": {
        "type": int,
        "help": "state partitions for a hot order of review_alerts",
    },
    "--merge": {
        "action": "store_true",
        "help": "replace documents by id instead of appending",
    },
    "--interval": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--manifest": {
        "type": Path,
        "help": "JSON file that maps each table to a glob for its files",
    },
    "--prefix": {
        "default": "dev",
        "help": "namespace prefix, such as dev (default) or prod",
    },
    "--tables": {"help": "folder of <table>.parquet to use as the raw tables"},
    "--models": {
        "nargs": "+",
        "choices": list(MODELS),
        "metavar": "MODEL",
        "help": "default: all",
    },
    "--gate": {
        "action": "store_true",
        "help": "hold back models downstream of a failed test",
    },
    "--run-id": {"help": "id of a stopped run to resume"},
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "--show": {
        "type": int,
        "default": 100,
        "help": "number of rows to show (default 100)",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordertrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *arguments: str, epilog: str | None = None
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--output", "--show"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    query_help = "\n".join(
        f"  {name:30}{query.__doc__}" for name, query in named_queries().items()
    )
    csv_args = ("csv_folder", "--manifest")
    warehouse_args = ("warehouse", "--prefix")
    selection_args = "--collections", "--limit", "--fields", "--without"
    tuning_args = "--keep-versions", "--salts"
    add_command("refresh", _refresh, *csv_args, *warehouse_args, "--models", "--run-id")
    add_command("land", _land, *csv_args, "landing")
    add_command("load", _load, "landing", *warehouse_args, *selection_args, "--mode")
    add_command(
        "sync",
        _sync,
        "landing",
        *warehouse_args,
        *selection_args,
        "--cursor",
        "--merge",
    )
    add_command(
        "catch-up", _catch_up, "landing", *warehouse_args, "--models", "--run-id"
    )
    add_command("import-csv", _import_csv, "csv_folder", *warehouse_args)
    add_command("import-documents", _import_documents, "landing", *warehouse_args)
    add_command("build", _build, *warehouse_args, "--tables", "--models", "--gate")
    add_command("check", _check, *warehouse_args)
    add_command("diff", _diff, *warehouse_args, "target", "--against")
    add_command("sql", _sql, *warehouse_args, "query")
    add_command("report", _report, *warehouse_args, "report")
    add_command("audit", _audit, *warehouse_args, "audit")
    add_command("infer", _infer, *csv_args)
    add_command("update", _update, "data_dir", "load", "target")
    add_command(
        "stream",
        _stream,
        "live_table",
        "data_dir",
        "target",
        "--interval",
        *tuning_args,
    )
    add_command(
        "stream-documents", _stream_documents, "landing", "target", "--interval"
    )
    add_command("run", _run, "name", "data_dir", epilog=f"queries:\n{query_help}")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df, succeeded = options.run(spark or create_session(), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)
    return 0 if succeeded else 1
