"""Land a CSV delivery as untyped document collections that can be audited and replayed."""

from collections.abc import Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    struct,
    substr,
    to_json,
    when,
)

from ordertrail.filesystem import Folder
from ordertrail.schemas import SOURCE_TABLES
from ordertrail.session import run_concurrently, clone_session, create_local_dataframe
from ordertrail.sinks.commits import (
    QUARANTINED,
    read_commit,
    write_commit,
    write_with_quarantine,
)
from ordertrail.sources.collections import KEY
from ordertrail.sources.csv_files import REJECTED, CsvDataset, Fields

# Maps each table to a glob for its files in the CSV folder. The default matches files such as
# `sellers.csv` and `sellers-2.csv.gz`.
DEFAULT_MANIFEST = {name: f"{name}{{.,-*.}}csv*" for name in SOURCE_TABLES}


class _LandingResult(NamedTuple):
    """Output folders and counts for one table's documents and rejected records."""

    documents: str
    rejected: str
    counts: tuple[int, int]


def land_csv_files(
    spark: SparkSession,
    csv_folder: str,
    landing_folder: str,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    load_id: str | None = None,
) -> DataFrame:
    """Overwrite each manifest table's collection with one JSON document per CSV record.

    A table without files is skipped and keeps its collection; one whose files contain no records is
    truncated. Overlong records are quarantined. All collections are updated in a single commit, so
    an interrupted run leaves the previous landing intact. Rerunning the last committed `load_id`
    writes nothing.

    Returns `table_name`, `document_count` and `rejected_count` for the tables that were delivered.
    """
    landing = Folder(spark, landing_folder)
    last_commit = read_commit(landing) or {
        "version": 0,
        "collections": {},
        "load_id": None,
    }
    if load_id is not None and last_commit["load_id"] == load_id:
        return landing_counts(spark, landing_folder)

    observation_session = clone_session(spark)
    load_token = uuid4().hex[:6]
    id_prefixes = {
        name: f"{load_token}{index:02x}" for index, name in enumerate(manifest)
    }

    def land_table(name: str) -> _LandingResult | None:
        dataset = CsvDataset.find(observation_session, csv_folder, manifest[name])
        return (
            _write_collection(dataset, landing, id_prefixes[name])
            if dataset.files
            else None
        )

    results = zip(manifest, run_concurrently(spark, land_table, manifest), strict=True)
    delivered = {name: result for name, result in results if result}
    collections = {name: result.documents for name, result in delivered.items()}
    commit = {
        "version": last_commit["version"] + 1,
        "load_id": load_id,
        "collections": last_commit["collections"] | collections,
        "quarantines": {name: result.rejected for name, result in delivered.items()},
        "counts": {name: result.counts for name, result in delivered.items()},
    }
    write_commit(landing, commit)
    return landing_counts(spark, landing_folder)


def read_rejected_records(
    spark: SparkSession, landing_folder: str, table: str
) -> DataFrame:
    """Read the raw text of the records that the last landing quarantined for a delivered table."""
    landing = Folder(spark, landing_folder)
    folder = read_commit(landing)["quarantines"][table]
    return spark.read.json(landing.child(folder), schema=f"{REJECTED} string")


def landing_counts(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Return the document and rejected record counts for each table in the last landing."""
    counts = read_commit(Folder(spark, landing_folder))["counts"]
    rows = [(name, *table_counts) for name, table_counts in counts.items()]
    return create_local_dataframe(
        spark, rows, "table_name string, document_count long, rejected_count long"
    )


def _to_json_columns(fields: Fields) -> list[Column]:
    aliased = [
        value.alias("_source_id" if name == KEY else name)
        for name, value in fields.items()
    ]
    return [to_json(struct(*aliased), {"ignoreNullFields": "false"}).alias("json")]


def _build_document_line(id_prefix: str) -> Column:
    # Row numbers depend on position in the input files, so a retried task generates the same ids.
    row_number = lower(lpad(F.hex(monotonically_increasing_id()), 16, "0"))
    key = concat(lit(f'{{"{KEY}":{{"$oid":"{id_prefix}'), row_number, lit('"},'))
    return concat(key, substr("json", lit(2)))


def _write_collection(
    dataset: CsvDataset, landing: Folder, id_prefix: str
) -> _LandingResult:
    is_rejected = col(REJECTED).isNotNull()
    line = when(is_rejected, to_json(struct(REJECTED))).otherwise(
        _build_document_line(id_prefix)
    )
    lines_df = dataset.select(_to_json_columns).select(
        line.alias("line"), is_rejected.alias(QUARANTINED)
    )
    observation = Observation()
    observed_df = lines_df.observe(
        observation,
        count_if(~col(QUARANTINED)).alias("kept"),
        count_if(QUARANTINED).alias("rejected"),
    )
    folders = write_with_quarantine(landing, observed_df, file_format="text")
    return _LandingResult(
        *folders, (observation.get["kept"], observation.get["rejected"])
    )
