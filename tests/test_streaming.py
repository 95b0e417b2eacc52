"""Tests that streaming output matches batch results across micro-batch splits and restarts."""

import random
import shutil

import pyarrow.parquet as pq
import pytest

from ordertrail.filesystem import Folder
from ordertrail.plans.expected import expected_sql
from ordertrail.session import scratch_folder
from ordertrail.sinks.table import Table
from ordertrail.sources.tables import TableFolder
from ordertrail.streaming import documents
from ordertrail.streaming.jobs import LIVE_TABLES, start_live_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    crash_at_commit,
)

NUM_BATCHES = 3

# Maps each live table to the reference SQL query for its expected final rows.
EXPECTED = {
    "current_orders": "stream_order_upsert",
    "delivery_outcomes": "stream_delivery_kpis",
    "status_windows": "stream_status_windows",
    "overdue_orders": "stream_overdue_orders",
    "seller_shipping": "stream_seller_shipping",
    "review_alerts": "stream_review_alerts",
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


def write_input_batch(
    source_dir: str, input_dir, table_name: str, batch_index: int
) -> None:
    """Write one batch of a table's shuffled rows to a new file in the input directory."""
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
    indices = random.Random(table_name).sample(range(len(rows)), len(rows))
    folder = input_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.take(indices[batch_index::NUM_BATCHES]), folder / f"{batch_index}.parquet"
    )


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_stream_matches_batch_result_after_restarts(
    spark, awkward_dir, tmp_path, table, name
):
    _, streaming_sources, static_sources = LIVE_TABLES[name]
    for source in static_sources:
        shutil.copy(f"{awkward_dir}/{source}.parquet", tmp_path)

    def run_stream():
        start_live_table(
            name, TableFolder(spark, str(tmp_path)), table
        ).awaitTermination()

    for batch_index in range(NUM_BATCHES):
        for source in streaming_sources:
            write_input_batch(awkward_dir, tmp_path, source, batch_index)
        if batch_index:
            with crash_at_commit("/table$", after=batch_index == 1):
                run_stream()
        run_stream()
    version = table.snapshot().version
    run_stream()

    assert table.snapshot().version == version
    assert_matches_sql(table.read(), expected_sql(EXPECTED[name]), awkward_dir)


@pytest.mark.parametrize("name", ["delivery_outcomes", "overdue_orders"])
def test_stream_cleans_up_scratch_data_and_old_versions(
    spark, awkward_dir, tmp_path, name
):
    updates = pq.read_table(f"{awkward_dir}/order_updates.parquet")
    (tmp_path / "order_updates.parquet").mkdir()
    for batch in range(10):
        pq.write_table(
            updates[batch::10], tmp_path / f"order_updates.parquet/{batch}.parquet"
        )
    start_stream, _, static_sources = LIVE_TABLES[name]
    updates_df = TableFolder(spark, str(tmp_path)).stream(
        "order_updates", files_per_batch=1
    )
    table = Table(spark, tmp_path / "table", compact_after=3, keep_versions=2)
    scratch_root = Folder(spark, scratch_folder(spark).rpartition("/")[0])
    initial_subfolders = scratch_root.subfolders()

    start_stream(
        updates_df, *map(TableFolder(spark, awkward_dir).read, static_sources), table
    ).awaitTermination()

    assert scratch_root.subfolders() == initial_subfolders
    assert (
        table.snapshot().version == 10 and len(table.folder.subfolders("data/*")) <= 5
    )
    assert_matches_sql(table.read(), expected_sql(EXPECTED[name]), awkward_dir)


def test_salt_count_is_configurable(spark, awkward_dir, table):
    tables = TableFolder(spark, awkward_dir)
    start_live_table("review_alerts", tables, table, salts=3).awaitTermination()
    assert_matches_sql(table.read(), expected_sql("stream_review_alerts"), awkward_dir)


def test_each_run_loads_only_new_document_files(spark, awkward_dir, tmp_path):
    table_name = "landing_documents"
    store_path = str(tmp_path / "store")

    def run_stream():
        lines_df = TableFolder(spark, str(tmp_path)).stream(table_name)
        documents.start_document_load(lines_df, store_path).awaitTermination()

    for batch_index in range(NUM_BATCHES):
        write_input_batch(awkward_dir, tmp_path, table_name, batch_index)
        run_stream()
        run_stream()
    # Delete the last checkpoint commit to simulate a crash after the output was written.
    for commit_file in (tmp_path / "store/checkpoint/commits").glob(
        f"*{NUM_BATCHES - 1}*"
    ):
        commit_file.unlink()
    run_stream()

    parsed_rows = fetch_sql_rows(
        awkward_dir,
        """-- uses: parsed_lines
        SELECT line_id, collection_name, doc_id, updated_at, doc_json
        FROM parsed_lines NATURAL JOIN landing_documents""",
    )
    valid_rows = [row for row in parsed_rows if row[2] is not None]
    invalid_payloads = [row[-1:] for row in parsed_rows if row[2] is None]
    quarantine_df = documents.read_loaded_documents(spark, store_path, quarantined=True)
    assert_same_rows(documents.read_loaded_documents(spark, store_path), valid_rows)
    assert_same_rows(quarantine_df.select("doc_json"), invalid_payloads)
