"""Helpers for building small tables and comparing results."""

import io
import json
import math
import re
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ordertrail.filesystem import Folder
from ordertrail.plans.expected import with_dependencies
from ordertrail.schemas import MONEY, TABLES, TIMESTAMP

_TEXT_PARSERS = {TIMESTAMP: datetime.fromisoformat, MONEY: Decimal}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named marketplace table.

    Timestamps and monetary amounts may be passed as strings. Omitted columns are null.
    """
    schema = TABLES[table_name]

    def parse_value(column: str, value):
        parser = _TEXT_PARSERS.get(schema[column].dataType)
        return parser(str(value)) if parser and value is not None else value

    records = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Build a DataFrame with the schema of the named marketplace table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every marketplace table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def order(
    order_id: str,
    customer_id: str | None = "c1",
    status: str | None = "delivered",
    **timestamps,
):
    """Build a raw order. Pass timestamps as `bought`, `approved`, `handed`, `arrived` and `due`."""
    column_by_event = {
        "bought": "order_purchase_timestamp",
        "approved": "order_approved_at",
        "handed": "order_delivered_carrier_date",
        "arrived": "order_delivered_customer_date",
        "due": "order_estimated_delivery_date",
    }
    timestamp_fields = {column_by_event[event]: ts for event, ts in timestamps.items()}
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        **timestamp_fields,
    }


def update(update_id: int, updated_at, order_row: Mapping, arrived_at=None) -> dict:
    """Build a row of the order update feed. `arrived_at` defaults to `updated_at`."""
    return {
        "update_id": update_id,
        **order_row,
        "updated_at": updated_at,
        "arrived_at": arrived_at or updated_at,
    }


def item(
    order_id: str,
    line_number: int,
    seller_id: str | None = "s1",
    price=10,
    **extra_fields,
) -> dict:
    """Build a raw order item."""
    keys = {"order_id": order_id, "order_item_id": line_number, "seller_id": seller_id}
    return {**keys, "price": price, **extra_fields}


def review(
    review_id: str, order_id: str, score: int | None, answered_at=None, **extra_fields
) -> dict:
    """Build a raw review."""
    keys = {"review_id": review_id, "order_id": order_id}
    return {
        **keys,
        "review_score": score,
        "review_answer_timestamp": answered_at,
        **extra_fields,
    }


def make_customer(
    customer_id: str, state: str | None = "XA", unique_id: str | None = None
) -> dict:
    """Build a raw customer."""
    return {
        "customer_id": customer_id,
        "customer_state": state,
        "customer_unique_id": unique_id,
    }


def make_export_lines_df(
    spark: SparkSession, collection: str, *documents: Mapping
) -> DataFrame:
    """Build a `landing_documents` DataFrame of one collection's exported JSON lines."""
    rows = [
        {
            "line_id": line_id,
            "collection_name": collection,
            "doc_json": json.dumps(document),
        }
        for line_id, document in enumerate(documents)
    ]
    return make_df(spark, "landing_documents", *rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the `key` column, asserting that it is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that two results have the same rows, in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def merge_overlapping_sets(groups: Iterable[Iterable]) -> list[set]:
    """Merge overlapping groups into disjoint sets (connected components)."""
    components = []
    for group in map(set, groups):
        overlapping = [other for other in components if other & group]
        components = [other for other in components if not other & group] + [
            group.union(*overlapping)
        ]
    return components


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_at_commit(path_part: str = "", *, after: bool = False):
    """Inject and expect a crash just before or after the first commit to a matching path."""
    original_create_file = Folder.create_file

    def create_file_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = re.search(path_part, folder.path)
        if after or not should_crash:
            original_create_file(folder, name, text)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with (
        mock.patch.object(Folder, "create_file", create_file_or_crash),
        pytest.raises(Exception, match="stopped on purpose"),
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records its jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may depend on the library's reference queries."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_dependencies(query)).fetchall()
