"""Tests for loads with schema inference. All inputs, including malformed ones, are synthetic."""

import gzip
import json
from datetime import datetime

import pytest

from ordertrail.functions.names import table_name
from ordertrail.ingest.csv_tables import load_inferred_csv, summarize_datasets
from ordertrail.ingest.document_tables import (
    LINEAGE_COLUMNS,
    load_inferred_documents,
    summarize_tables,
)
from ordertrail.warehouse.catalog import Warehouse
from tests.support import assert_same_rows, index_by_key

NOON = datetime(2018, 1, 2, 12)


@pytest.fixture
def raw(spark):
    return Warehouse.temporary(spark).raw


def test_csv_schema_inference_uses_lossless_types(raw, tmp_path):
    (tmp_path / "Odd Names").mkdir()
    (tmp_path / "Odd Names" / "today").write_text("a.b,`c` d\n1,📦 \n")
    (tmp_path / "depot_list-1.csv").write_text(
        f"docks,area,opened,serial,zip_code_prefix\n3,1,{NOON},{2**63},01037\nx,x,x,x,x,too long\n"
    )
    (tmp_path / "depot_list-2.csv.gz").write_bytes(
        gzip.compress(b"area,docks\n2.5,NA\n")
    )
    (tmp_path / "unused.csv").write_text("note\n")
    (tmp_path / "readme.txt").write_text("not a dataset\n")

    for _ in range(2):
        dataset_names = load_inferred_csv(str(tmp_path), raw)

    assert_same_rows(
        summarize_datasets(raw, dataset_names),
        [
            ("depot_list", "docks", "bigint", 2, 1, 3.0, None, None),
            ("depot_list", "area", "double", 2, 0, 3.5, None, None),
            ("depot_list", "opened", "timestamp", 2, 1, None, None, NOON),
            ("depot_list", "serial", "string", 2, 1, None, 19, None),
            ("depot_list", "zip_code_prefix", "string", 2, 1, None, 5, None),
            ("unused", "note", "string", 0, 0, None, None, None),
            ("Odd Names", "a.b", "bigint", 1, 0, 1.0, None, None),
            ("Odd Names", "`c` d", "string", 1, 0, None, 2, None),
        ],
    )
    assert raw.stored("depot_list").read_quarantine().count() == 1
    assert_same_rows(raw.stored(table_name("Odd Names")).read(), [(1, "📦 ")])


def test_documents_are_flattened_typed_and_split_into_child_tables(raw, tmp_path):
    first_doc = {
        "_id": {"$oid": "a"},
        "whole": {"$numberLong": "7"},
        "real": 1,
        "mixed": True,
        "time": str(NOON),
        "logo": {"$binary": {"base64": "AAE=", "subType": "00"}},
        "never": {"$numberDouble": "NaN"},
        "a.b": {"flag": False, "deep": {"fee": {"$numberDecimal": "1.50"}}},
        "tiers": [{"to": 3.0, "tags": ["x", None]}, 5],
    }
    second_doc = {
        "_id": {"$oid": "b"},
        "whole": 8,
        "real": {"$numberDouble": "0.5"},
        "mixed": {"$date": "soon"},
        "time": {"$date": "2018-01-02T13:00:00+01:00"},
        "never": None,
        "a.b": "plain",
        "tiers": [],
    }
    jsonl_path = tmp_path / "rules" / "all.jsonl"
    jsonl_path.parent.mkdir()
    jsonl_path.write_text(
        "\n".join([json.dumps(first_doc), json.dumps(second_doc), '{"cut off'])
    )

    table_names = load_inferred_documents(str(tmp_path), raw)

    rules = index_by_key(raw.read("rules"), "_id")
    columns = {
        name: [rules[key][name] for key in "ab"] for name in raw.read("rules").columns
    }
    assert {
        name: values for name, values in columns.items() if name not in LINEAGE_COLUMNS
    } == {
        "_id": ["a", "b"],
        "whole": [7, 8],
        "real": [1.0, 0.5],
        "mixed": ["true", "soon"],
        "time": [NOON, NOON],
        "logo": [b"\0\1", None],
        "a.b": [None, "plain"],
        "a.b__flag": [False, None],
        "a.b__deep__fee": ["1.50", None],
    }
    tiers = index_by_key(raw.read("rules__tiers"), "_list_index")
    assert [(row.to, row.value) for row in (tiers[0], tiers[1])] == [
        (3.0, None),
        (None, 5),
    ]
    assert {row["_parent_row_id"] for row in tiers.values()} == {rules["a"]["_row_id"]}
    assert_same_rows(
        raw.read("rules__tiers__tags").select("_parent_row_id", "_list_index", "value"),
        [(tiers[0]["_row_id"], 0, "x"), (tiers[0]["_row_id"], 1, None)],
    )
    assert ("rules__tiers", "to", "double", 2, 1) in summarize_tables(
        raw, table_names
    ).collect()
    assert raw.stored("rules").read_quarantine().count() == 1

    jsonl_path.write_text(json.dumps({"_id": {"$oid": "c"}, "Name": 1, "name": 2}))
    assert load_inferred_documents(str(tmp_path), raw) == ["rules"]
    assert_same_rows(raw.read("rules").select("Name", "name_2"), [(1, 2)])
    assert raw.read("rules__tiers").isEmpty()
