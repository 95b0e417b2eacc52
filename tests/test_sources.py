"""Tests for reading CSV files, document collections and cursor windows, using synthetic data."""

import csv
import gzip
import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, map_keys, to_json

from ordertrail.schemas import STRING, LONG, columns
from ordertrail.sources import collections
from ordertrail.sources.csv_files import REJECTED, CsvDataset
from ordertrail.sources.csv_types import read_csv_cells, infer_types
from ordertrail.sources.cursor import Cursor, extract_rows
from tests.support import assert_same_rows, index_by_key, make_export_lines_df


def test_csv_round_trip_preserves_text(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "\u2028",
        *"aç📦",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in "abc")
        for _ in range(3000)
    ]
    rows.append(("long", ('word, "word" ' * 100 + "\n") * 2000, "end"))
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([("a", "b", "c"), *rows])

    dataset = CsvDataset.find(spark, tmp_path)
    result_df = dataset.typed(columns(a=STRING, b=STRING, c=STRING))
    assert_same_rows(result_df, [(*row, None) for row in rows])


def test_csv_columns_are_resolved_by_name_per_file(spark, tmp_path):
    (tmp_path / "a[1].csv").write_text(
        'zip,n\n01037,3.0\n\n \n""\n"NA",?\nx,1,\n"y,z",2,3,4\n'
    )
    (tmp_path / "b.csv").write_bytes(
        '\ufeffn,"odd.name, `x`","zip"\r\n7,x,00001\r\n'.encode()
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"zip,n\n20000\nw,1,2\n"))
    (tmp_path / "d.csv").write_bytes(b'n,zip\r\n8,"a\n\nb"\r\n\r\n9,"c\nd",\r\n')
    (tmp_path / "header_only.csv").write_text("zip,n\n")
    (tmp_path / "nothing.csv").touch()

    dataset = CsvDataset.find(spark, tmp_path)
    rows = dataset.typed(columns(zip=STRING, n=LONG)).collect()

    expected = [("01037", 3), (" ", None), ("00001", 7), ("20000", None), ("a\n\nb", 8)]
    assert_same_rows(
        [row[:2] for row in rows if not row[REJECTED]], expected + [(None, None)] * 2
    )
    assert {row[REJECTED] for row in rows} == {
        None,
        "w,1,2",
        "x,1,",
        '"y,z",2,3,4',
        '9,"c\nd",',
    }


def test_headers_apply_per_file_regardless_of_partitioning(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "16",
        }
    )
    for index, name in enumerate(
        ["plain", "a b", "a%20b", "a+b", "ação", "{a,b}", "a#b", "a?b"]
    ):
        text = f"n,note\n{index},row\n" if index % 2 else f"\n\nnote,n\nrow,{index}\n"
        (tmp_path / f"{name}.csv").write_text(text)
    result_df = CsvDataset.find(spark, tmp_path).typed(columns(n=LONG, note=STRING))
    assert_same_rows(result_df, [(index, "row", None) for index in range(8)])


def test_header_detection_does_not_read_entire_file(spark, tmp_path):
    # Truncate the gzip file so that reading to the end raises an error.
    content = gzip.compress(b"n,note\n" + b"1,a line of the test\n" * 5_000_000)
    (tmp_path / "notes.csv.gz").write_bytes(content[:-100])
    assert CsvDataset.find(spark, tmp_path).columns == ["n", "note"]


def test_empty_files_are_discovered_but_yield_no_records(spark, tmp_path):
    assert not CsvDataset.find(spark, tmp_path).files
    (tmp_path / "nothing.csv").touch()
    dataset = CsvDataset.find(spark, tmp_path)
    assert dataset.files and dataset.typed(columns(n=LONG)).isEmpty()


@pytest.mark.parametrize("split_size", ["128m", "1k"])
def test_unescaped_quote_drops_no_records_regardless_of_split_size(
    spark, tmp_path, configure, split_size
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    rows = [
        (index, 'the 15" screen' if index == 10 else "fine") for index in range(1000)
    ]
    (tmp_path / "notes.csv").write_text(
        "".join(f"{n},{note}\n" for n, note in [("n", "note"), *rows])
    )
    result_df = CsvDataset.find(spark, tmp_path).typed(columns(n=LONG, note=STRING))
    assert_same_rows(result_df, [(*row, None) for row in rows])


def test_types_are_inferred_from_all_values_of_all_files(spark, tmp_path):
    (tmp_path / "a-1.csv").write_text(
        "n,x,t,shop_zip_code_prefix\n1,1,2018-01-01 00:00:00,01037\n"
    )
    (tmp_path / "a-2.csv").write_text("x,n,note\n1.5,NA,7\n2,-3,seven\n1,?,too,long\n")
    (tmp_path / "b.csv").write_text("unused\n")
    datasets = {name: CsvDataset.find(spark, tmp_path, f"{name}*") for name in "ab"}

    inferred = index_by_key(infer_types(read_csv_cells(spark, datasets)), "column_name")

    assert {name: row.inferred_type for name, row in inferred.items()} == {
        "n": "bigint",
        "x": "double",
        "t": "timestamp",
        **dict.fromkeys(["shop_zip_code_prefix", "note", "unused"], "string"),
    }
    assert (inferred["n"].null_count, inferred["n"].integer_count) == (1, 2)


@pytest.mark.parametrize(
    ("window", "expected"),
    [
        ((2, 4, "forward"), [2, 3]),
        ((4, 2, "backward"), [3, 4]),
        ((0, 2, "forward"), [0, 1]),
        ((-1, 0, "forward"), [-1]),
        ((4, None, "forward"), [4, 5]),
        ((None, 2, "forward"), [-1, 0, 1, 2, 3, 4, 5]),
    ],
)
def test_cursor_windows(spark, window, expected):
    result_df = extract_rows(spark.range(-1, 6), Cursor("id", *window, data_type=LONG))
    assert sorted(row.id for row in result_df.collect()) == expected


def test_filter_on_cursor_column_narrows_window(spark):
    df = extract_rows(
        spark.range(9), Cursor("id", 2, 5, data_type=LONG), where=col("id") != 3
    )
    assert_same_rows(df, [(2,), (4,)])


@pytest.mark.parametrize(
    ("direction", "row_order", "first"),
    [
        ("forward", "asc", 0),
        ("forward", "desc", 5),
        ("backward", "asc", 5),
        ("backward", "desc", 0),
    ],
)
def test_row_order_is_relative_to_cursor_direction(spark, direction, row_order, first):
    cursor = Cursor("id", direction=direction, row_order=row_order, data_type=LONG)
    assert_same_rows(extract_rows(spark.range(6), cursor, limit=1), [(first, 1)])


@pytest.mark.parametrize(("limit", "count"), [(None, 6), (0, 6), (-2, 2), (9, 6)])
def test_limit_uses_absolute_value(spark, limit, count):
    assert extract_rows(spark.range(6), limit=limit, key=("id",)).count() == count


def test_rejects_unordered_limit_and_invalid_direction(spark):
    with pytest.raises(ValueError, match="arbitrary"):
        extract_rows(spark.range(6), limit=2)
    with pytest.raises(ValueError, match="forward"):
        Cursor("id", direction="sideways")


@pytest.mark.parametrize(
    ("projection", "kept"),
    [
        (None, ["_id", "a", "b"]),
        (["a"], ["_id", "a"]),
        ({"a": True, "_id": False}, ["_id", "a"]),
        ({"a": False, "_id": False}, ["_id", "b"]),
        ({"_id": False}, ["_id", "a", "b"]),
        ([], ["_id"]),
    ],
)
def test_projection_always_includes_document_id(spark, projection, kept):
    lines_df = make_export_lines_df(
        spark, "things", {"_id": {"$oid": "ab"}, "a": 1, "b": None}
    )
    documents_df = collections.extract_documents(lines_df, projection=projection)
    assert sorted(documents_df.select(map_keys("document")).first()[0]) == kept


@pytest.mark.parametrize(
    ("projection", "kept"),
    [
        (["a.b.c", "d"], {"a": {"b": {"c": 1}}, "d": 4}),
        ({"a.b.c": False, "d.x": False}, {"a": {"b": {"e": 2}, "f": 3}, "d": 4}),
    ],
)
def test_projection_supports_nested_fields(spark, projection, kept):
    key = {"_id": {"$oid": "ab"}}
    lines_df = make_export_lines_df(
        spark, "things", {**key, "a": {"b": {"c": 1, "e": 2}, "f": 3}, "d": 4}
    )
    documents_df = collections.extract_documents(lines_df, projection=projection)
    assert json.loads(documents_df.select(to_json("document")).first()[0]) == {
        **key,
        **kept,
    }


def test_rejects_mixed_include_exclude_projection(spark):
    with pytest.raises(ValueError, match="both include"):
        collections.extract_documents(
            make_export_lines_df(spark, "things"), projection={"a": True, "b": False}
        )


def test_schema_overrides_projection(spark):
    lines_df = make_export_lines_df(
        spark, "things", {"_id": {"$oid": "ab"}, "a": "1", "b": 2}
    )
    typed_df = collections.extract_documents(
        lines_df, projection=["b"], schema=columns(a=LONG)
    )
    assert typed_df.columns == ["line_id", "collection_name", "_id", "a"]
    assert_same_rows(typed_df, [(0, "things", "ab", 1)])


def test_collections_are_selected_by_name_or_discovered(spark, tmp_path):
    for name in ("sellers", "collection_name=products"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.jsonl").write_text(
            '{"_id":{"$oid":"ab"}}\n{"_id":"cut off\n'
        )

    def read_collection_names(names):
        lines_df = collections.read_collections(spark, tmp_path, names)
        docs_df = collections.extract_documents(lines_df)
        return sorted(
            row.collection_name for row in docs_df.select("collection_name").collect()
        )

    assert read_collection_names(None) == ["products", "sellers"]
    assert read_collection_names(["sellers"]) == ["sellers"]
    with pytest.raises(FileNotFoundError, match="depots"):
        read_collection_names(["depots"])


def test_extended_json_is_parsed_at_any_depth_and_mismatched_types_are_null(spark):
    tier = {
        "max_weight_g": {"$numberLong": "500"},
        "fee": {"$numberDecimal": "1.10"},
        "valid_from": {"$date": "2018-01-01T03:00:00+03:00"},
    }
    valid_doc = {
        "_id": {"$oid": "aa"},
        "seller_id": "s1",
        "zip_pattern": {"$regularExpression": {"pattern": r"^0\d", "options": "i"}},
        "fee_formula": {"$code": "fee * 2"},
        "label_logo": {"$binary": {"base64": "AP8=", "subType": "00"}},
        "synced_at": {"$timestamp": {"t": 1514764800, "i": 1}},
        "carrier": {"ref": {"$oid": "cc"}, "name": "post"},
        "tiers": [tier, 7],
    }
    malformed_doc = {
        **dict.fromkeys(valid_doc, 5),
        "_id": {"$oid": "bb"},
        "zip_pattern": "^0",
    }
    expected_timestamp = datetime(2018, 1, 1)
    expected_rule = ("aa", "s1", r"^0\d", "fee * 2", "00FF", expected_timestamp, "cc")
    assert_same_rows(
        collections.shipping_rule_tiers(
            make_export_lines_df(spark, "shipping_rules", valid_doc, malformed_doc)
        ),
        [
            (0, 0, *expected_rule, 500, "1.10", expected_timestamp),
            (0, 1, *expected_rule, None, None, None),
            (1, None, "bb", *[None] * 9),
        ],
    )
