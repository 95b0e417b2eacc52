"""Tests for write modes, cursors and refreshes, using synthetic valid and malformed exports."""

import json
from dataclasses import replace
from itertools import count

import pytest

from ordertrail.ingest.landing import land_csv_files
from ordertrail.ingest.raw import (
    SYNC_OPTIONS,
    LoadOptions,
    load_raw_tables,
    sync_report,
)
from ordertrail.ingest.refresh import incremental_refresh, run_reports
from ordertrail.schemas import STRING, LONG, columns
from ordertrail.sources.cursor import Cursor
from ordertrail.sources.tables import TableFolder
from ordertrail.warehouse.build import build_warehouse
from ordertrail.warehouse.catalog import Warehouse
from ordertrail.warehouse.models import build_model_reader
from tests.support import (
    assert_same_rows,
    fetch_sql_rows,
    make_df,
    count_scanned_rows,
    count_shuffled_rows,
    crash_at_commit,
    write_tables,
)


def document(key: str, day: int | None, **fields) -> str:
    cursor_field = (
        {"updated_at": {"$date": f"2018-11-{day:02}T00:00:00Z"}} if day else {}
    )
    return json.dumps({"_id": {"$oid": key}, **cursor_field, **fields})


def make_seller_document(key: str, day: int | None, city: str | None) -> str:
    return document(key, day, seller_id=key, seller_city=city)


@pytest.fixture
def export(tmp_path):
    """Provide a function that adds a JSONL file to a collection and returns the export path."""
    file_numbers = count(100)

    def add_file(
        *lines: str, collection: str = "sellers", folder: str = "export"
    ) -> str:
        (tmp_path / folder / collection).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / collection / f"{next(file_numbers)}.jsonl").write_text(
            "\n".join(lines)
        )
        return str(tmp_path / folder)

    return add_file


@pytest.fixture
def raw(spark):
    return Warehouse.temporary(spark).raw


def read_seller_cities(raw):
    return raw.read("sellers").select("_id", "seller_city", "_load_number")


def make_export_rows(lines: list[tuple[str | None, str | None]]) -> list[dict]:
    """Convert (collection, document) pairs into numbered export rows."""
    return [
        {"line_id": line_id, "collection_name": collection, "doc_json": line}
        for line_id, (collection, line) in enumerate(lines)
    ]


def test_write_modes_can_be_mixed_and_retries_are_idempotent(raw, export):
    loads = [
        (
            "replace",
            [
                make_seller_document("a", 9, "first"),
                make_seller_document("a", 9, "first"),
                make_seller_document("b", 1, "first"),
                "{",
            ],
        ),
        (
            "merge",
            [
                make_seller_document("a", 2, "earlier"),
                make_seller_document("a", 2, None),
                make_seller_document("a", None, "undated"),
            ],
        ),
        (
            "append",
            [
                make_seller_document("a", 1, "again"),
                make_seller_document("b", 1, "first"),
                "[]",
            ],
        ),
    ]
    for mode, lines in loads:
        load_args = export(*lines, folder=mode), raw, LoadOptions(mode)
        with crash_at_commit(after=mode != "merge"):
            load_raw_tables(*load_args, load_id=mode)
        load_raw_tables(*load_args, load_id=mode)

    expected = [("a", None, 2), ("a", "again", 3), ("b", "first", 1), ("b", "first", 3)]
    assert_same_rows(read_seller_cities(raw), expected)
    quarantined_df = raw.stored("sellers").read_quarantine()
    assert_same_rows(quarantined_df.select("rejected_line"), [("{",), ("[]",)])


@pytest.mark.parametrize("mode", ["merge", "append"])
def test_sync_loads_each_new_version_once_and_keeps_null_cursor_documents(
    raw, export, mode
):
    first_batch = [
        make_seller_document("a", 2, "old"),
        make_seller_document("on", 2, "before"),
        make_seller_document("u", None, "undated"),
        "{",
    ]
    second_batch = [
        *(
            make_seller_document("a", 3, "moved"),
            make_seller_document("on", 2, "corrected"),
        ),
        *(make_seller_document("b", 2, "new"), make_seller_document("b", 2, "new")),
        *(
            make_seller_document("c", 1, "behind"),
            make_seller_document("v", None, "undated"),
        ),
    ]
    for lines in (first_batch, second_batch, []):
        load_raw_tables(export(*lines), raw, replace(SYNC_OPTIONS, mode=mode))

    current = [("a", "moved", 2), ("on", "corrected", 2), ("b", "new", 2)]
    undated = [("u", "undated", 1), ("v", "undated", 2)]
    history = [("a", "old", 1), ("on", "before", 1)] if mode == "append" else []
    assert_same_rows(read_seller_cities(raw), current + undated + history)
    assert_same_rows(
        sync_report(raw, ["sellers"]), [("sellers", "2018-11-03 00:00:00", 0, 0)]
    )
    assert raw.stored("sellers").read_quarantine().count() == 1


def test_initial_sync_loads_all_valid_sample_documents(spark, raw, large_sample_dir):
    landing_df = TableFolder(spark, large_sample_dir).read("landing_documents")
    load_raw_tables(landing_df, raw, SYNC_OPTIONS, collections=["shop_orders"])
    actual_counts = (
        raw.read("shop_orders").count(),
        raw.stored("shop_orders").read_quarantine().count(),
    )
    query = """-- uses: parsed_lines
        SELECT count(DISTINCT doc_id), count(*) - count(doc_id)
        FROM parsed_lines WHERE collection_name = 'shop_orders'"""
    assert [actual_counts] == fetch_sql_rows(large_sample_dir, query)


def test_sync_scans_multi_collection_input_once(spark, raw, tmp_path):
    names = ["customers", "products", "sellers"]
    export_rows = make_export_rows(
        [(name, document(f"d{n}", 1)) for n in range(100) for name in names]
    )
    folder = TableFolder(spark, write_tables(tmp_path, landing_documents=export_rows))
    landing_df = folder.read("landing_documents")
    options = replace(SYNC_OPTIONS, cursor=Cursor("updated_at", "2018-11-02"))
    assert (
        count_scanned_rows(
            spark, lambda: load_raw_tables(landing_df, raw, options, collections=names)
        )
        == 300
    )


def test_multi_table_sync_tracks_cursors_and_malformed_lines_per_table(spark, raw):
    names = ["sellers", "customers", "products"]
    first_batch = [
        *[("sellers", make_seller_document("a", 5, "first"))] * 2,
        *(("sellers", None), ("sellers", "{"), ("customers", document("a", 1))),
        *(
            (None, make_seller_document("x", 9, "stray")),
            ("notes", make_seller_document("y", 9, "stray")),
        ),
    ]
    doc_without_id = json.dumps({"updated_at": {"$date": "2018-11-01T00:00:00Z"}})
    second_batch = [
        *(
            ("sellers", make_seller_document("b", 3, "behind")),
            ("sellers", make_seller_document("u", None, "undated")),
        ),
        *(
            ("sellers", doc_without_id),
            ("customers", document("b", 3)),
            ("customers", ""),
        ),
    ]
    for lines in (first_batch, first_batch + second_batch):
        landing_df = make_df(spark, "landing_documents", *make_export_rows(lines))
        load_raw_tables(landing_df, raw, SYNC_OPTIONS, collections=names)

    assert_same_rows(
        read_seller_cities(raw),
        [("a", "first", 1), (None, None, 1), ("u", "undated", 2)],
    )
    assert_same_rows(
        raw.read("customers").select("_id", "_load_number"), [("a", 1), ("b", 2)]
    )
    assert_same_rows(
        sync_report(raw, names),
        [
            ("sellers", "2018-11-05 00:00:00", 1, 1),
            ("customers", "2018-11-03 00:00:00", 1, 1),
            ("products", None, 0, 0),
        ],
    )


def test_multi_table_sync_allows_different_types_for_same_field(spark, raw):
    schemas = {"texts": columns(code=STRING), "numbers": columns(code=LONG)}
    export_rows = make_export_rows(
        [(name, document("a", 1, code="07")) for name in schemas]
    )
    load_raw_tables(
        make_df(spark, "landing_documents", *export_rows),
        raw,
        SYNC_OPTIONS,
        schemas=schemas,
    )
    assert [raw.read(name).first().code for name in schemas] == ["07", 7]


@pytest.mark.parametrize("mode", ["replace", "merge"])
def test_small_sync_scans_target_table_once(spark, raw, export, mode):
    filler_docs = (make_seller_document(f"s{n}", 1, "") for n in range(1000))
    existing_docs = [
        make_seller_document(key, day, "stored") for key in "abcd" for day in (4, 5, 5)
    ]
    load_raw_tables(export(*existing_docs, *filler_docs), raw, LoadOptions(mode))
    updates = {
        "a": (5, "stored"),
        "b": (5, "corrected"),
        "c": (4, "stale"),
        "d": (None, "undated"),
    }
    folder = export(
        *(make_seller_document(key, *version) for key, version in updates.items()),
        folder="later",
    )

    assert (
        1000
        < count_scanned_rows(spark, lambda: load_raw_tables(folder, raw, SYNC_OPTIONS))
        < 1100
    )
    assert_same_rows(
        read_seller_cities(raw).filter("_load_number = 2"), [("b", "corrected", 2)]
    )


def test_build_merges_raw_table_loads_at_most_once(spark, export):
    warehouse = Warehouse.temporary(spark)
    names = ["fact_orders", "mart_seller_performance"]

    def sync_items(item_ids: range) -> None:
        documents = (document(f"i{n}", 1, order_id="o1") for n in item_ids)
        load_raw_tables(
            export(*documents, collection="order_items"), warehouse.raw, SYNC_OPTIONS
        )

    def build_models() -> None:
        build_warehouse(warehouse, ["stg_order_items", *names], tests="skip")

    sync_items(range(900))
    assert count_shuffled_rows(spark, warehouse.read("order_items").count) < 10
    sync_items(range(900, 901))
    load_raw_tables(
        export(), warehouse.raw, collections=["shop_orders", "order_reviews"]
    )
    assert 900 < count_shuffled_rows(spark, build_models) < 1800
    assert warehouse.read("mart_seller_performance").first().item_count == 901


def test_document_with_duplicate_json_keys_is_loaded(raw, export):
    line = '{"_id":{"$oid":"a"},"audit":{"x":1,"x":2},"seller_city":"first","seller_city":"last"}'
    load_raw_tables(export(line), raw)
    assert_same_rows(read_seller_cities(raw), [("a", "last", 1)])


def test_sync_after_full_load_writes_only_changed_rows(raw, export):
    load_raw_tables(
        export(
            make_seller_document("a", 5, "old"), make_seller_document("b", 5, "kept")
        ),
        raw,
    )
    load_raw_tables(
        export(
            make_seller_document("a", 6, "new"), make_seller_document("b", 4, "stale")
        ),
        raw,
        SYNC_OPTIONS,
    )

    table = raw.stored("sellers")
    assert_same_rows(read_seller_cities(raw), [("a", "new", 2), ("b", "kept", 1)])
    assert table.snapshot().data == table.snapshot(1).data
    assert table.read_upserted(1, 2).count() == 1


def test_landed_csv_is_fully_synced_with_csv_casting_rules(spark, raw, tmp_path):
    (tmp_path / "order_reviews.csv").write_text(
        "review_id,review_score\na,3\nb,3.0\nc,3.00\n"
    )
    land_csv_files(spark, tmp_path, tmp_path / "landing")
    for options in (SYNC_OPTIONS, LoadOptions()):
        load_raw_tables(str(tmp_path / "landing"), raw, options)
        scores = raw.read("order_reviews").select("review_id", "review_score")
        assert_same_rows(scores, [("a", 3), ("b", 3), ("c", None)])


def test_limited_syncs_paginate_tied_and_null_cursors_and_omit_excluded_fields(
    raw, export
):
    day_by_key = {"e": None, "f": None, "g": None, "a": 1, "b": 1, "c": 1, "d": 2}
    folder = export(
        *(make_seller_document(key, day, "private") for key, day in day_by_key.items()),
        make_seller_document("d", 1, ""),
    )
    export(document("x", 1), collection="customers")
    for _ in range(4):
        options = replace(
            SYNC_OPTIONS, limit=2, projection={"seller_city": False, "_id": False}
        )
        load_raw_tables(folder, raw, options, collections=["sellers"])

    assert_same_rows(
        read_seller_cities(raw),
        [(key, None, 1 + index // 2) for index, key in enumerate(day_by_key)],
    )
    assert not raw.has("customers")


def test_refresh_rebuilds_only_affected_models_and_recovers_from_crash(spark, export):
    warehouse = Warehouse.temporary(spark)
    models = ["dim_seller", "fact_orders", "mart_monthly_sales"]

    def read_revenue():
        return warehouse.read("mart_monthly_sales").select("total_revenue")

    export(make_seller_document("s", 1, "here"))
    folder = export(
        document("i", 1, order_id="o1", price="10"), collection="order_items"
    )
    incremental_refresh(folder, warehouse, "lines first", models)
    assert read_revenue().isEmpty()

    export(document("i", 2, order_id="o1", price="12"), collection="order_items")
    export(*(document(key, 1, order_id="o1") for key in "ab"), collection="shop_orders")
    with crash_at_commit("mart_monthly_sales"):
        incremental_refresh(folder, warehouse, "stopped", models)
    assert read_revenue().isEmpty()
    report = incremental_refresh(folder, warehouse, "restarted", models)

    assert_same_rows(read_revenue(), [(24.0,)])
    for name in models:
        assert_same_rows(
            warehouse.read(name), build_model_reader(spark, warehouse.read)(name)
        )
    assert [warehouse.core.stored(name).snapshot().version for name in models[:2]] == [
        1,
        2,
    ]
    metrics = {row[:4]: row.value for row in run_reports(warehouse).read().collect()}
    assert metrics["lines first", "landing", "order_items", "loaded_count"] == 1
    assert metrics["restarted", "test", "fact_orders.order_id", "unique_failures"] == 1
    assert not report.passed


def test_rejects_invalid_load_options(raw, export):
    with pytest.raises(ValueError, match="mode"):
        LoadOptions("overwrite")
    with pytest.raises(ValueError, match="cursor"):
        replace(SYNC_OPTIONS, mode="replace")
    with pytest.raises(ValueError, match="not stored"):
        load_raw_tables(export(), raw, replace(SYNC_OPTIONS, cursor=Cursor("seen_at")))
    with pytest.raises(ValueError, match="no schema"):
        load_raw_tables(export(), raw, collections=["notes"])
