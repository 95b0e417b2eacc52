"""End-to-end CLI tests, from source files to reports. All input data is synthetic."""

import json

import pytest

from ordertrail.cli import main
from tests.support import make_customer, item, order, update, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> tuple[int, str]:
        return main([str(arg) for arg in args], spark), capsys.readouterr().out

    return run_cli


def test_pipeline_from_csv_files_to_reports(run, tmp_path):
    csv_by_table = {
        "shop_orders": "order_id,customer_id,order_purchase_timestamp\no1,c1,2018-01-02 00:00:00\n",
        "order_items": "order_id,seller_id,price\no1,s1,29.00\n",
        "customers": "customer_id,customer_state,customer_zip_code_prefix\nc1,XA,01037\n",
    }
    for name, text in csv_by_table.items():
        (tmp_path / f"export_{name}.csv").write_text(text)
    (tmp_path / "files.json").write_text(
        json.dumps({name: f"*_{name}.csv" for name in csv_by_table})
    )
    source_args = tmp_path, "--manifest", tmp_path / "files.json"
    warehouse_args = tmp_path / "warehouse", "--prefix", "shell"

    assert "timestamp" in run("infer", *source_args)[1]
    assert run("land", *source_args, tmp_path / "landing")[0] == 0
    assert run("load", tmp_path / "landing", *warehouse_args)[0] == 0
    noop_sync_result = run(
        "sync",
        tmp_path / "landing",
        *warehouse_args,
        "--merge",
        "--collections",
        "customers",
    )
    assert "|customers|NULL|0|0|" in noop_sync_result[1].replace(" ", "")
    assert (
        "double"
        in run("import-csv", tmp_path, tmp_path / "_inferred", "--prefix", "guessed")[1]
    )
    assert run("build", *warehouse_args, "--gate", "--models", "dim_customer")[0] == 0
    assert "01037" in run("sql", *warehouse_args, "SELECT * FROM dim_customer;")[1]

    # With no late orders, the delay stage shares are undefined, which fails a data quality check.
    assert run("refresh", *source_args, *warehouse_args)[0] == 0
    assert run("check", *warehouse_args)[0] == 1
    assert (
        run(
            "build", *warehouse_args, "--gate", "--models", "mart_delivery_delay_stages"
        )[0]
        == 1
    )
    assert "29.0" in run("report", *warehouse_args, "top_risk_states")[1]
    assert "no_payment" in run("audit", *warehouse_args, "payment_reconciliation")[1]
    diff_output = run(
        "diff", *warehouse_args, tmp_path / "differences", "--against", "shell"
    )[1]
    assert "|fact_orders|0|0|0|1|" in diff_output.replace(" ", "")


def test_feed_commands_and_named_queries(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        shop_orders=[order("o1", bought="2018-01-05")],
        order_items=[item("o1", 1)],
        customers=[make_customer("c1")],
        order_updates=[
            update(1, "2018-11-01", order("o1", "c1", "canceled", bought="2018-02-05"))
        ],
    )
    updates_path = f"{data_dir}/order_updates.parquet"
    assert (
        "2018-02-01" in run("update", data_dir, updates_path, tmp_path / "current")[1]
    )
    assert "canceled" in run("stream", "current_orders", data_dir, tmp_path / "live")[1]

    run("run", "monthly_sales", data_dir, "--output", tmp_path / "sales")
    assert spark.read.parquet(str(tmp_path / "sales")).first().total_revenue == 10


def test_exported_documents_are_synced_and_streamed(run, tmp_path):
    export_dir = tmp_path / "export"
    warehouse_args = (tmp_path / "warehouse", "--prefix", "synced")
    for collection_dir in ("sellers", "collection_name=notes"):
        (export_dir / collection_dir).mkdir(parents=True)
    for day, city in enumerate(["before", "after"], start=1):
        updated_at = {"$date": f"2018-11-0{day}T00:00:00Z"}
        line = json.dumps(
            {"_id": {"$oid": "ab"}, "updated_at": updated_at, "seller_city": city}
        )
        for collection_dir in export_dir.iterdir():
            (collection_dir / f"{day}.jsonl").write_text(line)
        assert (
            f"2018-11-0{day}" in run("sync", export_dir, *warehouse_args, "--merge")[1]
        )
        counts = run("stream-documents", export_dir, tmp_path / "store")[1].replace(
            " ", ""
        )
        assert f"|sellers|{day}|" in counts and f"|notes|{day}|" in counts

    cities = run("sql", *warehouse_args, "SELECT seller_city FROM stg_sellers")[1]
    assert "after" in cities and "before" not in cities

    assert (
        run("catch-up", export_dir, *warehouse_args, "--models", "dim_seller")[0] == 0
    )
    assert (
        "after" in run("sql", *warehouse_args, "SELECT seller_city FROM dim_seller")[1]
    )
    report = run(
        "load", export_dir, *warehouse_args, "--limit", 1, "--without", "seller_city"
    )[1]
    assert "|sellers|seller_city|1|0|1|" in report.replace(" ", "")
    assert (
        "notes"
        in run(
            "import-documents", export_dir, tmp_path / "inferred", "--prefix", "found"
        )[1]
    )
