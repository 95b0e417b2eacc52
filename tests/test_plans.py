"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ordertrail.incremental.facts import IncrementalOrderFact
from ordertrail.plans.inputs import create_reader, scratch_warehouse
from ordertrail.plans.registry import named_queries
from ordertrail.quality.checks import count_failures
from ordertrail.session import run_concurrently
from ordertrail.warehouse import marts
from ordertrail.warehouse.build import build_warehouse
from ordertrail.warehouse.models import (
    MODEL_RULES,
    MODELS,
    STAGES,
    STANDARD_BUILD,
    build_model_reader,
    has_hot_orders,
)
from ordertrail.warehouse.staging import build_delivery_stages
from tests.support import (
    assert_same_rows,
    get_final_plan,
    item,
    order,
    get_physical_plan,
    count_scanned_rows,
    count_shuffled_rows,
    write_tables,
)

QUERIES = named_queries()


@pytest.fixture
def large_tables(configure):
    """Disable automatic broadcast joins so queries are planned as for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def small_skew(configure, large_tables):
    """Lower the AQE thresholds so a hot key in a small table is detected as skew."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def find_scans_shuffled_before_join(df: DataFrame) -> list[str]:
    """Return the plan's file scans whose output is shuffled before reaching any join."""
    ancestors, scans = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        node = line.lstrip(" :+-")
        ancestors[(len(line) - len(node)) // 3 :] = [node]
        operators = [
            op.split()[0] for op in ancestors if re.match(r"\w*(Exchange|Join)", op)
        ]
        if node.startswith("FileScan") and operators[-1:] == ["Exchange"]:
            scans.append(node)
    return scans


def test_models_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, sample_dir, large_tables
):
    read = create_reader(spark, sample_dir)
    for name in STANDARD_BUILD:
        assert not re.search(
            "Python|Cartesian|Broadcast|Window", get_physical_plan(read(name))
        ), name


def test_order_fact_shuffles_each_input_once(spark, sample_dir, large_tables):
    plan = get_physical_plan(create_reader(spark, sample_dir)("fact_orders"))
    assert (
        len(re.findall(r"hashpartitioning\(order_id", plan))
        == plan.count("- Exchange")
        == 3
    )


def test_mart_prunes_unused_tables_and_columns(spark, sample_dir):
    plan = get_physical_plan(create_reader(spark, sample_dir)("mart_monthly_sales"))
    assert "order_reviews" not in plan
    assert "struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in plan


def test_state_marts_share_orders_customers_join(spark, sample_dir):
    names = "mart_delivery_kpis", "mart_delivery_sunburst"
    kpis, sunburst = map(create_reader(spark, sample_dir, *names), names)
    assert (
        kpis.inputFiles() == sunburst.inputFiles()
        and "Join" not in get_physical_plan(kpis)
    )


def test_seller_and_product_marts_share_items_orders_join(spark, sample_dir):
    names = "mart_seller_perf", "mart_pdt_delivery"
    mart_dfs = run_concurrently(spark, create_reader(spark, sample_dir, *names), names)
    assert set(mart_dfs[0].inputFiles()) & set(mart_dfs[1].inputFiles())
    for name, mart in zip(names, mart_dfs):
        assert not re.search("order_items|shop_orders", " ".join(mart.inputFiles()))
        assert_same_rows(mart, create_reader(spark, sample_dir)(name))


def test_standalone_mart_prunes_unused_columns_from_shared_step(spark, sample_dir):
    plan = get_physical_plan(create_reader(spark, sample_dir)("mart_pdt_delivery"))
    assert plan.count("order_items.parquet") == 1
    assert not re.search("seller_id|price", plan)


@pytest.mark.parametrize(
    "names", [["mart_seller_performance"], ["mart_seller_perf", "mart_pdt_delivery"]]
)
def test_build_shuffles_order_items_once_across_marts(
    spark, tmp_path, large_tables, names
):
    orders = [order(f"o{n}") for n in range(30_000)]
    items = [item(row["order_id"], 1, product_id="p1") for row in orders]
    data_dir = write_tables(tmp_path, shop_orders=orders, order_items=items)

    def measure_shuffle(*models: str) -> int:
        warehouse = scratch_warehouse(spark, data_dir, *models)
        return count_shuffled_rows(
            spark, lambda: build_warehouse(warehouse, models, tests="skip")
        )

    input_count = len(orders) + len(items)
    assert (
        input_count
        <= measure_shuffle("fact_orders", *names) - measure_shuffle("fact_orders")
        < 1.1 * input_count
    )


def test_probe_detects_hot_order_and_enables_skew_join(spark, sample_dir, small_skew):
    read = create_reader(spark, sample_dir)
    skewed_id = when(F.hash("order_id") > 0, "hot").otherwise(col("order_id"))
    items = read("order_items").repartition(8).withColumn("order_id", skewed_id)
    read_model = build_model_reader(
        spark, lambda name: items if name == "order_items" else read(name)
    )
    mart = MODELS["mart_seller_performance"].rows(
        spark, read_model, unique_keys=True, probe=True
    )
    assert "skew=true" in get_final_plan(mart)


def test_build_counts_order_ids_once_for_all_marts(spark, sample_dir):
    names = "mart_seller_performance", "mart_seller_perf", "mart_pdt_delivery"

    def measure_scan(**options) -> int:
        warehouse = scratch_warehouse(spark, sample_dir, *names)
        options |= {"tests": "skip", "unique_keys": True}
        return count_scanned_rows(
            spark, lambda: build_warehouse(warehouse, names, **options)
        )

    assert (
        measure_scan() - measure_scan(hot_orders=False)
        == create_reader(spark, sample_dir)("order_items").count()
    )


@pytest.mark.parametrize("hot_id", ["hot", None])
@pytest.mark.parametrize("flooded", ["stg_order_items", STAGES])
def test_detects_hot_key_in_order_items_and_orders(spark, flooded, hot_id):
    ids = spark.range(5000).select(col("id").cast("string").alias("order_id"))
    tables = {"stg_order_items": ids, STAGES: ids}
    assert not has_hot_orders(tables.get, unique_keys=False)
    tables[flooded] = ids.withColumn("order_id", lit(hot_id).cast("string"))
    assert has_hot_orders(tables.get, unique_keys=False)


def test_order_item_fact_shuffles_once_per_join_and_drops_timestamps_early(
    spark, sample_dir, large_tables
):
    read = create_reader(spark, sample_dir)
    plan = get_physical_plan(
        MODELS["fact_order_items"].rows(spark, read, unique_keys=True, probe=True)
    )
    shuffles = re.findall(r"\) Exchange\nInput .*order_item_id.*", plan)
    assert len(shuffles) == 3 and "Broadcast" not in plan
    assert not re.search("shipping_limit_date|_at#", "".join(shuffles[1:]))


def test_order_item_fact_uses_skew_join_for_hot_order(
    spark, sample_dir, small_skew, many_slices
):
    read = create_reader(spark, sample_dir)
    skewed_id = when(F.hash("order_id") > 0, "hot").otherwise(col("order_id"))
    items = read("order_items").repartition(8).withColumn("order_id", skewed_id)
    read_model = build_model_reader(
        spark, lambda name: items if name == "order_items" else read(name)
    )
    fact = MODELS["fact_order_items"].rows(
        spark, read_model, unique_keys=True, probe=True
    )
    assert re.search(r"skew=true.*\nLeft keys \[1\]: \[order_id", get_final_plan(fact))


def test_cursor_range_and_filter_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(QUERIES["incremental_range"](spark, sample_dir))
    for predicate in (
        "GreaterThanOrEqual(updated_at",
        "LessThan(updated_at",
        "EqualTo(order_status",
    ):
        assert predicate in plan


def test_collection_filter_is_pushed_down_and_json_is_parsed_once(spark, sample_dir):
    plan = get_physical_plan(QUERIES["document_normalize"](spark, sample_dir))
    assert "EqualTo(collection_name,shipping_rules)" in plan
    assert plan.count("parseJson") == 1


def test_per_collection_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 100, Partial" in get_physical_plan(
        QUERIES["collections_scan"](spark, sample_dir)
    )


def test_seller_performance_uses_skew_join_for_hot_order(spark, sample_dir, small_skew):
    read = create_reader(spark, sample_dir)
    skewed_id = when(F.hash("order_id") > 0, "hot").otherwise(col("order_id"))
    items = read("order_items").repartition(8).withColumn("order_id", skewed_id)
    mart = marts.seller_performance(items, build_delivery_stages(read("shop_orders")))
    assert "skew=true" in get_final_plan(mart)


@pytest.mark.parametrize("hot_id", ["hot", None])
def test_order_fact_uses_skew_join_for_hot_order_id(
    spark, sample_dir, small_skew, hot_id
):
    read = create_reader(spark, sample_dir)
    skewed_id = when(F.hash("order_id") > 0, hot_id).otherwise(col("order_id"))
    orders = read("shop_orders").repartition(8).withColumn("order_id", skewed_id)

    def build_fact(**options) -> DataFrame:
        read_model = build_model_reader(
            spark,
            lambda name: orders if name == "shop_orders" else read(name),
            **options,
        )
        return read_model("fact_orders")

    assert "skew=true" in get_final_plan(build_fact())
    assert_same_rows(build_fact(), build_fact(unique_keys=True))


def test_small_batch_filtered_from_large_feed_does_not_shuffle_large_tables(
    spark, large_sample_dir, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    read = create_reader(spark, large_sample_dir)
    fact = IncrementalOrderFact(table, read("order_items"), read("order_reviews"))
    fact.start(read("shop_orders"))
    batch_df = read("order_updates").filter(F.hash("update_id") % 1000 == 0)
    shuffled_scans = find_scans_shuffled_before_join(fact.changes(batch_df))
    assert [
        scan for scan in shuffled_scans if re.search("price|review_score|buckets", scan)
    ] == []
    assert shuffled_scans


def test_changes_too_large_to_broadcast_do_not_shuffle_stored_fact(
    spark, sample_dir, table, large_tables
):
    read = create_reader(spark, sample_dir)
    fact = IncrementalOrderFact(table, read("order_items"), read("order_reviews"))
    fact.start(read("shop_orders"))
    fact.apply(read("order_updates"))
    for df in (fact.read(), fact.changes(read("order_updates"))):
        assert "Bucketed: true" in get_physical_plan(
            df
        ) and find_scans_shuffled_before_join(df)
        assert not any(
            "ordertrail_buckets" in scan for scan in find_scans_shuffled_before_join(df)
        )


def test_small_batch_does_not_shuffle_base_table_or_upserts(spark, table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})

    def make_totals_df(count: int, total: int) -> DataFrame:
        return spark.range(count).selectExpr(
            "md5(string(id)) AS key", f"{total} AS total"
        )

    def find_shuffled_table_scans(df: DataFrame) -> list[str]:
        return [
            scan
            for scan in find_scans_shuffled_before_join(df)
            if table.folder.path in scan
        ]

    configure({"spark.sql.maxMetadataStringLength": "1000"})
    table.replace(make_totals_df(50_000, 1))
    table.upsert(make_totals_df(10_000, 2), ["key"])
    table.upsert(make_totals_df(10_000, 3), ["key"])
    matched_df = table.with_stored(make_totals_df(5, 0), ["key"])

    assert find_shuffled_table_scans(table.read()) and not find_shuffled_table_scans(
        matched_df
    )
    assert [row.stored.total for row in matched_df.collect()] == [3] * 5


def test_row_counts_read_order_columns_for_only_three_marts(spark, sample_dir):
    plan = get_physical_plan(QUERIES["row_counts"](spark, sample_dir))
    schemas = re.findall(r"shop_orders\.parquet.*?ReadSchema: (\S+)", plan, re.DOTALL)
    assert len(schemas) - schemas.count("struct<>") == 3 and "price" not in plan


def test_model_quality_checks_share_one_scan(spark, sample_dir):
    rules = {"fact_orders": MODEL_RULES["fact_orders"]}
    plan = get_physical_plan(count_failures(create_reader(spark, sample_dir), rules))
    assert plan.count("shop_orders.parquet") == 1


@pytest.mark.parametrize(
    ("name", "others"),
    [
        ("delay_stage_shares", []),
        ("date_coverage", []),
        ("null_profile", ["order_reviews"]),
        ("satisfaction_report", ["order_reviews"]),
        ("sales_trend", ["order_items"]),
        ("fact_orders", ["order_items", "order_reviews"]),
        ("top_risk_states", ["order_items", "customers"]),
        ("reporting_sql", ["order_items", "customers"]),
    ],
)
def test_query_runs_with_only_its_required_tables(
    spark, sample_dir, tmp_path, name, others
):
    for table in ("shop_orders", *others):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    assert QUERIES[name](spark, str(tmp_path)).collect()
