"""Warehouse model definitions: dependencies, target namespaces and data quality rules."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from threading import Lock
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ordertrail.functions.delivery import STAGE_DAYS, STATUS_LABELS
from ordertrail.operators.joins import has_hot_key, union_all
from ordertrail.quality.checks import ColumnRules, primary_key
from ordertrail.session import materialize
from ordertrail.sources.tables import ReadTable
from ordertrail.warehouse import marts, staging, star

STAGES = "int_order_delivery_stages"
FACT = "fact_orders"

# Supplies a shared `has_hot_orders` result so that models don't each repeat the skew check.
Probe = Callable[[], bool]


def has_hot_orders(read_table: ReadTable, unique_keys: bool) -> bool:
    """Return whether any order ID is too skewed for a single task.

    If `unique_keys` is set, only order items are checked and orders are not read.
    """
    tables = ["stg_order_items"] if unique_keys else ["stg_order_items", STAGES]
    return has_hot_key(
        union_all(read_table(name).select("order_id") for name in tables), ["order_id"]
    )


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse view or table.

    `build` receives a DataFrame for each raw table or model in `reads`, or the SparkSession if
    `reads` is empty. It also receives `unique_keys` if `joins_orders` is set, and must accept
    `hot_orders` if `groups_lines` is set. A model with `view_sql` is published as a view, with
    `{0}`, `{1}` as placeholders for its inputs. `key` lists the columns that identify a table row.
    A table partitioned `by_month` exposes an additional `order_month` column in SQL.
    """

    name: str
    namespace: Literal["warehouse", "reporting"]
    reads: Sequence[str]
    build: Callable[..., DataFrame]
    rules: Sequence[ColumnRules] = ()
    view_sql: str | None = None
    key: Sequence[str] = ()
    joins_orders: bool = False
    by_month: bool = False
    groups_lines: bool = False

    @property
    def materialization(self) -> str:
        """The materialization type: 'view' or 'table'."""
        return "view" if self.view_sql else "table"

    def rows(
        self,
        spark: SparkSession,
        read_table: ReadTable,
        unique_keys: bool,
        probe: bool | Probe = False,
    ) -> DataFrame:
        """Build the model's DataFrame, loading its inputs with `read_table`.

        If `probe` is True, eagerly check for order ID skew where that could save a shuffle. If it
        is a `Probe`, call it for the result instead.
        """
        if not self.reads:
            return self.build(spark)
        inputs = list(map(read_table, self.reads))
        options = {"unique_keys": unique_keys} if self.joins_orders else {}
        if probe and self.groups_lines:
            hot_orders = (
                probe() if callable(probe) else has_hot_orders(read_table, unique_keys)
            )
            options["hot_orders"] = hot_orders
        return self.build(*inputs, **options)


def _projection_model(name: str, source: str, columns: Sequence[str]) -> Model:
    view_sql = f"SELECT {', '.join(columns)} FROM {{0}}"
    return Model(
        name, "warehouse", [source], lambda df: df.selectExpr(*columns), (), view_sql
    )


def _materialized_model(name: str, source: str, key: str) -> Model:
    return Model(
        name, "warehouse", [source], lambda df: df, [primary_key(key)], key=[key]
    )


def _mart_model(
    name: str,
    reads: Sequence[str],
    build: Callable[..., DataFrame],
    key: Sequence[str],
    rules: Sequence[ColumnRules] = (),
    groups_lines: bool = False,
) -> Model:
    return Model(
        name, "reporting", reads, build, rules, key=key, groups_lines=groups_lines
    )


def _line_totals_model(name: str, *grains: str) -> Model:
    build = partial(marts.line_totals, grains=grains)
    return Model(
        name, "warehouse", ["stg_order_items", "fact_revenue"], build, groups_lines=True
    )


def _build_fact(
    stages: DataFrame, items: DataFrame, reviews: DataFrame, unique_keys: bool
) -> DataFrame:
    totals = star.aggregate_items_by_order(items), star.aggregate_reviews_by_order(
        reviews
    )
    return star.fact_orders(stages, *totals, unique_keys)


def _build_fact_revenue(
    stages: DataFrame, items: DataFrame, unique_keys: bool
) -> DataFrame:
    return star.with_item_totals(
        stages, star.aggregate_items_by_order(items), unique_keys
    )


def _build_fact_reviews(
    stages: DataFrame, reviews: DataFrame, unique_keys: bool
) -> DataFrame:
    return star.with_order_totals(
        stages, star.aggregate_reviews_by_order(reviews), unique_keys
    )


VIEWS = (
    _projection_model("stg_orders", "shop_orders", staging.ORDER_COLUMNS),
    _projection_model("stg_order_items", "order_items", staging.ITEM_COLUMNS),
    _projection_model("stg_order_reviews", "order_reviews", staging.REVIEW_COLUMNS),
    _projection_model("stg_customers", "customers", staging.CUSTOMER_COLUMNS),
    _projection_model("stg_sellers", "sellers", staging.SELLER_COLUMNS),
    Model(
        "stg_products",
        "warehouse",
        ["products", "product_category_name_translation"],
        staging.stage_products,
        view_sql=f"SELECT {', '.join(staging.PRODUCT_COLUMNS)} "
        "FROM {0} LEFT JOIN {1} USING (product_category_name)",
    ),
    _projection_model(STAGES, "stg_orders", staging.DELIVERY_STAGE_COLUMNS),
)

TABLES_FROM_VIEWS = (
    Model(
        FACT,
        "warehouse",
        [STAGES, "stg_order_items", "stg_order_reviews"],
        _build_fact,
        [
            primary_key("order_id"),
            ColumnRules("customer_id", not_null=True, parent="dim_customer"),
            ColumnRules("delivery_status", accepted=tuple(STATUS_LABELS)),
        ],
        key=["order_id"],
        joins_orders=True,
        by_month=True,
    ),
    _materialized_model("dim_customer", "stg_customers", "customer_id"),
    _materialized_model("dim_seller", "stg_sellers", "seller_id"),
    _materialized_model("dim_products", "stg_products", "product_id"),
    Model(
        "dim_date",
        "warehouse",
        [],
        star.build_dim_date,
        [primary_key("date_key")],
        key=["date_key"],
    ),
    _mart_model(
        "mart_seller_performance",
        ["stg_order_items", STAGES],
        marts.seller_performance,
        ["seller_id"],
        [primary_key("seller_id"), ColumnRules("late_delivery_pct", not_null=True)],
        groups_lines=True,
    ),
)

_STATE_AND_STATUS = ("customer_state", "delivery_status")

MARTS_FROM_FACT = (
    _mart_model(
        "mart_monthly_sales", ["fact_revenue"], marts.monthly_sales, ["order_month"]
    ),
    _mart_model(
        "mart_satisfaction_by_delivery",
        ["fact_reviews"],
        marts.satisfaction_by_delivery,
        ["delivery_status"],
    ),
    _mart_model(
        "mart_seller_perf",
        ["seller_lines", "dim_seller"],
        marts.seller_item_outcomes,
        ["seller_id"],
        [primary_key("seller_id", parent="dim_seller")],
    ),
    _mart_model(
        "mart_pdt_delivery",
        ["product_lines", "dim_products"],
        marts.product_delivery,
        ["product_category_name_english", "billable_weight_band"],
    ),
    _mart_model(
        "mart_delivery_delay_stages",
        ["fact_stages"],
        marts.delay_stage_shares,
        ["stage"],
        [
            primary_key("stage", accepted=tuple(STAGE_DAYS)),
            ColumnRules("pct_of_delay", not_null=True),
        ],
    ),
    _mart_model(
        "mart_delivery_kpis", ["state_totals"], marts.delivery_kpis, marts.KPI_KEY
    ),
    _mart_model(
        "mart_delivery_revenue_risk",
        ["state_totals"],
        marts.top_state_outcomes,
        _STATE_AND_STATUS,
    ),
    _mart_model(
        "mart_delivery_sunburst",
        ["state_totals"],
        marts.revenue_sunburst,
        _STATE_AND_STATUS,
    ),
)

# Not part of the standard build.
OPTIONAL_MODELS = (
    _mart_model(
        "mart_state_revenue_risk",
        ["state_totals"],
        marts.state_revenue_risk,
        ["customer_state"],
    ),
    Model(
        "fact_order_items",
        "warehouse",
        ["stg_order_items", STAGES, "dim_customer", "dim_seller", "dim_products"],
        star.fact_order_items,
        key=["order_id", "order_item_id"],
        groups_lines=True,
    ),
    Model(
        "dim_geolocation",
        "warehouse",
        ["geolocation"],
        star.dim_geolocation,
        key=["zip_code_prefix"],
    ),
)

# Tables in a layer depend only on views and earlier layers, so they can be built in parallel.
TABLE_LAYERS = (TABLES_FROM_VIEWS, MARTS_FROM_FACT + OPTIONAL_MODELS)

MODELS = {model.name: model for layer in (VIEWS, *TABLE_LAYERS) for model in layer}
STANDARD_BUILD = tuple(
    model.name for model in VIEWS + TABLES_FROM_VIEWS + MARTS_FROM_FACT
)
MODEL_RULES = {model.name: model.rules for model in MODELS.values() if model.rules}

# Column subsets of the order fact. Each resolves to the fact table if it is stored; otherwise it
# lets a mart skip the source tables it doesn't need.
FACT_PARTS = (
    Model("fact_stages", "warehouse", [STAGES], lambda stages: stages),
    Model(
        "fact_revenue",
        "warehouse",
        [STAGES, "stg_order_items"],
        _build_fact_revenue,
        joins_orders=True,
    ),
    Model(
        "fact_reviews",
        "warehouse",
        [STAGES, "stg_order_reviews"],
        _build_fact_reviews,
        joins_orders=True,
    ),
)
_FACT_PART_NAMES = {part.name for part in FACT_PARTS}

# Single-grain line totals. When both are needed, they resolve to the shared `line_totals` step.
LINE_PARTS = (
    _line_totals_model("seller_lines", "seller_id"),
    _line_totals_model("product_lines", "product_id"),
)

# Intermediate steps shared by several models. They are never published.
SHARED_STEPS = (
    Model(
        "state_totals",
        "warehouse",
        ["fact_revenue", "dim_customer"],
        marts.state_totals,
    ),
    _line_totals_model("line_totals", *marts.LINE_GRAINS),
)
_DEFINITIONS = MODELS | {
    step.name: step for step in FACT_PARTS + LINE_PARTS + SHARED_STEPS
}


def _resolve_model_name(name: str, stored: Collection[str]) -> str:
    return FACT if name in _FACT_PART_NAMES and FACT in stored else name


def get_upstream_dependencies(
    names: Iterable[str], stored: Collection[str] = ()
) -> set[str]:
    """Return all models, intermediate steps and raw tables upstream of the named models.

    Subsets of the order fact resolve to the fact table if it is in `stored`.
    """
    models = [_DEFINITIONS[name] for name in names if name in _DEFINITIONS]
    direct_deps = {
        _resolve_model_name(source, stored)
        for model in models
        for source in model.reads
    }
    return (
        direct_deps | get_upstream_dependencies(direct_deps, stored)
        if direct_deps
        else set()
    )


def get_raw_dependencies(names: Iterable[str]) -> set[str]:
    """Return the raw tables that the named models depend on, directly or transitively."""
    return get_upstream_dependencies(names) - _DEFINITIONS.keys()


def build_model_reader(
    spark: SparkSession,
    read_stored: ReadTable,
    stored: Collection[str] = (),
    wanted: Collection[str] = (),
    unique_keys: bool = False,
    probe: bool | Probe = True,
) -> ReadTable:
    """Build a reader that returns any model as a lazy plan over raw tables and `stored` models.

    A shared step used by more than one of the `wanted` models is materialized only once, even when
    requested from multiple threads, and uses `probe` for its skew check. Setting `unique_keys` when
    order IDs are known to be unique saves a shuffle without changing the result.
    """
    sources = [source for name in wanted for source in MODELS[name].reads]
    line_parts = {part.name for part in LINE_PARTS}
    aliases = (
        dict.fromkeys(line_parts, "line_totals") if line_parts.issubset(sources) else {}
    )
    consumer_counts = Counter(aliases.get(source, source) for source in sources)
    reused_steps = {
        step.name for step in SHARED_STEPS if consumer_counts[step.name] > 1
    }
    locks: dict[str, Lock] = {}

    @cache
    def load_or_build(name: str) -> DataFrame:
        if name in stored or name not in _DEFINITIONS:
            return read_stored(name)
        df = _DEFINITIONS[name].rows(
            spark, read_model, unique_keys, name in reused_steps and probe
        )
        return materialize(df) if name in reused_steps else df

    def read_model(name: str) -> DataFrame:
        name = _resolve_model_name(aliases.get(name, name), stored)
        with locks.setdefault(name, Lock()):
            return load_or_build(name)

    return read_model
