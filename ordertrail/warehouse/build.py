"""Build, publish and test the warehouse models."""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from ordertrail.quality.checks import ColumnRules, count_failures
from ordertrail.session import (
    materialize,
    run_concurrently,
    scratch_scope,
    create_local_dataframe,
)
from ordertrail.sources.tables import ReadTable
from ordertrail.warehouse.catalog import Warehouse
from ordertrail.warehouse.models import (
    MODELS,
    STANDARD_BUILD,
    TABLE_LAYERS,
    VIEWS,
    Model,
    build_model_reader,
    has_hot_orders,
    get_raw_dependencies,
    get_upstream_dependencies,
)

logger = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    """The result of one data test."""

    model_name: str
    column_name: str
    check_name: str
    failures: int
    passed: bool


@dataclass
class BuildReport:
    """The published models, skipped models and test results of a build."""

    warehouse: Warehouse
    published: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    checks: list[CheckResult] = field(default_factory=list)

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return all(check.passed for check in self.checks)

    def failed_tests(self, name: str) -> int:
        """Count the failed tests defined on a model."""
        return sum(
            check.model_name == name and not check.passed for check in self.checks
        )

    def check_results(self) -> DataFrame:
        """Return one row per executed test."""
        name_fields = "model_name string, column_name string, check_name string"
        ddl = f"{name_fields}, failures bigint, passed boolean"
        return create_local_dataframe(self.warehouse.spark, self.checks, ddl)

    def models(self) -> DataFrame:
        """Return one row per model with its namespace, `build_status` and published row count."""
        summary = create_local_dataframe(
            self.warehouse.spark,
            map(self._describe, self.published + self.skipped),
            "model_name string, namespace_name string, materialization string, "
            "build_status string, failed_tests bigint",
        )
        return summary.join(
            self.warehouse.row_counts(self.published), "model_name", "left"
        )

    def _describe(self, name: str) -> tuple:
        metadata = name, MODELS[name].namespace, MODELS[name].materialization
        if name in self.skipped:
            return *metadata, "skipped", None
        failed_count = self.failed_tests(name)
        return *metadata, "failed" if failed_count else "passed", failed_count


@scratch_scope()
def build_warehouse(
    warehouse: Warehouse,
    names: Sequence[str] = STANDARD_BUILD,
    *,
    tests: Literal["report", "gate", "skip"] = "report",
    load_id: str | Callable[[str], str] | None = None,
    unique_keys: bool = False,
    hot_orders: bool | None = None,
) -> BuildReport:
    """Publish the named models from the warehouse's raw tables, and test them layer by layer.

    A view is published together with its upstream views. Any other dependency not in `names` is
    computed on the fly and not stored.

    Failed tests are logged and reported. With `tests="gate"`, all downstream models are also
    skipped and keep their existing tables. A relationship is tested only if its parent is among
    the models that the build publishes or reads.

    Each table is replaced atomically, so an interrupted build is safe to rerun. With the same
    `load_id`, which may be a function of the model name, completed tables are not rewritten.

    Set `unique_keys` if order ids are unique, to skip the shuffle that guards against key skew.
    The skew check counts order ids at most once, and is skipped if `hot_orders` gives its result.
    """
    if unknown := sorted(set(names) - set(MODELS)):
        raise ValueError(f"There is no model {', '.join(unknown)}")
    views = [view.name for view in VIEWS if view.name in names]
    names = {*names, *(get_upstream_dependencies(views) & MODELS.keys())}
    spark = warehouse.spark
    report = BuildReport(warehouse)
    gated = tests == "gate"
    get_load_id = load_id if callable(load_id) else lambda _: load_id

    @cache
    def detect_skew() -> bool:
        return has_hot_orders(read, unique_keys) if hot_orders is None else hot_orders

    def read_published(name: str) -> DataFrame:
        df = warehouse.read(name)
        return materialize(df) if _is_shared_merge_view(warehouse, name, names) else df

    read = build_model_reader(
        spark,
        read_published,
        stored=names,
        wanted=names,
        unique_keys=unique_keys,
        probe=detect_skew,
    )

    def publish(model: Model) -> None:
        namespace = warehouse.namespace_of(model.name)
        model_load_id = get_load_id(model.name)
        if (
            model_load_id is not None
            and model_load_id in namespace.stored(model.name).snapshot().loads
        ):
            namespace.publish(model.name)
        else:
            df = model.rows(spark, read, unique_keys, detect_skew)
            warehouse.publish_table(model, df, model_load_id)

    for view in VIEWS:
        if view.name in names:
            warehouse.publish_view(view)
            report.published.append(view.name)

    for layer in TABLE_LAYERS:
        selected = [model for model in layer if model.name in names]
        skipped = [
            model
            for model in selected
            if gated and _has_upstream_failure(model, names, report)
        ]
        runnable = [model for model in selected if model not in skipped]
        run_concurrently(spark, publish, runnable)
        report.published += [model.name for model in runnable]
        report.skipped += [model.name for model in skipped]
        if tests != "skip":
            report.checks += _run_checks(
                read, runnable, names | get_upstream_dependencies(names)
            )
    return report


def check_warehouse(warehouse: Warehouse) -> BuildReport:
    """Run every data test on the published models, without building anything."""
    return BuildReport(
        warehouse, checks=_run_checks(warehouse.read, MODELS.values(), MODELS)
    )


def _run_checks(
    read: ReadTable, models: Iterable[Model], available_parents: Collection[str]
) -> list[CheckResult]:
    def drop_missing_parent(rule: ColumnRules) -> ColumnRules:
        return rule if rule.parent in available_parents else replace(rule, parent=None)

    rules = {
        model.name: list(map(drop_missing_parent, model.rules))
        for model in models
        if model.rules
    }
    if not rules:
        return []
    results = [CheckResult(*row) for row in count_failures(read, rules).collect()]
    for model, column, check, failures, passed in results:
        if not passed:
            logger.warning(
                "%s.%s fails the %s test: %d failures", model, column, check, failures
            )
    return results


def _is_shared_merge_view(
    warehouse: Warehouse, name: str, selected: Collection[str]
) -> bool:
    """Check if several models read a view that shuffles a whole raw table to merge its loads."""
    consumers = [model for model in selected if name in MODELS[model].reads]
    if len(consumers) < 2 or MODELS.get(name) not in VIEWS:
        return False
    snapshots = (
        warehouse.raw.stored(table).snapshot() for table in get_raw_dependencies([name])
    )
    return any(
        len(snapshot.changes) > 1 and not snapshot.data for snapshot in snapshots
    )


def _has_upstream_failure(
    model: Model, selected: Collection[str], report: BuildReport
) -> bool:
    return any(
        map(report.failed_tests, get_upstream_dependencies([model.name], selected))
    )
