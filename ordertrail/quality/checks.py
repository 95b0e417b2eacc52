"""Column-level data quality checks: unique, not null, accepted values and referential integrity.

Values are compared exactly, and nulls fail only the not-null check.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from ordertrail.functions.measures import sum_if
from ordertrail.operators.joins import union_all
from ordertrail.sources.tables import ReadTable


@dataclass(frozen=True)
class ColumnRules:
    """Validation rules for one column. `parent_column` defaults to `column`."""

    column: str
    unique: bool = False
    not_null: bool = False
    accepted: Sequence = ()
    parent: str | None = None
    parent_column: str | None = None


Rules = Mapping[str, Sequence[ColumnRules]]


def primary_key(column: str, **kwargs) -> ColumnRules:
    """Return the rules for a primary key column: unique and not null."""
    return ColumnRules(column, unique=True, not_null=True, **kwargs)


def count_failures(read: ReadTable, rules: Rules) -> DataFrame:
    """Return one row per check, with its `failures` count and `passed` flag.

    The unique and accepted-values checks count distinct failing values; the other two count
    failing rows. All checks on a table share a single scan.
    """
    results = union_all(
        _count_table_failures(read, table, table_rules)
        for table, table_rules in rules.items()
    )
    return results.withColumn("passed", col("failures") == 0)


def find_duplicate_keys(read: ReadTable, rules: Rules) -> DataFrame:
    """Find duplicate values in columns that must be unique."""
    return union_all(
        _format_violations(
            _value_counts(read(table), rule).filter("row_count > 1"),
            table,
            rule,
            "key_value",
        )
        for table in rules
        for rule in rules[table]
        if rule.unique
    )


def find_unaccepted_values(read: ReadTable, rules: Rules) -> DataFrame:
    """Find values that are not in their column's list of accepted values."""
    return union_all(
        _format_violations(
            _value_counts(read(table), rule).filter(_is_unaccepted(rule)),
            table,
            rule,
            "bad_value",
        )
        for table in rules
        for rule in rules[table]
        if rule.accepted
    )


def find_orphaned_values(read: ReadTable, rules: Rules) -> DataFrame:
    """Find foreign key values with no match in the parent table."""
    violations = []
    for table in rules:
        for rule in rules[table]:
            if rule.parent:
                value_counts = _value_counts(read(table), rule)
                unmatched = value_counts.join(
                    _parent_values(read, rule), "value", "left_anti"
                )
                violations.append(
                    _format_violations(unmatched, table, rule, "missing_value")
                )
    return union_all(violations)


def find_missing_values(read: ReadTable, rules: Rules, id_column: str) -> DataFrame:
    """Return one row per null in a required column, identifying the source row by `id_column`."""
    violations = []
    for table in rules:
        required = [rule.column for rule in rules[table] if rule.not_null]
        if required:
            null_column = explode(
                array(*(when(col(name).isNull(), name) for name in required))
            )
            labels = lit(table).alias("table_name"), null_column.alias("column_name")
            violations.append(
                read(table).select(*labels, id_column).dropna(subset="column_name")
            )
    return union_all(violations)


def _value_counts(df: DataFrame, rule: ColumnRules) -> DataFrame:
    return df.groupBy(col(rule.column).alias("value")).agg(
        count("*").alias("row_count")
    )


def _parent_values(read: ReadTable, rule: ColumnRules) -> DataFrame:
    key = col(rule.parent_column or rule.column)
    return read(rule.parent).select(key.alias("value")).distinct()


def _is_unaccepted(rule: ColumnRules) -> Column:
    return ~col("value").isin(*rule.accepted)


def _format_violations(
    value_counts: DataFrame, table: str, rule: ColumnRules, value_alias: str
) -> DataFrame:
    return value_counts.filter(col("value").isNotNull()).select(
        lit(table).alias("table_name"),
        lit(rule.column).alias("column_name"),
        col("value").cast("string").alias(value_alias),
        "row_count",
    )


def _count_table_failures(
    read: ReadTable, table: str, rules: Sequence[ColumnRules]
) -> DataFrame:
    def build_rule_value(index: int, rule: ColumnRules) -> Column:
        value = col(rule.column)
        if not (rule.unique or rule.accepted or rule.parent):
            value = when(value.isNotNull(), "")
        return struct(lit(index).alias("rule"), value.cast("string").alias("value"))

    unpivoted = read(table).select(
        inline(array(*starmap(build_rule_value, enumerate(rules))))
    )
    value_counts = unpivoted.groupBy("rule", "value").agg(count("*").alias("row_count"))
    parent_keys = [
        _parent_values(read, rule).select(
            lit(index).alias("rule"),
            col("value").cast("string"),
            lit(True).alias("in_parent"),
        )
        for index, rule in enumerate(rules)
        if rule.parent
    ]
    if parent_keys:
        value_counts = value_counts.join(
            union_all(parent_keys), ["rule", "value"], "left"
        )

    results = [
        struct(
            lit(table).alias("model_name"),
            lit(rule.column).alias("column_name"),
            lit(check).alias("check_name"),
            failures.alias("failures"),
        )
        for index, rule in enumerate(rules)
        for check, failures in _failure_count_exprs(rule, col("rule") == index).items()
    ]
    return value_counts.agg(array(*results).alias("results")).select(inline("results"))


def _failure_count_exprs(rule: ColumnRules, rule_filter: Column) -> dict[str, Column]:
    """Build a failure-count aggregate per check, over the value counts matching `rule_filter`."""
    value, failures = col("value"), {}
    non_null_filter = rule_filter & value.isNotNull()
    if rule.unique:
        failures["unique"] = count_if(non_null_filter & (col("row_count") > 1))
    if rule.not_null:
        failures["not_null"] = sum_if(rule_filter & value.isNull(), "row_count")
    if rule.accepted:
        accepted = [
            lit(accepted_value).cast("string") for accepted_value in rule.accepted
        ]
        failures["accepted_values"] = count_if(rule_filter & ~value.isin(accepted))
    if rule.parent:
        failures["relationships"] = sum_if(
            non_null_filter & col("in_parent").isNull(), "row_count"
        )
    return failures
