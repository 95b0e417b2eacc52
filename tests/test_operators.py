"""Test the generic operators against plain Python reference implementations on skewed data."""

import random
import statistics
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from ordertrail.operators.components import connected_components
from ordertrail.operators.joins import null_safe_join, skew_join
from ordertrail.operators.ordered import OrderedGroups
from ordertrail.operators.quantiles import discrete_percentiles, medians
from ordertrail.operators.ranking import number_rows, with_descending_rank
from ordertrail.operators.versions import get_superseding_versions
from ordertrail.session import create_local_dataframe
from tests.support import assert_same_rows, merge_overlapping_sets, get_physical_plan


@pytest.fixture(scope="module")
def groups():
    """Map each group to its ordered (position, amount) rows. Most rows have the null group key."""
    rng = random.Random(0)
    sizes = {None: 700, "a": 1, "b": 2, "c": 250, **{f"g{i}": 5 for i in range(40)}}
    return {
        group: [(position, rng.randrange(-5, 30)) for position in range(size)]
        for group, size in sizes.items()
    }


@pytest.fixture
def rows(spark, groups, many_slices):
    records = [(group, *row) for group in groups for row in groups[group]]
    random.Random(1).shuffle(records)
    return create_local_dataframe(
        spark, records, "group string, position int, amount long"
    )


def test_running_totals_continue_across_partitions(rows, groups):
    ordered = OrderedGroups.of(rows, ["group"], ["position"])
    expected = [
        (group, *row, total)
        for group, members in groups.items()
        for row, total in zip(
            members, accumulate(amount for _, amount in members), strict=True
        )
    ]
    assert_same_rows(ordered.with_running_totals(total=col("amount")).rows, expected)


def test_lag_and_lead_cross_partition_boundaries(rows, groups):
    ordered = OrderedGroups.of(rows, ["group"], ["position"]).with_neighbours("amount")
    for row in ordered.rows.collect():
        padded = [None, *groups[row.group], None]
        assert (row.previous, row.next) == (
            padded[row.position],
            padded[row.position + 2],
        )


@pytest.mark.parametrize("skewed", [True, False])
def test_groups_are_split_only_when_skewed(rows, skewed):
    input_df = rows if skewed else rows.filter(col("group").startswith("g"))
    ordered = OrderedGroups.sliced_if_skewed(input_df, ["group"], ["position"])
    numbered_df = ordered.with_place("place", "size").rows

    sizes = dict(input_df.groupBy("group").count().collect())
    expected = [
        (*row, row.position + 1, sizes[row.group]) for row in input_df.collect()
    ]
    assert_same_rows(numbered_df, expected)
    assert ("Join" in get_physical_plan(numbered_df)) == skewed


def test_duplicate_rows_are_distributed_and_numbered_without_gaps(spark, many_slices):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(
        lit("same").alias("key")
    )
    numbered = (
        number_rows(duplicates_df, [], ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.row_rank for row in numbered) == list(range(1, 4001))
    assert max(Counter(row.task for row in numbered).values()) <= 750


def test_skewed_group_is_balanced_across_partitions(rows):
    totals = OrderedGroups.of(rows, ["group"], ["position"]).with_running_totals(
        total=lit(1)
    )
    partitioned_df = totals.rows.withColumn("task", spark_partition_id())
    partition_sizes = Counter(row.task for row in partitioned_df.collect())
    assert max(partition_sizes.values()) <= 1.2 * partition_sizes.total() / 8


@pytest.mark.parametrize("window_threshold", ["1000", "2"])
def test_limit_applies_to_each_group(rows, groups, configure, window_threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": window_threshold})
    expected = [
        (group, *row, rank)
        for group, members in groups.items()
        for rank, row in enumerate(members[::-1][:3], start=1)
    ]
    assert_same_rows(
        number_rows(rows, ["group"], [desc("position")], limit=3), expected
    )


def test_equal_values_share_a_rank(rows, groups):
    expected = [
        (group, position, amount, 1 + sum(other > amount for _, other in members))
        for group, members in groups.items()
        for position, amount in members
    ]
    assert_same_rows(with_descending_rank(rows, ["group"], "amount", "rank"), expected)


def test_medians_of_odd_and_even_sized_groups(rows, groups):
    expected = [
        (group, len(members), float(statistics.median(amount for _, amount in members)))
        for group, members in groups.items()
    ]
    assert_same_rows(medians(rows, ["group"], "amount"), expected)


def test_discrete_percentiles_use_nearest_rank(rows, groups):
    def nearest_rank(members, percentile):
        return sorted(amount for _, amount in members)[
            (len(members) * percentile - 1) // 100
        ]

    expected = [
        (group, len(members), nearest_rank(members, 50), nearest_rank(members, 99))
        for group, members in groups.items()
    ]
    assert_same_rows(
        discrete_percentiles(rows, ["group"], "amount", {"a": 50, "b": 99}), expected
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [*pairwise(range(600)), *((1000, leaf) for leaf in range(1001, 1400))]
    edges += [(5, 4), (9000, 9000)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)
    ]

    nodes_by_component = {}
    for node, component in connected_components(
        create_local_dataframe(spark, edges, "source int, target int")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)

    expected = [
        members for members in merge_overlapping_sets(edges) if len(members) > 1
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_null_keys_match_in_null_safe_join_but_not_skew_join(spark):
    left_df = create_local_dataframe(spark, [("a",), (None,)], "key string")
    right_df = create_local_dataframe(
        spark, [("a", 1), (None, 2), ("", 3)], "key string, value int"
    )
    assert_same_rows(null_safe_join(left_df, right_df, ["key"]), [("a", 1), (None, 2)])
    assert_same_rows(skew_join(left_df, right_df, "key"), [("a", 1), (None, None)])


def test_only_newer_versions_supersede_stored_rows(spark):
    schema = "key string, version int, value string"
    stored_df = create_local_dataframe(
        spark, [("old", None, "x"), ("same", 2, "x"), ("ahead", 9, "x")], schema
    )
    updates = [
        ("old", 1, "y"),
        ("old", 2, None),
        ("same", 2, "y"),
        ("ahead", 3, "y"),
        ("new", 1, "y"),
    ]
    assert_same_rows(
        get_superseding_versions(
            create_local_dataframe(spark, updates, schema),
            stored_df,
            ["key"],
            ["version"],
        ).select("key", "version", "value", "previous.value"),
        [("old", 2, None, "x"), ("new", 1, "y", None)],
    )
