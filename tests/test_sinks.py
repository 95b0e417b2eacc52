"""Tests for atomic table writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from ordertrail.session import create_local_dataframe
from ordertrail.sinks.commits import write_commit
from ordertrail.sinks.namespace import Namespace
from ordertrail.sinks.table import Table
from tests.support import assert_same_rows, crash_at_commit


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "key string, value int")


def test_reading_missing_table_raises_unless_schema_is_given(table, pairs):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(pairs().schema).collect() == []


def test_lookup_returns_current_rows_for_batch_keys(table, pairs):
    batch_df = pairs(
        ("a", 0), ("a", 0), ("b", 0), ("c", 0), ("e", 0), ("unknown", 0), (None, 0)
    )
    assert table.lookup(batch_df, ["key"], batch_df.schema).collect() == []
    table.replace(pairs(("a", 1), ("b", 1), ("c", 1), ("d", 1), (None, 1)))
    assert_same_rows(
        table.lookup(batch_df, ["key"]), [("a", 1), ("b", 1), ("c", 1), (None, 1)]
    )

    table.upsert(pairs(("a", 2), ("b", 2), ("e", 2), ("f", 2), (None, 2)), ["key"])
    table.upsert(pairs(("a", 3), ("b", 0)), ["key"], delete_where=col("value") == 0)
    assert_same_rows(
        table.lookup(batch_df, ["key"]), [("a", 3), ("c", 1), ("e", 2), (None, 2)]
    )
    with pytest.raises(ValueError, match="keyed by"):
        table.lookup(batch_df, ["value"])


def test_failed_and_interrupted_writes_preserve_existing_rows(spark, table, pairs):
    table.replace(pairs(("a", 1)))
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("lost")).otherwise(1)
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df.toDF("value"))
    with crash_at_commit():
        table.replace(pairs(("b", 2)))
    assert_same_rows(table.read(), [("a", 1)])


def test_overwriting_table_from_itself_preserves_reader_snapshot(table, pairs):
    table.replace(pairs(("a", 1)))
    previous_df = table.read()
    table.replace(previous_df.withColumn("value", col("value") + 1))
    assert_same_rows(previous_df, [("a", 1)])
    assert_same_rows(table.read(), [("a", 2)])


def test_append_is_idempotent_per_load_id(table, pairs):
    for load_id in ("first", "second", "first"):
        table.append(pairs((load_id, 1)), load_id=load_id)
    assert_same_rows(table.read(), [("first", 1), ("second", 1)])


@pytest.mark.parametrize("compact_after", [1, 2, 20])
def test_upsert_and_delete_results_are_independent_of_compaction_frequency(
    spark, tmp_path, pairs, compact_after
):
    table = Table(spark, tmp_path, compact_after)
    table.replace(
        pairs(("kept", 1), ("changed", 1), ("gone", 1), ("back", 1), (None, 1))
    )
    for rows in (
        [("changed", 2), ("back", 0)],
        [("gone", 0), (None, None)],
        [("back", 3)],
    ):
        table.upsert(pairs(*rows), ["key"], delete_where=col("value") == 0)
    assert_same_rows(
        table.read(), [("kept", 1), ("changed", 2), ("back", 3), (None, None)]
    )
    assert len(table.snapshot().changes) < compact_after


def test_small_changes_are_compacted_without_rewriting_base_data(
    spark, tmp_path, pairs
):
    table = Table(spark, tmp_path, compact_after=2)
    rows = {str(key): 1 for key in range(100)}
    table.replace(pairs(*rows.items()))
    for change in (("0", 0), ("1", 2), ("1", 3)):
        table.upsert(pairs(change), ["key"], delete_where=col("value") == 0)

    del rows["0"]
    assert_same_rows(table.read(), {**rows, "1": 3}.items())
    assert (
        table.snapshot().data == table.snapshot(1).data
        and len(table.snapshot().changes) == 1
    )


def test_unused_folders_lists_expired_and_uncommitted_writes(table, pairs):
    table.replace(pairs(("old", 1)))
    with crash_at_commit():
        table.replace(pairs(("stopped", 1)))
    table.replace(pairs(("a", 1)).withColumn("why", lit("odd")), quarantine_by="why")
    table.append(pairs(("b", 2)))

    unused_folders = table.unused_folders(keep_versions=1)
    active_files = table.read().inputFiles() + table.read_quarantine().inputFiles()
    assert len(unused_folders) == 2
    assert not any(
        folder.rpartition("/")[2] in file
        for folder in unused_folders
        for file in active_files
    )


def test_rejects_writes_with_incompatible_schema_key_or_layout(table, pairs):
    table.upsert(pairs(("a", 1)), ["key"])
    with pytest.raises(ValueError, match="holds"):
        table.upsert(pairs().drop("value"), ["key"])
    with pytest.raises(ValueError, match="keyed"):
        table.upsert(pairs(), ["value"])
    table.replace_bucketed(pairs(("a", 1)), ["key"])
    with pytest.raises(ValueError, match="layout"):
        table.append(pairs())


def test_upsert_replaces_only_rows_appended_before_it(table, pairs):
    table.upsert(pairs(("a", 1), ("b", 1)), ["key"])
    table.append(pairs(("a", 2), ("b", 2)))
    table.upsert(pairs(("b", 3)), ["key"])
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("b", 3)])


@pytest.mark.parametrize("compact_after", [1, 20])
def test_upsert_and_compaction_preserve_bucketing(
    spark, tmp_path, pairs, compact_after
):
    table = Table(spark, tmp_path, compact_after)
    table.replace_bucketed(pairs(("a", 1), ("b", 1), ("c", 1)), ["key"])
    table.upsert(
        pairs(("b", 2), ("c", 0), ("d", 2)), ["key"], delete_where=col("value") == 0
    )
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("d", 2)])
    assert table.snapshot().buckets == 8 and not spark.catalog.listTables("default")


def test_retention_expires_only_versions_written_by_current_run(spark, tmp_path, pairs):
    Table(spark, tmp_path).replace(pairs(("earlier run", 0)))
    table = Table(spark, tmp_path, keep_versions=2)
    for value in range(1, 6):
        previous_df = table.read()
        table.replace(pairs(("a", value)))

    assert_same_rows(previous_df.union(table.read()), [("a", 4), ("a", 5)])
    assert table.unused_folders() == [table.folder.child(table.snapshot(1).data[0])]


def test_snapshot_finds_latest_commit_for_any_log_length(table):
    for version in range(1, 20):
        write_commit(table.folder, {"version": version})
        assert table.snapshot().version == version


def test_two_writers_cannot_commit_the_same_version(table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(FileExistsError):
        write_commit(table.folder, {"version": 1})
    assert_same_rows(table.read(), [("a", 1)])


def test_namespace_reflects_data_and_schema_changes(spark, tmp_path, pairs):
    namespace = Namespace(spark, tmp_path / "the team's data", "follows_changes")
    for df in (
        pairs(("a", 1)),
        pairs(("b", 2)),
        pairs(("c", 3)).drop("value"),
        pairs(),
    ):
        namespace.replace_table("pairs", df)
        assert_same_rows(spark.sql("SELECT * FROM follows_changes.pairs"), df)


def test_namespace_publishes_appends_and_upserts_without_rewriting_data(
    spark, tmp_path, pairs
):
    namespace = Namespace(spark, tmp_path, "follows_writes")
    table = namespace.stored("pairs")
    writes = [
        lambda: table.replace(pairs(("a", 1), ("b", 1), (None, 1))),
        lambda: table.append(pairs(("a", 2), ("c", 2))),
        lambda: table.upsert(pairs(("a", 3), ("b", 3), (None, 3)), ["key"]),
        lambda: table.upsert(
            pairs(("b", 0), ("a", 4)), ["key"], delete_where=col("value") == 0
        ),
        table.compact,
    ]
    for write_count, write in enumerate(writes, start=1):
        write()
        namespace.publish("pairs")
        assert_same_rows(namespace.read("pairs"), table.read())
        assert len(table.folder.subfolders("data/*")) == write_count


def test_namespace_does_not_overwrite_managed_table_with_same_name(
    spark, tmp_path, pairs
):
    namespace = Namespace(spark, tmp_path, "has_managed")
    pairs(("a", 1)).write.saveAsTable("has_managed.pairs")
    with pytest.raises(ValueError, match="not an external table"):
        namespace.link("pairs", str(tmp_path), pairs().drop("value").schema)
    assert_same_rows(namespace.read("pairs"), [("a", 1)])


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, table, configure
):
    def get_codecs() -> set[str]:
        return {path.split(".")[-2] for path in table.read().inputFiles()}

    table.replace(spark.range(5))
    assert get_codecs() == {"zstd"}
    table.replace_bucketed(spark.range(5), ["id"])
    assert get_codecs() == {"zstd"}
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    table.replace(spark.range(5))
    assert get_codecs() == {"snappy"}
