"""Tests for shared scratch storage and error propagation from concurrent jobs."""

from unittest import mock

import pytest

from ordertrail.filesystem import Folder
from ordertrail.session import (
    CHECKPOINT_SETTING,
    materialize,
    run_concurrently,
    scratch_folder,
    scratch_scope,
)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_cleans_up_only_data_materialized_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = materialize(outer_df).inputFiles()[0]
        retained_dir = scratch_folder(spark)
    assert not Folder(spark, scoped_file).has("")
    assert Folder(spark, retained_dir).has("") and outer_df.count() == 3


def test_scratch_scope_cleans_up_after_concurrent_jobs(spark):
    with scratch_scope():
        materialized_dfs = run_concurrently(
            spark, materialize, [spark.range(2), spark.range(3)]
        )
        files = [df.inputFiles()[0] for df in materialized_dfs]
        assert [df.count() for df in materialized_dfs] == [2, 3]
    assert not any(Folder(spark, file).has("") for file in files)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(mock_spark)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
