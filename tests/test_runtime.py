"""Tests for the shared scratch directory and concurrent Spark actions."""

from __future__ import annotations

import pytest

from starloom.runtime import (
    OUTPUT_FOLDER_SETTING,
    checkpoint,
    materialize,
    materialize_result,
    new_output_path,
    run_concurrently,
    ensure_shared_folder,
)
from starloom.sources.files import qualify_path
from tests.helpers import to_multiset, list_files, settings


@pytest.mark.parametrize("keep", [checkpoint, materialize])
def test_materialized_data_does_not_depend_on_source_or_executor_cache(
    spark, tmp_path, keep
):
    spark.range(10).write.parquet(str(tmp_path / "source"))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    materialized_df = keep(spark.read.parquet(str(tmp_path / "source")).distinct())
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    for path in list_files(tmp_path):
        path.unlink()
    assert to_multiset(materialized_df) == to_multiset(spark.range(10))


def test_materialized_data_and_checkpoints_use_shared_folder(spark):
    shared_folder = qualify_path(spark, ensure_shared_folder(spark))
    scratch_paths = [
        *materialize(spark.range(1)).inputFiles(),
        spark.sparkContext.getCheckpointDir(),
    ]
    assert all(
        qualify_path(spark, path).startswith(shared_folder) for path in scratch_paths
    )


def test_materialize_result_cleans_up_only_its_own_scratch_data(spark, scratch_folders):
    def build():
        dfs = run_concurrently(
            spark, lambda: checkpoint(existing_df), lambda: materialize(existing_df)
        )
        return dfs[0].union(dfs[1]).coalesce(1)

    existing_df = materialize(spark.range(3))
    result_df = materialize_result(spark, build)
    assert len(scratch_folders()) == 2
    assert (existing_df.count(), result_df.count()) == (3, 6)


def test_output_paths_are_outside_shared_folder(spark, tmp_path):
    assert not new_output_path(spark).startswith(
        ensure_shared_folder(spark).removeprefix("file:")
    )
    with settings(spark, {OUTPUT_FOLDER_SETTING: str(tmp_path)}):
        assert new_output_path(spark).startswith(str(tmp_path))


class _SessionWithoutSharedFolder:
    """Stub that acts as a SparkSession, its conf and its SparkContext."""

    def __init__(self, master):
        self.master, self.folder = master, None
        self.sparkContext = self.conf = self

    def get(self, _name, default):
        return default

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_shared_folder_config_is_optional_only_in_local_mode():
    local_session = _SessionWithoutSharedFolder("local[2]")
    assert ensure_shared_folder(local_session) == local_session.folder
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(_SessionWithoutSharedFolder("yarn"))


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("starloom.test", "set")
    results = run_concurrently(
        spark, lambda: sc.getLocalProperty("starloom.test"), lambda: 2
    )
    assert results == ["set", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
