from __future__ import annotations

import os

import pytest

from starloom import Warehouse, build_session, runtime
from starloom.sources.tables import open_tables
from tests import awkward_tables, bookshop
from tests.helpers import CLUSTER_LIKE_CONF, list_files, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def scratch_folders(spark, monkeypatch):
    """Return a function listing the scratch directories this test has written and not cleaned up."""
    runtime.ensure_shared_folder(spark)
    tracked_paths = [spark.sparkContext.getCheckpointDir()]
    original_scratch_path = runtime.scratch_path

    def track_scratch_path(*args) -> str:
        tracked_paths.append(path := original_scratch_path(*args))
        return path

    def list_scratch_dirs() -> set:
        return {
            file.parent
            for path in tracked_paths
            for file in list_files(path.removeprefix("file:"))
        }

    initial_dirs = list_scratch_dirs()
    monkeypatch.setattr(runtime, "scratch_path", track_scratch_path)
    return lambda: list_scratch_dirs() - initial_dirs


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of test tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def bookshop_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("bookshop"), bookshop.EXPECTED)


@pytest.fixture
def new_shop(spark, tmp_path):
    """Create an empty warehouse at a path that requires URL encoding."""
    return Warehouse.create(spark, str(tmp_path / "new shop"))


@pytest.fixture
def shop(spark, bookshop_dir, tmp_path):
    """Return a clone of the bookshop warehouse with all five batches applied."""
    return Warehouse.clone(open_tables(spark, bookshop_dir), str(tmp_path / "shop"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = dict.fromkeys(awkward_tables.generate_tables(seed=1), [])
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty_tables)
