"""Tests that incremental refreshes of summaries and exports match a full rebuild."""

from __future__ import annotations

from posixpath import basename

import pytest

from starloom import CommitConflict, Warehouse, process_stage, stage_rows
from starloom.model.orders import STAGE
from starloom.model.specs import CHANGE_AUDIT
from starloom.plans import followers
from starloom.plans.followers import EXPORT_CHANGES, MONTHLY_REVENUE, STAR_EXPORT
from starloom.sources.snapshots import Snapshot
from starloom.sources.tables import open_tables
from tests.bookshop import order
from tests.helpers import to_multiset, create_df

FOLLOWERS = [
    (followers.summarize_revenue, followers.refresh_revenue, MONTHLY_REVENUE),
    (followers.export_star, followers.refresh_export, STAR_EXPORT),
]


@pytest.fixture(scope="module")
def load(spark, awkward_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    return process_stage(Warehouse.clone(open_tables(spark, awkward_dir), root))


@pytest.mark.parametrize(("build", "refresh", "table"), FOLLOWERS)
def test_incremental_refresh_matches_full_rebuild(
    spark, load, new_shop, tmp_path, build, refresh, table
):
    def build_snapshot(name, warehouse):
        return build(Snapshot.open(spark, str(tmp_path / name)), warehouse)

    expected = to_multiset(build_snapshot("rebuilt", load.after).read(table))
    refreshed = refresh(build_snapshot("in step", load.before), load)
    assert to_multiset(refreshed.read(table)) == expected
    assert refresh(refreshed, load) is refreshed
    assert (
        to_multiset(refresh(build_snapshot("behind", new_shop), load).read(table))
        == expected
    )


def test_audit_entries_are_published_exactly_once_after_commit_conflict(
    spark, load, tmp_path
):
    stale_snapshot = Snapshot.open(spark, str(tmp_path))
    current_snapshot = followers.publish_audit(stale_snapshot, load.before)
    with pytest.raises(CommitConflict):
        followers.publish_audit(stale_snapshot, load.after)
    followers.publish_audit(current_snapshot, load.after)
    published_df = spark.read.parquet(str(tmp_path / "change_audit.parquet"))
    assert to_multiset(published_df) == to_multiset(load.after.read(CHANGE_AUDIT))


def test_export_refresh_keeps_unchanged_partitions_and_drops_empty_ones(
    spark, shop, tmp_path
):
    before = followers.export_star(Snapshot.open(spark, str(tmp_path / "export")), shop)
    rows = [order(3), order(30, time="2014-02-28 10:00")]
    load_result = process_stage(stage_rows(shop, create_df(spark, STAGE, rows)))
    after = followers.refresh_export(before, load_result)

    old_paths, new_paths = (
        {
            basename(path).removeprefix("order_month="): path
            for path in snapshot.paths(STAR_EXPORT)
        }
        for snapshot in (before, after)
    )
    assert sorted(old_paths) == ["2013-01", "2014-01", "2014-02"]
    assert sorted(new_paths) == ["2013-01", "2014-02", "undated"]
    assert (
        new_paths["2013-01"] == old_paths["2013-01"]
        and new_paths["2014-02"] != old_paths["2014-02"]
    )
    changes_df = after.read(EXPORT_CHANGES).select("order_number", "outcome")
    assert to_multiset(changes_df) == to_multiset([(3, "restated"), (30, "added")])
