"""Tests for commits, clones, resets and table maintenance."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from starloom import CommitConflict, TableNotFound, Warehouse, process_stage, stage_rows
from starloom.jobs.checks import quarantine_feed_rows
from starloom.jobs.loads import build_warehouse
from starloom.model.orders import CUSTOMER, DIM_CUSTOMER, FACT_ORDER, ORDER_STAR, STAGE
from starloom.model.side_tables import fact_quarantine, feed_quarantine, removed_members
from starloom.model.specs import CHANGE_AUDIT, Field, plain_table
from starloom.plans.backlog import accepted_feed
from starloom.plans.imports import consolidate_mart, insert_facts
from starloom.plans.upkeep import merge_spelling_variants
from starloom.sources import snapshots
from starloom.sources.snapshots import FILE, Snapshot
from starloom.sources.tables import open_tables
from tests import bookshop
from tests.bookshop import ADD, ELM_ADDRESS, OAK_ADDRESS, OVERWRITE, money, order
from tests.helpers import (
    to_multiset,
    list_files,
    create_df,
    create_df_from_types,
    collect_tuples,
)

NOTES = plain_table("notes", key="id", id="bigint", text="string")


def append_notes(store, *rows):
    return store.commit(
        store.appended(NOTES, create_df(store.spark, NOTES, rows).coalesce(1))
    )


def test_snapshot_isolation_and_time_travel(spark, tmp_path):
    first_snapshot = append_notes(Snapshot.open(spark, str(tmp_path)), (1, "a"))
    pending_edit = first_snapshot.replaced(NOTES, create_df(spark, NOTES, [(2, "b")]))
    assert collect_tuples(Snapshot.open(spark, str(tmp_path)).read(NOTES)) == [(1, "a")]
    first_snapshot.commit(pending_edit)
    assert collect_tuples(Snapshot.open(spark, str(tmp_path)).read(NOTES)) == [(2, "b")]
    assert collect_tuples(
        Snapshot.open(spark, str(tmp_path), version=1).read(NOTES)
    ) == [(1, "a")]
    with pytest.raises(CommitConflict):
        first_snapshot.commit()


def test_open_returns_latest_commit(spark, tmp_path):
    store = Snapshot.open(spark, str(tmp_path))
    for version in range(1, 11):
        store = store.commit(marks={"count": version})
        assert Snapshot.open(spark, str(tmp_path)).marks == {"count": version}


def test_missing_warehouse_version_or_table_raises(spark, shop, tmp_path):
    with pytest.raises(TableNotFound):
        Warehouse.open(spark, str(tmp_path / "nowhere"))
    with pytest.raises(TableNotFound):
        Warehouse.open(spark, shop.root, version=9)
    with pytest.raises(TableNotFound):
        shop.read(NOTES)


def test_upsert_rewrites_only_files_with_changed_rows(spark, tmp_path):
    store = Snapshot.open(spark, str(tmp_path / "a b%20+é"))
    store = append_notes(append_notes(store, (1, "a"), (2, "b")), (3, "c"))
    updates_df = (
        store.read(NOTES, with_file=True)
        .filter("id = 1")
        .withColumn("text", F.lit("z"))
    )
    after = store.commit(store.upserted(NOTES, updates_df))

    def get_unchanged_row_file(snapshot):
        return snapshot.read(NOTES, with_file=True).filter("id = 3").first()[FILE]

    assert to_multiset(after.read(NOTES)) == to_multiset([(1, "z"), (2, "b"), (3, "c")])
    assert get_unchanged_row_file(after) == get_unchanged_row_file(store)


def test_copied_directory_is_self_contained(spark, tmp_path):
    append_notes(Snapshot.open(spark, str(tmp_path / "here")), (1, "a"))
    copy = Snapshot.open(
        spark, str(shutil.copytree(tmp_path / "here", tmp_path / "there"))
    )
    assert all(path.startswith(copy.root) for path in copy.paths(NOTES))
    assert collect_tuples(copy.read(NOTES)) == [(1, "a")]


def test_loading_into_clone_does_not_modify_source(spark, shop, bookshop_dir):
    before = {path: path.read_bytes() for path in list_files(bookshop_dir)}
    process_stage(
        stage_rows(
            shop, create_df(spark, STAGE, [order(1, (101, "Other", *ELM_ADDRESS))])
        )
    )
    assert {path: path.read_bytes() for path in list_files(bookshop_dir)} == before


def test_reset_truncates_only_star_schema_tables(spark, shop):
    append_notes(shop, (1, "a"))
    for _ in range(2):
        warehouse = Warehouse.create(spark, shop.root)
        seed_rows = {
            dim.table: bookshop.EXPECTED[dim.table][:1] for dim in ORDER_STAR.dimensions
        }
        bookshop.assert_tables_equal(
            warehouse, {table: seed_rows.get(table, []) for table in ORDER_STAR.tables}
        )
        assert warehouse.last_key(DIM_CUSTOMER) == warehouse.last_key(CHANGE_AUDIT) == 0
        assert collect_tuples(warehouse.read(NOTES)) == [(1, "a")]


def test_clone_preserves_rows_and_partition_columns(spark, bookshop_dir, tmp_path):
    source = open_tables(spark, bookshop_dir)
    partitioned_path = str(tmp_path / "parted")
    source.read(FACT_ORDER).write.partitionBy("date_key").parquet(partitioned_path)
    clone = Warehouse.clone(
        source.preview({FACT_ORDER.name: [partitioned_path]}), str(tmp_path / "clone")
    )
    raw_files_df = spark.read.parquet(*clone.read(FACT_ORDER).inputFiles())
    assert to_multiset(raw_files_df) == to_multiset(bookshop.EXPECTED[FACT_ORDER])


def test_small_writes_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "_SMALL_WRITES", 3)
    notes_with_author = NOTES.extended(Field("author", "string"))
    store = Snapshot.open(spark, str(tmp_path))
    store = store.commit(
        store.appended(
            notes_with_author, create_df(spark, notes_with_author, [(0, "a", "me")])
        )
    )
    for key in range(1, 9):
        df = create_df(spark, NOTES, [(key, "a")]).withColumn(
            FILE, F.lit(None).cast("string")
        )
        store = store.commit((store.upserted if key > 4 else store.appended)(NOTES, df))
        assert len(store.paths(NOTES)) <= 3
    assert to_multiset(store.read(notes_with_author)) == to_multiset(
        [(0, "a", "me"), *((k, "a", None) for k in range(1, 9))]
    )


def test_empty_append_leaves_no_files(spark, tmp_path):
    store = append_notes(Snapshot.open(spark, str(tmp_path)))
    assert store.paths(NOTES) == [] and not list_files(tmp_path / NOTES.name)


def test_build_warehouse_is_idempotent(spark, small_dir, tmp_path):
    def run_build():
        report = collect_tuples(build_warehouse(spark, small_dir, str(tmp_path)))
        warehouse = Warehouse.open(spark, str(tmp_path))
        tables = (*ORDER_STAR.tables, feed_quarantine(ORDER_STAR))
        return report, {
            table: to_multiset(warehouse.read(table).drop("audit_time"))
            for table in tables
        }

    report, tables = run_build()
    assert run_build() == (report, tables)
    assert tables[feed_quarantine(ORDER_STAR)] and not tables[STAGE]
    sort_keys = [(time is not None, time) for _, _, time, *_ in report]
    assert sort_keys == sorted(sort_keys) and sort_keys[0] == (False, None)


def test_quarantine_feed_rows_is_idempotent(spark, small_dir, tmp_path):
    def run_quarantine():
        rejected_rows = to_multiset(
            quarantine_feed_rows(spark, small_dir, str(tmp_path))
        )
        return rejected_rows, to_multiset(
            Snapshot.open(spark, str(tmp_path)).read(accepted_feed(ORDER_STAR))
        )

    assert run_quarantine() == run_quarantine()


def test_merge_spelling_variants_preserves_orders_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    before = Warehouse.clone(open_tables(spark, awkward_dir), str(tmp_path))
    load = merge_spelling_variants(before, CUSTOMER)
    removed = load.after.read(removed_members(CUSTOMER)).collect()
    surviving_keys = {row.removed_key: row.surviving_key for row in removed}

    members = [
        row
        for row in collect_tuples(before.read(DIM_CUSTOMER))
        if row[0] not in surviving_keys
    ]
    facts = [
        (n, surviving_keys.get(key, key), *rest)
        for n, key, *rest in collect_tuples(before.read(FACT_ORDER))
    ]
    bookshop.assert_tables_equal(load.after, {DIM_CUSTOMER: members, FACT_ORDER: facts})
    change_types = [entry.change_type for entry in load.audit_entries().collect()]
    assert change_types and change_types == [OVERWRITE] * sum(
        row.moved_facts for row in removed
    )
    after_rerun = merge_spelling_variants(load.after, CUSTOMER).after
    assert after_rerun.read(removed_members(CUSTOMER)).count() == len(removed)


def test_insert_facts_applies_defaults_and_records_rejection_reasons(spark, shop):
    rows = [(20, None, 1.0), (20, 0, 1.0), (1, 1, 1.0), (21, 99, 1.0), (22, 1, None)]
    rows += [(23, 1, 1.0), (23, 1, 2.0), (None, 1, 1.0)]
    facts_df = create_df_from_types(
        spark, rows, order_number="bigint", customer_key="bigint", amount="double"
    )
    load = insert_facts(shop, facts_df)
    stored_df = load.after.read(FACT_ORDER)
    assert to_multiset(stored_df) == to_multiset(
        [*bookshop.EXPECTED[FACT_ORDER], (20, 0, 0, None, 0, 1, None)]
    )
    assert collect_tuples(load.audit_entries().select("change_type", "row_data")) == [
        (ADD, "<OrderNumber>20</OrderNumber>")
    ]
    rejected_df = load.after.read(fact_quarantine(ORDER_STAR)).select(
        "order_number", "reason"
    )
    assert dict(collect_tuples(rejected_df)) == {
        1: "already_loaded",
        21: "unknown_customer_key",
        22: "missing_amount",
        23: "conflicting_rows",
        None: "missing_order_number",
    }


def test_consolidate_mart_inserts_members_with_min_attributes_without_overwriting(
    spark, shop
):
    customers = [
        (7, 101, "Renamed", *ELM_ADDRESS),
        (8, 600, "Z", *OAK_ADDRESS),
        (9, 600, "M", *OAK_ADDRESS),
    ]
    facts = [(20, 7, 1, None, None, None), (21, 8, 1, None, None, money("2")), (1, 8)]
    empty_products_df = create_df(spark, ORDER_STAR.dimensions[2].table, [])
    load = consolidate_mart(
        shop,
        create_df(spark, FACT_ORDER, facts),
        create_df(spark, DIM_CUSTOMER, customers),
        empty_products_df,
    )
    expected_inserts = {
        DIM_CUSTOMER: [(5, 600, "M", *OAK_ADDRESS)],
        FACT_ORDER: [(20, 1, 0, None, 0, 0, None), (21, 5, 0, None, 0, 2, None)],
    }
    bookshop.assert_tables_equal(
        load.after,
        {t: bookshop.EXPECTED[t] + expected_inserts[t] for t in expected_inserts},
    )
    assert load.audit_entries().count() == 3
    assert (
        load.after.read(fact_quarantine(ORDER_STAR)).first().reason == "already_loaded"
    )
