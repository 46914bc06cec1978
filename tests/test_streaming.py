"""Test that streaming output is independent of micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import random

import pytest

from starloom import Warehouse
from starloom.jobs import streams, streams_sql
from starloom.model.orders import CHANGE_FEED, DIM_PRODUCT, FACT_ORDER, ORDER_ENTRIES
from starloom.model.specs import CHANGE_AUDIT
from starloom.sources.inbox import deliver_batches
from tests import awkward_tables, bookshop
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    create_df,
    settings,
    write_table,
)


def uncommit_last_micro_batch(output_dir):
    """Delete each checkpoint's last commit to simulate a crash before the micro-batch commits."""
    for commits_dir in output_dir.glob("_progress/**/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_entry_validation", ORDER_ENTRIES),
        ("stream_feed_intake", CHANGE_FEED),
        ("stream_net_daily_revenue", CHANGE_FEED),
        ("stream_waiting_orders", CHANGE_FEED),
        ("stream_new_price_alerts", CHANGE_FEED),
        ("stream_audit_activity", CHANGE_AUDIT),
    ],
)
def test_stream_matches_sql_with_unordered_input_restarts_and_replay(
    spark, tmp_path, name, table
):
    tables = awkward_tables.generate_tables(seed=5)
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_table(data_dir, DIM_PRODUCT, tables[DIM_PRODUCT])
    rows = tables[table]
    random.Random(5).shuffle(rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for run_index in range(3):
            if run_index == 2:
                uncommit_last_micro_batch(output_dir)
            write_table(data_dir, table, rows[run_index::3], files=2)
            result_df = getattr(streams, name)(spark, str(data_dir), str(output_dir))
    assert_matches_sql(result_df, str(data_dir), getattr(streams_sql, name.upper()))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_restarted_load_skips_replayed_and_redelivered_batches(spark, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    warehouse_dir = tmp_path / "warehouse"
    feed_df = create_df(
        spark, CHANGE_FEED, bookshop.build_change_feed(bookshop.BATCHES)
    )
    deliver_batches(feed_df.filter("batch_id <= 2"), inbox_dir, CHANGE_FEED)
    streams.stream_inbox_deliveries(spark, inbox_dir, str(warehouse_dir))
    uncommit_last_micro_batch(warehouse_dir)

    # Reloading batch 1 would revert batch 2's update to order 1.
    deliver_batches(feed_df.filter("batch_id <> 2"), inbox_dir, CHANGE_FEED)
    products_df = streams.stream_inbox_deliveries(spark, inbox_dir, str(warehouse_dir))

    warehouse = Warehouse.open(spark, str(warehouse_dir))
    expected = dict(bookshop.EXPECTED)
    expected_audit = [(seq, *rest) for seq, _, *rest in expected.pop(CHANGE_AUDIT)]
    bookshop.assert_tables_equal(warehouse, expected)
    assert to_multiset(warehouse.read(CHANGE_AUDIT).drop("audit_time")) == to_multiset(
        expected_audit
    )
    counts_df = products_df.select("product_key", "logged_inserts", "logged_overwrites")
    assert to_multiset(counts_df) == to_multiset(
        [(1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 1, 0), (5, 1, 1)]
    )


def test_stream_reloads_after_reset_and_cleans_up_scratch_dirs(
    spark, tmp_path, scratch_folders
):
    inbox_dir = str(tmp_path / "inbox")
    warehouse_dir = str(tmp_path / "warehouse")
    deliver_batches(
        create_df(spark, CHANGE_FEED, bookshop.build_change_feed(bookshop.BATCHES)),
        inbox_dir,
        CHANGE_FEED,
    )
    for _ in range(2):
        Warehouse.create(spark, warehouse_dir)
        streams.stream_inbox_deliveries(spark, inbox_dir, warehouse_dir)
        facts_df = Warehouse.open(spark, warehouse_dir).read(FACT_ORDER)
        assert to_multiset(facts_df) == to_multiset(bookshop.EXPECTED[FACT_ORDER])
    assert not scratch_folders()
