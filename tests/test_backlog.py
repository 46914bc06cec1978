"""Tests that a backlog load matches loading its batches sequentially, regardless of commit boundaries."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from starloom import (
    CommitConflict,
    ConstraintViolation,
    Warehouse,
    load_feed,
    process_stage,
)
from starloom.model.orders import (
    CHANGE_FEED,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    ORDER_STAR,
    STAGE,
)
from starloom.model.side_tables import LOADED_BATCHES, feed_quarantine
from starloom.model.specs import CHANGE_AUDIT
from starloom.plans.backlog import accepted_feed, screen_feed
from starloom.plans.staging import stage_rows
from starloom.sources.snapshots import Snapshot
from tests import awkward_tables, bookshop
from tests.bookshop import ADD, NOW, OVERWRITE, order
from tests.helpers import to_multiset, list_files, create_df, collect_tuples


class ReferenceWarehouse:
    """Pure-Python reference implementation of the load that applies batches sequentially."""

    def __init__(self):
        self.members = {"Customer": {}, "Date": {}, "Product": {}}
        self.facts = {}
        self.log = []
        self.times = []
        self.accepted = set()

    def load_feed(self, feed_rows):
        batches = defaultdict(dict)
        for row in sorted(feed_rows, key=lambda row: row["feed_seq"]):
            texts_and_widths = (
                (row[field.name] or "", field.width)
                for field in STAGE.fields
                if field.width
            )
            if row["order_number"] is not None and all(
                len(text.rstrip(" ")) <= width for text, width in texts_and_widths
            ):
                batches[row["batch_id"]].setdefault(row["order_number"], row)
        for batch_index, (_, rows) in enumerate(sorted(batches.items())):
            self.accepted |= {row["feed_seq"] for row in rows.values()}
            self.load([rows[order_number] for order_number in sorted(rows)])
            self.times += [NOW + batch_index * bookshop.TICK] * (
                len(self.log) - len(self.times)
            )
        return self

    def load(self, rows):
        def select_columns(*names):
            return [tuple(row[name] for name in names) for row in rows]

        half_minute = timedelta(seconds=30)
        order_times = (row["order_datetime_utc"] for row in rows)
        rounded_times = [
            t and (t + half_minute).replace(second=0, microsecond=0)
            for t in order_times
        ]
        customer_keys = self.merge(
            "Customer",
            select_columns(
                "customer_id", "customer_address_line1", "customer_postal_code"
            ),
            select_columns(
                "customer_full_name", "customer_city", "customer_state_province"
            ),
        )
        date_keys = self.merge(
            "Date",
            [(time and time.date(),) for time in rounded_times],
            select_columns(),
        )
        product_keys = self.merge(
            "Product",
            select_columns("product_id", "product_price"),
            select_columns("product_description"),
        )
        for row, *keys_and_time in zip(
            rows, customer_keys, date_keys, rounded_times, product_keys
        ):
            order_number = row["order_number"]
            fact = (*keys_and_time, row["order_amount"] or 0)
            if self.facts.get(order_number) != fact:
                change_type = OVERWRITE if order_number in self.facts else ADD
                self.log.append(
                    (
                        change_type,
                        "FactOrder",
                        None,
                        f"<OrderNumber>{order_number}</OrderNumber>",
                    )
                )
                self.facts[order_number] = fact

    def merge(self, dimension_name, version_keys, attributes):
        members = self.members[dimension_name]
        incoming = defaultdict(list)
        audit_entries = []
        tag = dimension_name if dimension_name == "Date" else f"{dimension_name}ID"
        for version_key, values in zip(version_keys, attributes):
            if version_key[0] is not None:
                incoming[version_key].append(values)
        for version_key in sorted(
            incoming, key=lambda parts: [(p is not None, p) for p in parts]
        ):
            columns = zip(*incoming[version_key])
            min_values = [
                min((v for v in column if v is not None), default=None)
                for column in columns
            ]
            surrogate_key, stored_values = members.get(
                version_key, (len(members) + 1, None)
            )
            if stored_values != min_values:
                change_type = ADD if stored_values is None else OVERWRITE
                audit_entries.append(
                    (
                        change_type,
                        f"Dim{dimension_name}",
                        surrogate_key,
                        f"<{tag}>{version_key[0]}</{tag}>",
                    )
                )
                members[version_key] = surrogate_key, min_values
        self.log += sorted(audit_entries, key=lambda entry: entry[2])
        return [members.get(version_key, (0,))[0] for version_key in version_keys]

    def tables(self):
        customers = self.members["Customer"].items()
        products = self.members["Product"].items()
        return {
            DIM_CUSTOMER: [(0, *bookshop.NULL_CUSTOMER)]
            + [
                (key, version[0], attrs[0], version[1], attrs[1], version[2], attrs[2])
                for version, (key, attrs) in customers
            ],
            DIM_PRODUCT: [(0, *bookshop.NULL_PRODUCT)]
            + [
                (key, version[0], attrs[0], version[1])
                for version, (key, attrs) in products
            ],
            FACT_ORDER: [
                (order_number, *fact, None) for order_number, fact in self.facts.items()
            ],
            CHANGE_AUDIT: [
                (i + 1, self.times[i], *entry) for i, entry in enumerate(self.log)
            ],
        }


class SimulatedCrash(Exception):
    pass


def crash(_draft):
    raise SimulatedCrash


@pytest.mark.parametrize("batches_per_commit", [2, 100])
def test_random_feed_matches_reference_implementation(
    spark, new_shop, like_a_cluster, batches_per_commit
):
    rows = awkward_tables.generate_tables(seed=batches_per_commit)[CHANGE_FEED]
    feed_df = create_df(spark, CHANGE_FEED, rows)
    loaded = load_feed(
        new_shop, feed_df, batches_per_commit=batches_per_commit, now=NOW
    )
    expected = ReferenceWarehouse().load_feed(rows)
    bookshop.assert_tables_equal(loaded, expected.tables())
    rejected_seqs = {row["feed_seq"] for row in rows} - expected.accepted
    quarantined_df = loaded.read(feed_quarantine(ORDER_STAR)).select("feed_seq")
    assert to_multiset(quarantined_df) == to_multiset(
        [(feed_seq,) for feed_seq in rejected_seqs]
    )


def test_resumed_load_matches_uninterrupted_load(spark, new_shop):
    feed_df = create_df(
        spark, CHANGE_FEED, bookshop.build_change_feed(bookshop.BATCHES)
    )

    def crash_in_second_commit(draft):
        if draft.version > new_shop.version:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        load_feed(
            new_shop,
            feed_df,
            batches_per_commit=3,
            now=NOW,
            gate=crash_in_second_commit,
        )
    interrupted = Warehouse.open(spark, new_shop.root)
    assert to_multiset(
        interrupted.read(LOADED_BATCHES).select("batch_id")
    ) == to_multiset([(1,), (2,), (3,)])

    resumed = load_feed(interrupted, feed_df, now=NOW)
    bookshop.assert_tables_equal(resumed)
    assert load_feed(resumed, feed_df, gate=crash) is resumed


def test_late_arriving_batch_is_upserted_over_existing_rows(spark, new_shop):
    batches = {5: [order(1, amount="5")]}
    loaded = load_feed(
        new_shop, create_df(spark, CHANGE_FEED, bookshop.build_change_feed(batches))
    )
    batches[4] = [order(1, amount="4"), order(2, amount="4")]
    loaded = load_feed(
        loaded, create_df(spark, CHANGE_FEED, bookshop.build_change_feed(batches))
    )
    assert to_multiset(
        loaded.read(FACT_ORDER).select("order_number", "amount")
    ) == to_multiset([(1, 4), (2, 4)])


def test_late_rows_for_closed_batch_are_quarantined_once_and_redelivery_is_skipped(
    spark, new_shop
):
    feed_df = create_df(
        spark, CHANGE_FEED, awkward_tables.generate_tables(seed=4)[CHANGE_FEED]
    )
    partially_loaded = load_feed(new_shop, feed_df.filter("feed_seq % 2 = 0"))
    reloaded = load_feed(partially_loaded, feed_df)
    assert all(
        reloaded.paths(table) == partially_loaded.paths(table)
        for table in ORDER_STAR.tables
    )
    quarantined_df = reloaded.read(feed_quarantine(ORDER_STAR)).filter(
        "reason = 'batch_closed'"
    )
    assert to_multiset(quarantined_df.select(feed_df.columns)) == to_multiset(
        feed_df.filter("feed_seq % 2 = 1").distinct()
    )
    assert load_feed(reloaded, feed_df) is reloaded


def test_null_batch_id_fails_the_load(spark, new_shop):
    with pytest.raises(ConstraintViolation, match="batch_id"):
        load_feed(
            new_shop, create_df(spark, CHANGE_FEED, [{"feed_seq": 1, **order(1)}])
        )


def test_rejects_mismatched_feed_types_instead_of_casting(spark, shop):
    feed_df = create_df(
        spark, CHANGE_FEED, bookshop.build_change_feed(bookshop.BATCHES)
    )
    with pytest.raises(ConstraintViolation, match="order_number bigint"):
        load_feed(
            shop,
            feed_df.withColumn("order_number", feed_df.order_number.cast("string")),
        )


def test_failed_load_commits_nothing_and_preserves_staged_rows(spark, shop):
    row = order(30, (900, "Name F", *bookshop.OAK_ADDRESS))
    staged = stage_rows(shop, create_df(spark, STAGE, [row]))
    with pytest.raises(SimulatedCrash):
        process_stage(staged, gate=crash)
    reopened = Warehouse.open(spark, shop.root)
    bookshop.assert_tables_equal(
        reopened, bookshop.EXPECTED | {STAGE: [tuple(row.values())]}
    )

    retry_result = process_stage(reopened)
    assert retry_result.after.read(STAGE).isEmpty()
    assert to_multiset(
        retry_result.audit_entries().select("audit_seq", "row_key")
    ) == to_multiset([(23, 5), (24, None)])


@pytest.mark.parametrize("numbers", [[30, 30], [30, None]])
def test_rejects_duplicate_or_null_staged_keys_before_writing(
    spark, shop, tmp_path, numbers
):
    corrupt_warehouse = shop.commit(
        shop.replaced(STAGE, create_df(spark, STAGE, list(map(order, numbers))))
    )
    files_before = list_files(tmp_path)
    with pytest.raises(ConstraintViolation, match="order_number"):
        process_stage(corrupt_warehouse)
    assert list_files(tmp_path) == files_before


def test_load_does_not_overwrite_concurrently_staged_rows(spark, shop):
    def stage_concurrently(_draft):
        stage_rows(shop, create_df(spark, STAGE, [order(30)]))

    with pytest.raises(CommitConflict):
        process_stage(shop, gate=stage_concurrently)
    assert collect_tuples(
        Warehouse.open(spark, shop.root).read(STAGE).select("order_number")
    ) == [(30,)]


def test_screening_writes_each_accepted_row_once_partitioned_by_batch(spark, tmp_path):
    rows = awkward_tables.generate_tables(seed=3)[CHANGE_FEED]
    snapshot = Snapshot.open(spark, str(tmp_path))
    screened = screen_feed(snapshot, create_df(spark, CHANGE_FEED, rows), ORDER_STAR)
    table = accepted_feed(ORDER_STAR)
    accepted_seqs = ReferenceWarehouse().load_feed(rows).accepted
    assert to_multiset(screened.read(table).select("feed_seq")) == to_multiset(
        [(seq,) for seq in accepted_seqs]
    )
    partition_dirs = sorted(path.rpartition("/")[2] for path in screened.paths(table))
    assert partition_dirs == sorted(
        f"batch={batch_id}" for batch_id in awkward_tables.BATCH_IDS
    )
