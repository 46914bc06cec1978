"""Tests for batch rollback, order history, strict adoption, erasure and the product bridge."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from starloom import (
    AdoptionRefused,
    ConstraintViolation,
    adopt_strictly,
    load_feed,
    undo_batches,
)
from starloom.jobs import marts, marts_sql
from starloom.model.orders import (
    CHANGE_FEED,
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDER,
    ORDER_STAR,
)
from starloom.model.side_tables import LOADED_BATCHES, fact_history
from starloom.model.specs import CHANGE_AUDIT, MONEY_TYPE
from starloom.operators.allocation import allocate
from starloom.plans.history import account_for_rows, store_fact_history
from starloom.plans.upkeep import erase_members
from starloom.plans.views import star_report_rows
from tests import bookshop
from tests.bookshop import (
    ELM_ADDRESS,
    EXPECTED,
    NOW,
    OAK_ADDRESS,
    OVERWRITE,
    TICK,
    order,
)
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    create_df,
    create_df_from_types,
    collect_tuples,
)


@pytest.fixture
def feed(spark):
    return create_df(spark, CHANGE_FEED, bookshop.build_change_feed(bookshop.BATCHES))


def test_rollback_restores_tables_and_reload_assigns_new_surrogate_keys(new_shop, feed):
    loaded = load_feed(new_shop, feed, now=NOW)
    rolled_back = undo_batches(loaded, feed, 2)
    expected_after_batch_3 = {
        DIM_CUSTOMER: [*EXPECTED[DIM_CUSTOMER][:3], (3, 102, "Name B", *OAK_ADDRESS)],
        DIM_DATE: EXPECTED[DIM_DATE][:4],
        DIM_PRODUCT: EXPECTED[DIM_PRODUCT][:5],
        FACT_ORDER: EXPECTED[FACT_ORDER][:3],
        CHANGE_AUDIT: EXPECTED[CHANGE_AUDIT][:14],
        LOADED_BATCHES: [(batch_id, loaded.version) for batch_id in (1, 2, 3)],
    }
    bookshop.assert_tables_equal(rolled_back, expected_after_batch_3)

    reloaded = load_feed(rolled_back, feed)
    assert to_multiset(star_report_rows(reloaded)) == to_multiset(
        star_report_rows(loaded)
    )
    assert (
        reloaded.read(DIM_CUSTOMER).filter("customer_id = 201").first().customer_key
        == 5
    )
    assert to_multiset(
        reloaded.logged_since(rolled_back).select("batch_id").distinct()
    ) == to_multiset([(4,), (5,)])


def test_rollback_fails_when_overwritten_row_has_no_before_image_in_feed(spark, shop):
    feed_df = create_df(
        spark, CHANGE_FEED, bookshop.build_change_feed({9: [order(1, amount="5")]})
    )
    with pytest.raises(ConstraintViolation, match="no earlier image"):
        undo_batches(load_feed(shop, feed_df), feed_df, 1)


def test_fact_history_tracks_revisions_and_row_outcomes(new_shop, feed):
    warehouse = store_fact_history(load_feed(new_shop, feed, now=NOW), feed)
    history_df = warehouse.read(fact_history(ORDER_STAR))
    periods_df = history_df.filter("order_number = 10").select(
        "revision", "valid_from", "valid_to"
    )
    assert to_multiset(periods_df) == to_multiset(
        [(1, NOW + 3 * TICK, NOW + 4 * TICK), (2, NOW + 4 * TICK, None)]
    )
    latest_df = history_df.filter("valid_to IS NULL").select(FACT_ORDER.columns)
    assert to_multiset(latest_df) == to_multiset(EXPECTED[FACT_ORDER])
    non_current_df = account_for_rows(warehouse, feed).filter("outcome != 'current'")
    expected = [(1000, "superseded", None), (4001, "superseded", None)]
    assert to_multiset(
        non_current_df.select("feed_seq", "outcome", "amount")
    ) == to_multiset(expected)


def test_order_history_matches_sql_on_edge_case_feed(spark, awkward_dir):
    history_df = marts.build_order_history(spark, awkward_dir)
    revisions_df = history_df.drop("valid_from", "valid_to")
    assert_matches_sql(revisions_df, awkward_dir, marts_sql.ORDER_REVISIONS)
    batch_ids, timestamps = zip(
        *sorted(collect_tuples(history_df.select("batch_id", "valid_from").distinct()))
    )
    assert len(set(batch_ids)) == len(batch_ids) and list(timestamps) == sorted(
        set(timestamps)
    )


def test_strict_adoption_copies_valid_star_schema_to_new_root(shop, tmp_path):
    adopted = adopt_strictly(shop, str(tmp_path / "adopted"))
    bookshop.assert_tables_equal(adopted, EXPECTED | {CHANGE_AUDIT: []})
    assert all(path.startswith(adopted.root) for path in adopted.paths(FACT_ORDER))


def test_strict_adoption_rejects_duplicate_version_key_before_writing(
    spark, shop, tmp_path
):
    duplicate_df = create_df(spark, DIM_CUSTOMER, [(9, 101, "Other", *ELM_ADDRESS)])
    with pytest.raises(
        AdoptionRefused, match=": version_key in 2 rows of dim_customer$"
    ):
        adopt_strictly(
            shop.preview(shop.appended(DIM_CUSTOMER, duplicate_df)),
            str(tmp_path / "adopted"),
        )
    assert not (tmp_path / "adopted").exists()


def test_erasure_preserves_orders_logs_only_ids_and_is_idempotent(spark, shop):
    ids_to_erase_df = create_df_from_types(spark, [(102,)], customer_id="bigint")
    load_result = erase_members(shop, CUSTOMER, ids_to_erase_df)
    unknown_member, first_member, _, _, last_member = EXPECTED[DIM_CUSTOMER]
    expected_facts = [
        (n, 2 if key == 3 else key, *rest) for n, key, *rest in EXPECTED[FACT_ORDER]
    ]
    expected_members = [
        unknown_member,
        first_member,
        (2, 102, *[None] * 5),
        last_member,
    ]
    bookshop.assert_tables_equal(
        load_result.after, {DIM_CUSTOMER: expected_members, FACT_ORDER: expected_facts}
    )
    payloads = [f"<OrderNumber>{order_number}</OrderNumber>" for order_number in (3, 4)]
    payloads.append("<CustomerID>102</CustomerID>")
    audit_df = load_result.audit_entries().select("change_type", "row_data")
    assert to_multiset(audit_df) == to_multiset(
        [(OVERWRITE, payload) for payload in payloads]
    )
    assert (
        erase_members(load_result.after, CUSTOMER, ids_to_erase_df).after.tables
        == load_result.after.tables
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_bridge_allocations_sum_to_order_amount(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bridge_df = marts.load_order_product_bridge(spark, data_dir)
    assert_matches_sql(
        bridge_df.drop("allocated_amount"), data_dir, marts_sql.ORDER_PRODUCT_WEIGHTS
    )
    allocated_totals = Counter()
    for row in bridge_df.collect():
        assert (
            abs(row.allocated_amount - Decimal(row.weight) * row.order_amount) <= 0.0002
        )
        allocated_totals[row.order_number, row.order_amount] += row.allocated_amount
    assert all(total == amount for (_, amount), total in allocated_totals.items())


def test_allocation_is_exact_for_extreme_amounts(spark, like_a_cluster):
    amounts = [Decimal("999999999999999.9999"), Decimal("-0.0001"), Decimal(100)]
    rows = [
        (group, n, 0.0, amount)
        for group, amount in enumerate(amounts)
        for n in range(300)
    ]
    column_types = {
        "bill": "bigint",
        "line": "bigint",
        "basis": "double",
        "amount": MONEY_TYPE,
    }
    allocated_df = allocate(
        create_df_from_types(spark, rows, **column_types), *column_types
    )
    assert to_multiset(
        allocated_df.groupBy("bill").sum("allocated_amount")
    ) == to_multiset(list(enumerate(amounts)))
