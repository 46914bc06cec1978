"""Tests for the warehouse load rules, using change sets small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from xml.etree import ElementTree

import pytest

from starloom import (
    ConstraintViolation,
    Dimension,
    Fact,
    Star,
    Warehouse,
    load_feed,
    process_stage,
    stage_entries,
    stage_rows,
)
from starloom.jobs.merges import PLACE, audit_change_set
from starloom.jobs.reports import audit_report, star_report
from starloom.jobs.steps_sql import AUDIT_SEQUENCE
from starloom.jobs.timelines import customer_version_periods
from starloom.model.orders import (
    CHANGE_FEED,
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    ORDER_ENTRIES,
    ORDER_STAR,
    STAGE,
)
from starloom.model.side_tables import entry_quarantine
from starloom.model.specs import CHANGE_AUDIT, plain_table
from starloom.plans.staging import staged_entries
from starloom.plans.views import join_order_dimensions
from starloom.sources.tables import open_tables, read_table
from tests import bookshop
from tests.bookshop import (
    ADD,
    ELM_ADDRESS,
    NOW,
    OAK_ADDRESS,
    OVERWRITE,
    at,
    money,
    order,
)
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    create_df,
    create_df_from_types,
    collect_tuples,
)


def load(warehouse, *rows):
    staged = stage_rows(
        warehouse, create_df(warehouse.spark, warehouse.star.stage, rows)
    )
    return process_stage(staged, now=NOW)


def test_loads_change_sets_sequentially(new_shop):
    warehouse = new_shop
    for rows in bookshop.BATCHES.values():
        warehouse = load(warehouse, *rows).after
    bookshop.assert_tables_equal(Warehouse.open(new_shop.spark, new_shop.root))


def test_loads_change_sets_in_single_commit(spark, new_shop):
    feed_df = create_df(
        spark, CHANGE_FEED, bookshop.build_change_feed(bookshop.BATCHES)
    )
    loaded = load_feed(new_shop, feed_df, now=NOW)
    assert loaded.version == new_shop.version + 1
    bookshop.assert_tables_equal(loaded)
    expired_version = (
        customer_version_periods(spark, loaded.root).filter("customer_key = 2").first()
    )
    assert (expired_version.valid_from, expired_version.valid_to) == (
        NOW,
        NOW + 2 * bookshop.TICK,
    )


def test_report_rows_are_sorted(spark, shop, like_a_cluster):
    rows = collect_tuples(star_report(spark, shop.root))
    assert [(row[3], row[-1]) for row in rows] == [
        (2, 1),
        (1, 2),
        (3, 3),
        (4, 4),
        (10, 5),
    ]
    assert rows[2] == (
        *(2014, "January", at("2014-01-01 01:02"), 3, money("21.60")),
        *(
            "Name C",
            "2 Oak St",
            "Brill",
            "BB",
            "22222",
            302,
            "Book Q",
            money("19.95"),
            3,
        ),
    )
    expected_audit = sorted(
        bookshop.EXPECTED[CHANGE_AUDIT], key=lambda entry: (entry[3], entry[0])
    )
    assert [
        row[:-1] for row in collect_tuples(audit_report(spark, shop.root))
    ] == expected_audit


@pytest.fixture(scope="module")
def edge(spark, bookshop_dir, tmp_path_factory):
    """Load an additional bookshop change set in which each row exercises a load rule."""
    warehouse = Warehouse.clone(
        open_tables(spark, bookshop_dir), str(tmp_path_factory.mktemp("w"))
    )
    return load(
        warehouse,
        order(1),
        order(20, (101, "Name A", "1 Elm St", "Alton", "11111", "ZZ")),
        order(21, (101, "Name A", "1 Elm St", "Alton", "99999", "AA")),
        order(22, (102, "Name E", *ELM_ADDRESS), product=(302, "Book Q", "30")),
        order(23, (201, None, *ELM_ADDRESS), product=(302, "Book Q", "25")),
        order(24, (500, "A", "9 Fir St", "Z", None, None), "2014-12-31 23:59:29"),
        order(25, (500, "B", "9 Fir St", "Y", None, None), "2014-12-31 23:59:30"),
        order(26, (0, "Zero", *ELM_ADDRESS), "2000-04-02 02:30:10"),
        order(27, (102, "Name C", "2 Oak St ", *OAK_ADDRESS[1:])),
        order(28, (None, "No Id", *ELM_ADDRESS), product=(None, "No Id", "1")),
    )


def members(load_result, table, condition):
    return collect_tuples(
        load_result.after.read(table).filter(condition).orderBy(table.key)
    )


def fact(load_result, order_number):
    facts_df = join_order_dimensions(load_result.after, *ORDER_STAR.dimensions)
    (row,) = facts_df.filter(f"order_number = {order_number}").collect()
    return row


def test_state_only_change_overwrites_existing_version(edge):
    assert (fact(edge, 20).customer_key, fact(edge, 20).state_province) == (1, "ZZ")


def test_postal_code_only_change_inserts_new_version(edge):
    assert (fact(edge, 21).customer_key, fact(edge, 21).postal_code) == (6, "99999")


def test_previous_address_reuses_and_updates_only_matching_version(edge):
    assert members(edge, DIM_CUSTOMER, "customer_key IN (2, 3)") == [
        (2, 102, "Name E", *ELM_ADDRESS),
        (3, 102, "Name C", *OAK_ADDRESS),
    ]


def test_new_versions_get_surrogate_keys_in_attribute_value_order(edge):
    assert members(edge, DIM_PRODUCT, "product_key > 5") == [
        (6, 302, "Book Q", money("25")),
        (7, 302, "Book Q", money("30")),
    ]


def test_null_overwrites_existing_value(edge):
    assert members(edge, DIM_CUSTOMER, "customer_key = 4") == [
        (4, 201, None, *ELM_ADDRESS)
    ]


def test_order_resent_with_nulls_references_unknown_members(edge):
    assert members(edge, FACT_ORDER, "order_number = 1") == [
        (1, 0, 0, None, 0, 0, None)
    ]


def test_conflicting_rows_resolve_to_minimum_of_each_column(edge):
    assert members(edge, DIM_CUSTOMER, "customer_id = 500") == [
        (8, 500, "A", "9 Fir St", "Y", None, None)
    ]


def test_timestamps_are_rounded_before_deriving_date(edge):
    assert fact(edge, 24).calendar_date == date(2014, 12, 31)
    assert fact(edge, 25).calendar_date == date(2015, 1, 1)
    assert fact(edge, 26).datetime_utc == at("2000-04-02 02:30")


def test_zero_is_valid_natural_key_and_trailing_spaces_are_significant(edge):
    assert (fact(edge, 26).customer_key, fact(edge, 27).customer_key) == (5, 7)


def test_null_natural_key_does_not_create_dimension_member(edge):
    assert (fact(edge, 28).customer_key, fact(edge, 28).product_key) == (0, 0)
    assert members(edge, DIM_CUSTOMER, "customer_id IS NULL") == [
        (0, *bookshop.NULL_CUSTOMER)
    ]


def test_null_price_inserts_new_version_and_reload_is_idempotent(shop):
    row = order(30, product=(301, "Book P", None))
    first_load = load(shop, row)
    assert to_multiset(
        first_load.audit_entries().select("change_type", "table_name")
    ) == to_multiset([(ADD, "DimProduct"), (ADD, "FactOrder")])
    second_load = load(first_load.after, row)
    assert (second_load.after.tables, second_load.after.marks) == (
        first_load.after.tables,
        first_load.after.marks,
    )


def test_empty_staging_table_leaves_tables_unchanged(shop):
    bookshop.assert_tables_equal(process_stage(shop).after)


def test_case_insensitive_dimension_ignores_case_in_merge_and_lookup(shop):
    customer_dim, *other_dims = ORDER_STAR.dimensions
    star = replace(
        ORDER_STAR, dimensions=(replace(customer_dim, ignore_case=True), *other_dims)
    )
    case_variant_row = order(30, (101, "NAME A ", "1 ELM ST  ", "ALTON", "11111", "aa"))
    load_result = load(replace(shop, star=star), case_variant_row)
    assert load_result.changes(CUSTOMER).isEmpty()
    assert fact(load_result, 30).customer_key == 1


@pytest.mark.parametrize(
    "rows",
    [
        [order(None)],
        [order(30), order(30, amount="1")],
        [order(30, (1, "Name", "x" * 33, None, None, None))],
    ],
)
def test_staging_is_atomic_on_constraint_violation(spark, shop, rows):
    with pytest.raises(ConstraintViolation):
        stage_rows(shop, create_df(spark, STAGE, [order(31), *rows]))
    assert Warehouse.open(spark, shop.root).version == shop.version


def test_multiple_appends_form_one_change_set(spark, shop):
    raw_df = create_df_from_types(
        spark,
        [(" 30", "01-02-2013 01:02:30", 10.77005)],
        order_number="string",
        order_datetime_utc="string",
        order_amount="double",
    )
    staged = stage_rows(stage_rows(shop, raw_df), create_df(spark, STAGE, [order(31)]))
    expected = [order(30, time="2013-01-02 01:03", amount="10.7701"), order(31)]
    assert to_multiset(staged.read(STAGE)) == to_multiset(
        [tuple(row.values()) for row in expected]
    )
    with pytest.raises(ConstraintViolation, match="repeat"):
        stage_rows(staged, raw_df)
    with pytest.raises(ConstraintViolation, match="order_number: not_integer"):
        stage_rows(
            staged, create_df_from_types(spark, [("3.5",)], order_number="string")
        )


def test_each_entry_is_either_staged_or_quarantined_unchanged(
    spark, new_shop, awkward_dir
):
    entries_df = read_table(spark, awkward_dir, ORDER_ENTRIES)
    staged = stage_entries(new_shop, entries_df)
    staged_ids = {
        row.entry_id for row in staged.read(staged_entries(ORDER_STAR)).collect()
    }
    quarantined_df = staged.read(entry_quarantine(ORDER_STAR))
    unstaged_rows = [
        row for row in collect_tuples(entries_df) if row[0] not in staged_ids
    ]
    assert staged_ids and to_multiset(quarantined_df.drop("reason")) == to_multiset(
        unstaged_rows
    )
    reasons = {row.reason for row in quarantined_df.collect()}
    assert {
        "duplicate_order",
        "order_number: missing",
        "order_amount: not_money",
    } <= reasons


def test_audit_entries_continue_sequence_and_record_load_timestamp(spark, awkward_dir):
    audit_df = audit_change_set(spark, awkward_dir)
    assert_matches_sql(audit_df.drop("audit_time"), awkward_dir, AUDIT_SEQUENCE)
    ((logged_at,),) = collect_tuples(audit_df.select("audit_time").distinct())
    age = datetime.now(timezone.utc) - logged_at.replace(tzinfo=timezone.utc)
    assert timedelta(0) <= age < timedelta(minutes=10)


def test_audit_payloads_are_well_formed_xml_for_any_string_id(spark, tmp_path):
    postal_codes = ["<a>&amp;", "]]>", "a\r\nb", "", "😀", "\x01"]
    warehouse = Warehouse.create(spark, str(tmp_path), Star(STAGE, (PLACE,)))
    rows = [
        {"order_number": n, "customer_postal_code": code}
        for n, code in enumerate(postal_codes)
    ]
    entries = load(warehouse, *rows).audit_entries().collect()
    elements = [ElementTree.fromstring(entry.row_data) for entry in entries]
    assert {element.tag for element in elements} == {"PostalCode"}
    assert {element.text or "" for element in elements} == {
        *postal_codes[:-1],
        "\N{REPLACEMENT CHARACTER}",
    }


def test_custom_star_schema_loads_from_definition_alone(spark, tmp_path):
    staging_table = plain_table(
        "trips_in", "trip", trip="string", van="string", depot="string", km="int"
    )
    van_dim = Dimension.from_stage(
        staging_table,
        "van",
        natural_id={"plate": "van"},
        overwrite_columns={"depot": "depot"},
    )
    trip_fact = Fact(
        table=plain_table(
            "fact_trip", "trip", trip="string", van_key="bigint", metres="bigint"
        ),
        measures={"metres": "km * 1000"},
        audit_name="FactTrip",
        audit_tag="Trip",
    )
    warehouse = Warehouse.create(
        spark, str(tmp_path), Star(staging_table, (van_dim,), trip_fact)
    )
    first_load = load(warehouse, ("a&b", "V1", "North", 2), ("c", None, None, 3))
    second_load = load(first_load.after, ("a&b", "V1", "South", 5))
    assert to_multiset(second_load.after.read(van_dim.table)) == to_multiset(
        [(0, None, None), (1, "V1", "South")]
    )
    assert to_multiset(second_load.after.read(trip_fact.table)) == to_multiset(
        [("a&b", 1, 5000), ("c", 0, 3000)]
    )
    assert to_multiset(
        second_load.audit_entries().select("audit_seq", "change_type", "row_data")
    ) == to_multiset(
        [(4, OVERWRITE, "<Plate>V1</Plate>"), (5, OVERWRITE, "<Trip>a&amp;b</Trip>")]
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"overwrite_columns": ("full_name", "city")},
        {"version_columns": ("address_line1", "postal_code", "city")},
        {"trigger_columns": ("postal_code",)},
        {"sources": {"surname": "customer_full_name"}},
    ],
)
def test_dimension_rejects_config_inconsistent_with_table_schema(mistake):
    with pytest.raises(ValueError):
        replace(CUSTOMER, **mistake)
