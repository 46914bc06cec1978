"""Test reports against hand-calculated results for a small synthetic retail dataset."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starloom.jobs.catalog import discover_jobs
from starloom.jobs.checks import check_required_columns
from starloom.model.orders import (
    CHANGE_FEED,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDER,
    LEGACY_CUSTOMER,
    LEGACY_FACT,
    LEGACY_PRODUCT,
    STAGE,
)
from starloom.model.specs import CHANGE_AUDIT
from starloom.sources.snapshots import Snapshot
from tests import awkward_tables
from tests.bookshop import (
    ADD,
    ELM_ADDRESS,
    NULL_CUSTOMER,
    OAK_ADDRESS,
    OVERWRITE,
    build_change_feed,
    order,
)
from tests.helpers import to_multiset

DEC30 = datetime(2022, 12, 30, 9)
DEC31 = datetime(2022, 12, 31, 9)
JAN2 = datetime(2023, 1, 2, 9)
DEC, JAN = date(2022, 12, 1), date(2023, 1, 1)
ANN_ELM = (1, "Ann", *ELM_ADDRESS)
ANN_OAK = (1, "Ann Lee", *OAK_ADDRESS)
BO = (2, None, *OAK_ADDRESS)
PEN, INK = (7, "Pen", "2"), (8, "Ink", "5")

# Ann moves from AA to BB and back, and the pen's price rises and falls again.
# Bo's first version has a null name.
TABLES = {
    DIM_CUSTOMER: [
        (0,),
        (1, *ANN_ELM),
        (2, *ANN_OAK),
        (3, *BO),
        (4, 2, "Bo", *ELM_ADDRESS),
    ],
    DIM_PRODUCT: [
        (0,),
        (1, 7, "Pen", 2),
        (2, 7, "Pen II", 3),
        (3, 8, "Ink", 5),
        (4, 9, "Nib", 1),
    ],
    DIM_DATE: [
        (0,),
        (1, DEC30.date(), 12, "December", 4, 2022),
        (2, DEC31.date(), 12, "December", 4, 2022),
        (3, JAN2.date(), 1, "January", 1, 2023),
    ],
    FACT_ORDER: [
        (1, 1, 1, DEC30, 1, 10),
        (2, 2, 2, DEC31, 2, 20),
        (3, 1, 3, JAN2, 1, 40),
        (4, 3, 3, JAN2, 3, 80),
        (5, 0, 0, None, 3, -1),
    ],
    CHANGE_AUDIT: [
        (1, DEC30, ADD, "DimCustomer", 1),
        (2, DEC30, ADD, "DimProduct", 1),
        (3, DEC31, ADD, "DimCustomer", 2),
        (4, DEC31, ADD, "DimProduct", 2),
        (5, JAN2, OVERWRITE, "DimCustomer", 2),
    ],
    STAGE: [
        order(
            20, (1, "Ann", "1 Elm St", "Alton", "99999", "AA"), product=(8, "Ink", "5")
        ),
        order(21, product=(8, "Blue ink", "5")),
        order(22, product=(8, "Ink", "5")),
    ],
    CHANGE_FEED: [
        row | {"received_at": JAN2}
        for row in build_change_feed(
            {
                1: [
                    order(1, ANN_ELM, f"{DEC31}", "15", PEN),
                    order(6, BO, f"{JAN2}", "6", INK),
                ],
                2: [
                    order(1, (None, " ANN", *ELM_ADDRESS), f"{JAN2}", "18", INK),
                    order(6, (2, "Bo", *OAK_ADDRESS), f"{JAN2}", "6", (8, "Ink", "6")),
                ],
                3: [order(7, (3, "Cy", *ELM_ADDRESS)), order(None, NULL_CUSTOMER)],
            }
        )
    ],
    LEGACY_CUSTOMER: [(None, *ANN_ELM), (1, *BO)],
    LEGACY_PRODUCT: [(1, 7, "Pen", 2)],
    LEGACY_FACT: [
        (1, 1, 1, None, 1, 0),
        (2, 1, None, None, 1, 5),
        (2, 1, None, None, 1, 5),
    ],
}

EXPECTED = {
    "revenue_calendar_rollup": [
        ("month", 2022, 4, 12, 2, 30, 1),
        ("month", 2023, 1, 1, 2, 120, 2),
        ("quarter", 2022, 4, None, 2, 30, 1),
        ("quarter", 2023, 1, None, 2, 120, 2),
        ("year", 2022, None, None, 2, 30, 1),
        ("year", 2023, None, None, 2, 120, 2),
        *(
            (grain, None, None, None, 1, -1, 0)
            for grain in ("month", "quarter", "year")
        ),
        ("total", None, None, None, 5, 149, 2),
    ],
    "revenue_by_place": [
        (2022, "AA", "Alton", 1, 10, 1.0, None),
        (2022, "BB", "Brill", 1, 20, 1.0, None),
        (2023, "AA", "Alton", 1, 40, 1.0, 10),
        (2023, "BB", "Brill", 1, 80, 1.0, 20),
        (None, None, None, 1, -1, 1.0, None),
    ],
    "revenue_as_was_as_is": [
        ("AA", 2, 50, 3, 70),
        ("BB", 2, 100, 1, 80),
        (None, 1, -1, 1, -1),
    ],
    "top_products_by_quarter": [
        (2022, 4, 1, 7, "Pen II", 2, 30, 2),
        (2023, 1, 1, 8, "Ink", 1, 80, 1),
        (2023, 1, 2, 7, "Pen", 1, 40, 1),
    ],
    "customer_lifetime_value": [
        (2, 1, 80, JAN2, JAN2, 1, 1, 1, 80),
        (1, 3, 70, DEC30, JAN2, 2, 1, 2, 150),
    ],
    "customer_cohort_retention": [
        (DEC, 0, 1, 30, 1, 1.0),
        (DEC, 1, 1, 40, 1, 1.0),
        (JAN, 0, 1, 80, 1, 1.0),
    ],
    "daily_revenue_trend": [
        (DEC30.date(), 1, 10, 10, 10),
        (DEC31.date(), 1, 20, 30, 30),
        (JAN, 0, 0, 30, 0),
        (JAN2.date(), 2, 120, 150, 120),
    ],
    "build_customer_month_snapshot": [
        (1, DEC, 2, "BB", 2, 30, 2, 30, DEC31, 0),
        (1, JAN, 1, "AA", 1, 40, 3, 70, JAN2, 0),
        (2, JAN, 3, "BB", 1, 80, 1, 80, JAN2, 0),
    ],
    "unknown_member_exposure": [
        (DEC, "customer", "complete", 2, 30, 1.0),
        (DEC, "product", "complete", 2, 30, 1.0),
        (JAN, "customer", "complete", 1, 40, 0.5),
        (JAN, "customer", "partial", 1, 80, 0.5),
        (JAN, "product", "complete", 2, 120, 1.0),
        (None, "customer", "unknown", 1, -1, 1.0),
        (None, "product", "complete", 1, -1, 1.0),
    ],
    "unused_members": [("customer", 4, 2, None, True), ("product", 4, 9, None, False)],
    "early_arriving_facts": [
        (1, True, False, False, 18, 2, True),
        (7, False, True, True, 0, 3, False),
    ],
    "partial_members": [("customer", 2, "2 Oak St", "22222", None, 1, 2, "Bo")],
    "order_restatements": [
        (1, DEC, 1, 15, 1, 10, 5),
        (1, JAN, 1, 6, 0, 0, 6),
        (2, DEC, 0, 0, 1, 15, -15),
        (2, JAN, 1, 18, 0, 0, 18),
        (3, None, 1, 0, 0, 0, 0),
    ],
    "arrival_delay_by_batch": [
        (1, "resend", 1, 0, 1, 0, 172_800, 172_800),
        (1, "new", 1, 0, 0, 0, 0, 0),
        (2, "resend", 2, 0, 0, 0, 0, 0),
        (3, "new", 1, 1, 0, 0, None, None),
    ],
    "warehouse_as_of_batch": [
        (1, 2, JAN2, 18, None, None, 8, "Ink"),
        (6, 2, JAN2, 6, 2, "Bo", 8, "Ink"),
    ],
    "product_swaps": [(7, 8, 1, 1, 3)],
    "customer_version_periods": [
        (1, 1, 1, DEC30, DEC31, False, 0, None),
        (2, 1, 2, DEC31, None, True, 1, JAN2),
        (3, 2, 1, None, None, False, 0, None),
        (4, 2, 2, None, None, True, 0, None),
    ],
    "current_customer_view": [
        (1, 1, "Ann", 1, "Ann", "1 Elm St", "11111", True, False),
        (2, 1, "Ann Lee", 1, "Ann", "1 Elm St", "11111", False, True),
        (3, 2, None, 3, None, "2 Oak St", "22222", True, False),
        (4, 2, "Bo", 3, None, "2 Oak St", "22222", False, True),
    ],
    "customer_move_flows": [("AA", "BB", 1, 0, 1), ("BB", "AA", 1, 1, 1)],
    "product_price_changes": [
        (7, 1, 2, None, DEC30, DEC30, 1, 10),
        (7, 2, 3, 2, DEC31, DEC31, 1, 20),
        (7, 3, 2, 3, JAN2, JAN2, 1, 40),
        (8, 1, 5, None, JAN2, JAN2, 1, 80),
    ],
    "orders_off_newest_price": [(3, 7, 2, 2, 3, DEC31)],
    "lookup_dimension_keys": [
        (1000, 1, 2, 1, "found", "found", 15),
        (1001, 3, 3, 3, "found", "found", 6),
        (2000, 0, 3, 3, "no_id", "found", 18),
        (2001, 3, 3, 0, "found", "new_version", 6),
        (3000, 0, 0, 0, "new_id", "no_id", 0),
        (3001, 0, 0, 0, "no_id", "no_id", 0),
    ],
    "ambiguous_customer_lookups": [(20, 1, "1 Elm St", "99999", 2, 1)],
    "conflicting_member_values": [
        ("product", 8, None, None, 5, "description", 2, "Blue ink", 1, 2)
    ],
    "match_unknown_customers": [(2000, 1, 1, 1, 1)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("paper"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, name):
    assert to_multiset(discover_jobs()[name](spark, folder)) == to_multiset(
        EXPECTED[name]
    )


def test_rows_missing_required_values_are_written_with_all_columns(
    spark, folder, tmp_path
):
    check_required_columns(spark, folder, str(tmp_path))
    snapshot = Snapshot.open(spark, str(tmp_path))

    def read_incomplete_rows(table):
        return snapshot.read(table.extended(name=f"{table.name}_incomplete"))

    assert to_multiset(
        read_incomplete_rows(CHANGE_FEED).select("feed_seq")
    ) == to_multiset([(3001,)])
    assert to_multiset(read_incomplete_rows(LEGACY_CUSTOMER)) == to_multiset(
        TABLES[LEGACY_CUSTOMER][:1]
    )
    assert to_multiset(read_incomplete_rows(LEGACY_FACT)) == to_multiset(
        TABLES[LEGACY_FACT][1:]
    )
    assert read_incomplete_rows(LEGACY_PRODUCT).isEmpty()
