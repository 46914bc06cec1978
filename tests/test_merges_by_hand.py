"""Tests for merges and key checks on synthetic shop data, with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from starloom.jobs.catalog import discover_jobs
from starloom.model.orders import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDER,
    LEGACY_CUSTOMER,
    LEGACY_FACT,
    STAGE,
)
from starloom.model.specs import CHANGE_AUDIT
from starloom.sources.snapshots import Snapshot
from tests import awkward_tables
from tests.bookshop import ADD, ELM_ADDRESS, NULL_CUSTOMER, OVERWRITE, order
from tests.helpers import to_multiset
from tests.test_worked_by_hand import ANN_ELM, BO, DEC30, INK, TABLES

APR1 = datetime(2023, 4, 1, 9)
STREET, _, POSTAL_CODE, STATE = ELM_ADDRESS
ANN_IN_NEW_STATE = (*ANN_ELM[:-1], "ZZ")
CY = (3, "Cy", *ELM_ADDRESS)
NULL_TIME_AND_AMOUNT = {"order_datetime_utc": None, "order_amount": None}

# Order 1 changes only dimension attributes, order 5 gets its late-arriving customer and date,
# and order 9 is new.
INPUT_TABLES = TABLES | {
    STAGE: [
        order(1, ANN_IN_NEW_STATE, f"{DEC30}", "10", (7, "Quill", "2")),
        order(5, CY, f"{APR1}", "7", INK),
        order(9, NULL_CUSTOMER, product=(8, "Ink", "6")) | NULL_TIME_AND_AMOUNT,
    ],
    LEGACY_CUSTOMER: [(None, *ANN_ELM), (1, *BO), (1, *ANN_ELM)],
    LEGACY_FACT: [
        (1, 1, 1, None, 0, 0),
        (2, 9, None, None, 1, 5),
        (2, 9, None, None, 1, 5),
    ],
}

# Job name -> (target table, table name in the audit log, updated rows, inserted rows).
MERGE_CASES = {
    "merge_dim_customer": (
        DIM_CUSTOMER,
        "DimCustomer",
        [(1, *ANN_IN_NEW_STATE)],
        [(5, *CY)],
    ),
    "merge_dim_date": (
        DIM_DATE,
        "DimDate",
        [],
        [(4, APR1.date(), 4, "April", 2, 2023)],
    ),
    "merge_dim_product": (
        DIM_PRODUCT,
        "DimProduct",
        [(1, 7, "Quill", 2)],
        [(5, 8, "Ink", 6)],
    ),
    "merge_fact_order": (
        FACT_ORDER,
        "FactOrder",
        [(5, 5, 4, APR1, 3, 7)],
        [(9, 0, 0, None, 5, 0)],
    ),
}

EXPECTED = {
    "late_arriving_dimensions": [
        (5, "customer", 3, None, None, 5),
        (5, "date", None, APR1.date(), None, 4),
    ],
    "preview_overwrites": [
        ("dim_customer", 1, "state_province", STATE, "ZZ"),
        ("dim_product", 1, "description", "Pen", "Quill"),
    ],
    "assign_surrogate_keys": [(5, 3, STREET, POSTAL_CODE, 3)],
    "customer_households": [(1, 1, 2, 150), (2, 1, 2, 150)],
    "check_primary_keys": [("legacy_customer", 1, 2, 2), ("legacy_fact", 2, 2, 1)],
    "check_version_keys": [("legacy_customer", 1, STREET, POSTAL_CODE, None, 2, 1, 1)],
    "check_foreign_keys": [(1, "product_key", 0, 1), (2, "customer_key", 9, 2)],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("merges"), INPUT_TABLES)


@pytest.mark.parametrize("name", MERGE_CASES)
def test_merge_report_table_and_audit_log_are_consistent(
    spark, shop_dir, tmp_path, name
):
    table, audit_name, updated, inserted = MERGE_CASES[name]
    rows_by_outcome = {
        "unchanged": INPUT_TABLES[table],
        "updated": updated,
        "inserted": inserted,
    }
    expected_by_key = {
        row[0]: (row, outcome)
        for outcome, rows in rows_by_outcome.items()
        for row in rows
    }

    report_df = discover_jobs()[name](spark, shop_dir, str(tmp_path)).select(
        table.key, "outcome"
    )
    assert to_multiset(report_df) == to_multiset(
        [(key, outcome) for key, (_, outcome) in expected_by_key.items()]
    )

    snapshot = Snapshot.open(spark, str(tmp_path))
    num_columns = len(table.columns)
    padded_rows = [
        row + (None,) * (num_columns - len(row)) for row, _ in expected_by_key.values()
    ]
    assert to_multiset(snapshot.read(table)) == to_multiset(padded_rows)

    audit_df = snapshot.read(CHANGE_AUDIT).filter(f"table_name = '{audit_name}'")
    expected_entries = [
        (change_type, None if table is FACT_ORDER else row[0])
        for change_type, rows in ((OVERWRITE, updated), (ADD, inserted))
        for row in rows
    ]
    assert to_multiset(audit_df.select("change_type", "row_key")) == to_multiset(
        expected_entries
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(spark, shop_dir, name):
    assert to_multiset(discover_jobs()[name](spark, shop_dir)) == to_multiset(
        EXPECTED[name]
    )
