"""Five change batches for a small bookshop, with hand-computed expected warehouse tables.

All names and addresses are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from starloom.model.orders import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_ORDER, STAGE
from starloom.model.specs import CHANGE_AUDIT
from tests.helpers import to_multiset

NOW = datetime(2024, 3, 10, 2, 30)
# Gap between the audit timestamps of consecutive batches while the clock is frozen at NOW.
TICK = timedelta(milliseconds=1)
ADD = "Type 2 (Add Row)"
OVERWRITE = "Type 1 (Overwrite)"
ELM_ADDRESS = ("1 Elm St", "Alton", "11111", "AA")
OAK_ADDRESS = ("2 Oak St", "Brill", "22222", "BB")
NULL_CUSTOMER = (None,) * 6
NULL_PRODUCT = (None,) * 3


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return text and Decimal(text)


def order(
    number, customer=NULL_CUSTOMER, time=None, amount=None, product=NULL_PRODUCT
) -> dict:
    values = (
        number,
        *customer,
        at(time),
        money(amount),
        *product[:2],
        money(product[2]),
    )
    return dict(zip(STAGE.columns, values))


def build_change_feed(batches: dict[int, list[dict]]) -> list[dict]:
    return [
        {
            "feed_seq": batch_id * 1000 + index,
            "batch_id": batch_id,
            "received_at": NOW,
            **row,
        }
        for batch_id, rows in batches.items()
        for index, row in enumerate(rows)
    ]


BATCHES = {
    # Two new customers place orders on the same day.
    1: [
        order(
            1,
            (101, "Name A", *ELM_ADDRESS),
            "2013-01-01 01:02:03",
            "10.77",
            (301, "Book P", "9.95"),
        ),
        order(
            2,
            (102, "Name B", *ELM_ADDRESS),
            "2013-01-01 02:04:05",
            "12.94",
            (302, "Book Q", "11.95"),
        ),
    ],
    # An order's product, date and amount are updated.
    2: [
        order(
            1,
            (101, "Name A", *ELM_ADDRESS),
            "2013-01-02 01:02:03",
            "16.18",
            (310, "Book R", "14.95"),
        )
    ],
    # A customer's address changes and a product's price increases.
    3: [
        order(
            3,
            (102, "Name B", *OAK_ADDRESS),
            "2014-01-01 01:02:03",
            "21.60",
            (302, "Book Q", "19.95"),
        )
    ],
    # A customer is renamed, and an incomplete order arrives.
    4: [
        order(
            4,
            (102, "Name C", *OAK_ADDRESS),
            "2014-02-01 01:02:03",
            "16.18",
            (310, "Book R", "14.95"),
        ),
        order(10, NULL_CUSTOMER, "2014-02-01 12:02:03", "16.18", (410, None, "14.95")),
    ],
    # The incomplete order is resent with all fields populated.
    5: [
        order(
            10,
            (201, "Name D", *ELM_ADDRESS),
            "2014-02-01 12:02:03",
            "16.18",
            (410, "Book S", "14.95"),
        )
    ],
}

_AUDIT_KEY_TAGS = {
    "DimCustomer": "CustomerID",
    "DimDate": "Date",
    "DimProduct": "ProductID",
    "FactOrder": "OrderNumber",
}
_AUDIT_ENTRIES = [
    (ADD, "DimCustomer", 1, 101),
    (ADD, "DimCustomer", 2, 102),
    (ADD, "DimDate", 1, "2013-01-01"),
    (ADD, "DimProduct", 1, 301),
    (ADD, "DimProduct", 2, 302),
    (ADD, "FactOrder", None, 1),
    (ADD, "FactOrder", None, 2),
    (ADD, "DimDate", 2, "2013-01-02"),
    (ADD, "DimProduct", 3, 310),
    (OVERWRITE, "FactOrder", None, 1),
    (ADD, "DimCustomer", 3, 102),
    (ADD, "DimDate", 3, "2014-01-01"),
    (ADD, "DimProduct", 4, 302),
    (ADD, "FactOrder", None, 3),
    (OVERWRITE, "DimCustomer", 3, 102),
    (ADD, "DimDate", 4, "2014-02-01"),
    (ADD, "DimProduct", 5, 410),
    (ADD, "FactOrder", None, 4),
    (ADD, "FactOrder", None, 10),
    (ADD, "DimCustomer", 4, 201),
    (OVERWRITE, "DimProduct", 5, 410),
    (OVERWRITE, "FactOrder", None, 10),
]
_AUDIT_TIMESTAMPS = [
    NOW + n * TICK
    for n, entry_count in enumerate([7, 3, 4, 5, 3])
    for _ in range(entry_count)
]

EXPECTED = {
    DIM_CUSTOMER: [
        (0, *NULL_CUSTOMER),
        (1, 101, "Name A", *ELM_ADDRESS),
        (2, 102, "Name B", *ELM_ADDRESS),
        (3, 102, "Name C", *OAK_ADDRESS),
        (4, 201, "Name D", *ELM_ADDRESS),
    ],
    DIM_DATE: [
        (0, None, None, None, None, None),
        (1, date(2013, 1, 1), 1, "January", 1, 2013),
        (2, date(2013, 1, 2), 1, "January", 1, 2013),
        (3, date(2014, 1, 1), 1, "January", 1, 2014),
        (4, date(2014, 2, 1), 2, "February", 1, 2014),
    ],
    DIM_PRODUCT: [
        (0, *NULL_PRODUCT),
        (1, 301, "Book P", money("9.95")),
        (2, 302, "Book Q", money("11.95")),
        (3, 310, "Book R", money("14.95")),
        (4, 302, "Book Q", money("19.95")),
        (5, 410, "Book S", money("14.95")),
    ],
    FACT_ORDER: [
        (1, 1, 2, at("2013-01-02 01:02"), 3, money("16.18"), None),
        (2, 2, 1, at("2013-01-01 02:04"), 2, money("12.94"), None),
        (3, 3, 3, at("2014-01-01 01:02"), 4, money("21.60"), None),
        (4, 3, 4, at("2014-02-01 01:02"), 3, money("16.18"), None),
        (10, 4, 4, at("2014-02-01 12:02"), 5, money("16.18"), None),
    ],
    STAGE: [],
    CHANGE_AUDIT: [
        (
            seq,
            _AUDIT_TIMESTAMPS[seq - 1],
            change_type,
            table,
            key,
            f"<{_AUDIT_KEY_TAGS[table]}>{value}</{_AUDIT_KEY_TAGS[table]}>",
        )
        for seq, (change_type, table, key, value) in enumerate(_AUDIT_ENTRIES, start=1)
    ],
}


def assert_tables_equal(warehouse, expected=EXPECTED) -> None:
    for table, rows in expected.items():
        assert to_multiset(warehouse.read(table)) == to_multiset(rows), table.name
