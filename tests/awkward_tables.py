"""Small edge-case tables that satisfy only the constraints the jobs may rely on.

All values are synthetic, and many are deliberately malformed. They are sampled from small pools
so that duplicates, ties and collisions are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from starloom.model import orders
from starloom.model.specs import CHANGE_AUDIT, INSERT_LABEL, UPDATE_LABEL, Table
from starloom.sources import normalized
from tests.helpers import write_table

LARGE_INT = 2**53 + 1
BATCH_IDS = [-3, 0, 1, 7, 8, LARGE_INT]
IDS = [0, 0, 0, 0, 1, 2, 3, 4, -5, LARGE_INT, LARGE_INT + 1, None, None]
NAMES = [
    "Ann Lee",
    "ann lee",
    "Ann Lee  ",
    " Ann  Lee",
    "Anne Li",
    "Änn 😀ee",
    "Bo",
    "",
    None,
]
NAMES += ['"Bo", \\ jr\r\n', "ｚ", "😀" * 64, "x" * 64 + "   "]
ADDRESSES = [
    "1 Elm St",
    "1 Elm St",
    "1 ELM ST",
    "1 Elm St ",
    "1  Elm St",
    "2 Oak St",
    "",
    None,
]
POSTAL_CODES = ["01", "01", "a1", "A1 ", "<&>\x01", "", None]
CITIES = ["Alton", "ALTON", "Brill", "", None]
STATES = ["AA", "aa", "BB", None]
DESCRIPTIONS = ["Book", "book", "Pen <red>", 'a,"b"\n\\', " ", "", None]
PRICES = [
    Decimal("9.95"),
    Decimal("9.9501"),
    Decimal(0),
    Decimal(-1),
    Decimal(20),
    None,
]
AMOUNTS = [
    Decimal("10.77"),
    Decimal("-10.77"),
    Decimal(0),
    Decimal("999999999999999.9999"),
]

# Boundary cases: midnight, New Year, the Unix epoch, and New York's DST transitions.
MINUTE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59),
    datetime(2022, 12, 31, 23, 59),
    datetime(2023, 1, 1, 0, 0),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 23, 59),
]
SECOND_OFFSETS = [timedelta(seconds=value) for value in (0, 0, 29.999999, 30, 59.5)]

INVALID_INTEGERS = [
    "",
    " ",
    "1.0",
    "1e3",
    "\t7",
    "7\n",
    "٣",
    "--1",
    "9223372036854775808",
    "seven",
]
EDGE_CASE_INTEGERS = [" 7 ", "+07", "-0", "0" * 30 + "1", "-9223372036854775808"]
INVALID_MONEY = [
    "",
    ".5",
    "5.",
    "1,50",
    "1e2",
    "NaN",
    "999999999999999.99995",
    "1" * 50,
]
EDGE_CASE_MONEY = [
    "1.00005",
    "-1.00005",
    "+001.000049999",
    " 9.95 ",
    "999999999999999.99994",
]
INVALID_TIMESTAMPS = [
    "",
    "02-30-2023 10:00:00",
    "1-01-2023 10:00:00",
    "01-01-2023 24:00:00",
]
INVALID_TIMESTAMPS += [
    "12-31-1899 23:59:59",
    "01-01-2080 00:00:00",
    "01-01-2023 10:00:60",
    "2023-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    "12-31-2079 23:59:30",
    " 01-01-1900 00:00:00 ",
    "03-12-2023 02:30:29",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.15):
        return None if self.random() < null_probability else value

    def time(self) -> datetime:
        return self.choice(MINUTE_TIMESTAMPS) + self.choice(SECOND_OFFSETS)

    def customer(self) -> tuple:
        pools = (IDS, NAMES, ADDRESSES, CITIES, POSTAL_CODES, STATES)
        return tuple(self.choice(pool) for pool in pools)

    def product(self) -> tuple:
        return self.choice(IDS), self.choice(DESCRIPTIONS), self.choice(PRICES)

    def order(self, order_number: int | None) -> dict:
        values = (self.maybe(self.time()), self.maybe(self.choice(AMOUNTS)))
        row = dict(
            zip(
                orders.STAGE.columns,
                (order_number, *self.customer(), *values, *self.product()),
            )
        )
        if self.random() < 0.08:
            field = self.choice([field for field in orders.STAGE.fields if field.width])
            row[field.name] = "é" * field.width + self.choice(["x", "\t", " x "])
        return row

    def entry(self, entry_id: int) -> dict:
        order = self.order(self.maybe(self.randrange(-2, 140), 0.05))
        timestamp = order.pop("order_datetime_utc")
        row = {
            name: None if value is None else str(value) for name, value in order.items()
        }
        row["order_datetime_utc"] = timestamp and timestamp.strftime(
            "%m-%d-%Y %H:%M:%S"
        )
        dirty_values = dict.fromkeys(
            ["order_number", "customer_id"], INVALID_INTEGERS + EDGE_CASE_INTEGERS
        )
        dirty_values |= dict.fromkeys(
            ["order_amount", "product_price"], INVALID_MONEY + EDGE_CASE_MONEY
        )
        dirty_values |= {
            "product_id": INVALID_INTEGERS,
            "order_datetime_utc": INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS,
        }
        row |= {
            name: self.choice(pool)
            for name, pool in dirty_values.items()
            if self.random() < 0.15
        }
        return {"entry_id": entry_id, **row}

    def fact(self, order_number: int | None) -> tuple:
        """Generate a fact row. Foreign keys may be orphaned, some just above the dimension's max key."""
        customer_key = self.choice(
            [0, 1, self.randrange(-3, 64), self.randrange(-3, 64)]
        )
        date_key = self.randrange(0, 9)
        product_key = self.choice([0, *range(-2, 33)])
        timestamp = self.maybe(self.choice(MINUTE_TIMESTAMPS))
        return (
            order_number,
            customer_key,
            date_key,
            timestamp,
            product_key,
            self.choice(AMOUNTS),
        )

    def audit_entry(self, audit_seq: int) -> tuple:
        table = self.choice(
            ["DimCustomer", "DimDate", "DimProduct", "FactOrder", "dimdate", None]
        )
        order_number = self.choice(
            [self.randrange(-2, 100), 0, "007", "+7", "", "9" * 20]
        )
        payload = f"<OrderNumber>{order_number}</OrderNumber>" + self.choice(
            ["", "", "", "\n"]
        )
        change_type = self.choice([INSERT_LABEL, INSERT_LABEL, UPDATE_LABEL, None])
        row_key = self.maybe(self.randrange(-2, 70))
        return audit_seq, self.time(), change_type, table, row_key, self.maybe(payload)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def generate_tables(seed: int) -> dict[Table, list]:
    rng = _RandomDataGenerator(seed)
    return {
        **_generate_input_tables(rng),
        **_generate_warehouse_tables(rng),
        **_generate_legacy_tables(rng),
        **_generate_normalized_tables(rng),
    }


def write(data_dir: Path, tables: dict[Table, list]) -> str:
    for table, rows in tables.items():
        write_table(data_dir, table, rows, files=2)
    return str(data_dir)


def _generate_input_tables(rng: _RandomDataGenerator) -> dict[Table, list]:
    feed = [
        {
            "feed_seq": LARGE_INT + index,
            "batch_id": rng.choice(BATCH_IDS),
            "received_at": rng.time(),
            **rng.order(rng.maybe(rng.choice([7, rng.randrange(-2, 130)]), 0.05)),
        }
        for index in range(700)
    ]
    return {
        orders.CHANGE_FEED: rng.with_copies(feed),
        orders.STAGE: [
            rng.order(order_number) for order_number in rng.sample(range(-2, 160), 110)
        ],
        orders.ORDER_ENTRIES: [rng.entry(entry_id) for entry_id in range(-5, 300)],
    }


def _generate_warehouse_tables(rng: _RandomDataGenerator) -> dict[Table, list]:
    """Generate tables with duplicate versions, an unknown customer with an ID, and no unknown product."""
    days = [date(2022, 12, 31), date(2023, 1, 1), date(2023, 1, 1), date(2023, 3, 12)]
    dates = [
        (key, day, day.month, day.strftime("%B"), (day.month + 2) // 3, day.year)
        for key, day in enumerate(days, start=2)
    ]
    customers = [(key, *rng.customer()) for key in range(-2, 60) if key]
    return {
        orders.DIM_CUSTOMER: [(0, 4), *customers],
        orders.DIM_DATE: [(0,), (1, None, 5, "May", None, 2023), *dates],
        orders.DIM_PRODUCT: [(key, *rng.product()) for key in range(-1, 30) if key],
        orders.FACT_ORDER: [
            (*rng.fact(n), rng.maybe(b"ab", 0.7)) for n in range(-100, 100)
        ],
        CHANGE_AUDIT: [rng.audit_entry(LARGE_INT + 3 * index) for index in range(500)],
    }


def _generate_legacy_tables(rng: _RandomDataGenerator) -> dict[Table, list]:
    customers = [(rng.maybe(rng.randrange(0, 60)), *rng.customer()) for _ in range(70)]
    products = [(rng.maybe(rng.randrange(1, 30)), *rng.product()) for _ in range(40)]
    facts = [
        tuple(rng.maybe(value, 0.08) for value in rng.fact(rng.randrange(80, 400)))
        for _ in range(200)
    ]
    return {
        orders.LEGACY_CUSTOMER: rng.with_copies(customers),
        orders.LEGACY_PRODUCT: rng.with_copies(products),
        orders.LEGACY_FACT: rng.with_copies(facts),
    }


def _generate_normalized_tables(rng: _RandomDataGenerator) -> dict[Table, list]:
    doubles = [
        1.00005,
        -2.67505,
        0.1 + 0.2,
        1e15,
        1e-9,
        float("nan"),
        float("inf"),
        None,
    ]
    return {
        normalized.REGIONS: [(0, "North"), (1, None)],
        normalized.NATIONS: [(0, "Alba", 0), (1, "Brigia", 1), (2, None, 5)],
        normalized.CUSTOMERS: [
            (key, rng.choice([*NAMES, "y" * 65]), rng.maybe(key % 4))
            for key in range(20)
        ],
        normalized.PARTS: [
            (key, rng.choice(DESCRIPTIONS), rng.choice(doubles)) for key in range(12)
        ],
        normalized.ORDER_HEADERS: [
            (
                key,
                rng.maybe(rng.randrange(24)),
                rng.choice(doubles),
                rng.maybe(rng.time()),
            )
            for key in range(80)
        ],
        normalized.ORDER_LINES: [
            (rng.randrange(90), rng.maybe(rng.randrange(-1, 15)), rng.choice(doubles))
            for _ in range(150)
        ],
    }
