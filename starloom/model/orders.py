"""The order star schema: customer, date and product dimensions, with one fact row per order.

String widths and the audit log's table names and XML tags match those of existing order
warehouses, so the tables and logs written here stay compatible with them.
"""

from __future__ import annotations

from dataclasses import replace

from starloom.model.specs import (
    MONEY_TYPE,
    UNKNOWN_KEY,
    Dimension,
    Fact,
    Field,
    Star,
    Table,
)

STAGE = Table(
    "stage_change_set",
    key="order_number",
    fields=(
        Field("order_number", "bigint"),
        Field("customer_id", "bigint"),
        Field("customer_full_name", "string", width=64),
        Field("customer_address_line1", "string", width=32),
        Field("customer_city", "string", width=32),
        Field("customer_postal_code", "string", width=16),
        Field("customer_state_province", "string", width=32),
        Field("order_datetime_utc", "timestamp_ntz", whole_minutes=True),
        Field("order_amount", MONEY_TYPE),
        Field("product_id", "bigint"),
        Field("product_description", "string", width=64),
        Field("product_price", MONEY_TYPE),
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    key="customer_key",
    fields=(
        Field("customer_key", "bigint"),
        Field("customer_id", "bigint"),
        Field("full_name", "string", width=64),
        Field("address_line1", "string", width=32),
        Field("city", "string", width=32),
        Field("postal_code", "string", width=16),
        Field("state_province", "string", width=32),
    ),
)

DIM_DATE = Table(
    "dim_date",
    key="date_key",
    fields=(
        Field("date_key", "bigint"),
        Field("calendar_date", "date"),
        Field("calendar_month", "int"),
        Field("month_name", "string", width=32),
        Field("calendar_quarter", "int"),
        Field("calendar_year", "int"),
    ),
)

DIM_PRODUCT = Table(
    "dim_product",
    key="product_key",
    fields=(
        Field("product_key", "bigint"),
        Field("product_id", "bigint"),
        Field("description", "string", width=64),
        Field("price", MONEY_TYPE),
    ),
)

FACT_ORDER = Table(
    "fact_order",
    key="order_number",
    sorted_by="order_number",
    bulky=True,
    fields=(
        Field("order_number", "bigint"),
        Field("customer_key", "bigint", required=True, default=UNKNOWN_KEY),
        Field("date_key", "bigint", required=True, default=UNKNOWN_KEY),
        Field("datetime_utc", "timestamp_ntz"),
        Field("product_key", "bigint", required=True, default=UNKNOWN_KEY),
        Field("amount", MONEY_TYPE, required=True),
        Field("partition_info", "binary"),
    ),
)

CUSTOMER = Dimension(
    name="customer",
    table=DIM_CUSTOMER,
    natural_id="customer_id",
    version_columns=("address_line1", "postal_code"),
    overwrite_columns=("full_name", "city", "state_province"),
    sources={
        "full_name": "customer_full_name",
        "address_line1": "customer_address_line1",
        "city": "customer_city",
        "postal_code": "customer_postal_code",
        "state_province": "customer_state_province",
    },
    audit_name="DimCustomer",
    audit_tag="CustomerID",
)

DATE = Dimension(
    name="date",
    table=DIM_DATE,
    natural_id="calendar_date",
    sources={"calendar_date": "to_date(order_datetime_utc)"},
    derived={
        "calendar_month": "month(calendar_date)",
        "month_name": "date_format(make_date(2000, month(calendar_date), 15), 'MMMM')",
        "calendar_quarter": "quarter(calendar_date)",
        "calendar_year": "year(calendar_date)",
    },
    audit_name="DimDate",
    audit_tag="Date",
)

PRODUCT = Dimension(
    name="product",
    table=DIM_PRODUCT,
    natural_id="product_id",
    version_columns=("price",),
    overwrite_columns=("description",),
    sources={"description": "product_description", "price": "product_price"},
    audit_name="DimProduct",
    audit_tag="ProductID",
)

ORDERS = Fact(
    table=FACT_ORDER,
    measures={
        "datetime_utc": "order_datetime_utc",
        "amount": "coalesce(order_amount, 0)",
    },
    audit_name="FactOrder",
    audit_tag="OrderNumber",
)

ORDER_STAR = Star(STAGE, (CUSTOMER, DATE, PRODUCT), ORDERS)

CHANGE_FEED = ORDER_STAR.feed
ORDER_ENTRIES = ORDER_STAR.entries

# A legacy data mart with the same star layout. Its constraints are declared but were never enforced.
LEGACY_CUSTOMER = replace(DIM_CUSTOMER, name="legacy_customer")
LEGACY_PRODUCT = replace(DIM_PRODUCT, name="legacy_product")
LEGACY_FACT = Table(
    "legacy_fact",
    key=FACT_ORDER.key,
    fields=tuple(
        column for column in FACT_ORDER.fields if column.name != "partition_info"
    ),
)
