"""CTEs shared by the jobs' SQL queries. Each input table is exposed as a view of the same name."""

from __future__ import annotations

INSERT = "'Type 2 (Add Row)'"
UPDATE = "'Type 1 (Overwrite)'"

TEXT_WIDTHS = {
    "customer_full_name": 64,
    "customer_address_line1": 32,
    "customer_city": 32,
    "customer_postal_code": 16,
    "customer_state_province": 32,
    "product_description": 64,
}

EXCEEDS_MAX_LENGTH = "coalesce({}, false)".format(
    " OR ".join(
        f"length(rtrim({name}, ' ')) > {width}" for name, width in TEXT_WIDTHS.items()
    )
)


def round_to_minute_sql(timestamp: str) -> str:
    return f"date_trunc('minute', {timestamp} + INTERVAL 30 SECOND)"


def month_start_sql(timestamp: str) -> str:
    return f"date_trunc('month', {timestamp})::DATE"


def seconds_between_sql(start: str, end: str) -> str:
    micros = f"(epoch_us({end}) - epoch_us({start}))"
    return f"({micros} // 1000000 - ({micros} % 1000000 < 0)::BIGINT)"


def folded(text: str) -> str:
    return f"lower(regexp_replace(trim({text}, ' '), ' +', ' ', 'g'))"


def total(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(29,4)"


def double_to_money(expr: str) -> str:
    return f"try_cast({expr}::VARCHAR AS DECIMAL(19,4))"


# sent: the deduplicated feed, one row per feed_seq. accepted: the rows that qualify for staging.
# staged: the accepted rows, with order timestamps rounded to the minute.
FROM_FEED = f"""
sent AS (SELECT *, count(*) AS deliveries FROM change_feed GROUP BY ALL),
accepted AS (
  SELECT * FROM sent WHERE order_number IS NOT NULL AND NOT {EXCEEDS_MAX_LENGTH}
  QUALIFY row_number() OVER (PARTITION BY batch_id, order_number ORDER BY feed_seq) = 1),
staged AS (
  SELECT * REPLACE ({round_to_minute_sql("order_datetime_utc")} AS order_datetime_utc) FROM accepted)"""

FROM_STAGE = "staged AS (SELECT *, 0 AS batch_id FROM stage_change_set)"


def _parse_number_sql(column: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {sql_type}) END"


def _parse_timestamp_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    pattern = r"\d\d-\d\d-(19\d\d|20[0-7]\d) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    parsed = f"try_strptime({trimmed}, '%m-%d-%Y %H:%M:%S')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {parsed} END"


# Maps each non-text order entry column to its validation error code and conversion expression.
CONVERSIONS = {
    **{
        name: ("not_integer", _parse_number_sql(name, r"[+-]?\d+", "BIGINT"))
        for name in ("order_number", "customer_id", "product_id")
    },
    **{
        name: (
            "not_money",
            _parse_number_sql(name, r"[+-]?\d+(\.\d+)?", "DECIMAL(19,4)"),
        )
        for name in ("order_amount", "product_price")
    },
    "order_datetime_utc": (
        "not_time",
        round_to_minute_sql(_parse_timestamp_sql("order_datetime_utc")),
    ),
}

_INVALID_VALUE_CHECKS = [
    *(
        (name, error_code, f"{expr} IS NULL")
        for name, (error_code, expr) in CONVERSIONS.items()
    ),
    *(
        (name, "too_long", f"length(rtrim({name}, ' ')) > {width}")
        for name, width in TEXT_WIDTHS.items()
    ),
]
_INVALID_VALUES = "\n  UNION ALL ".join(
    f"SELECT entry_id, '{name}' AS column_name, '{error_code}' AS problem, {name} AS raw_value "
    f"FROM order_entries WHERE {name} IS NOT NULL AND {condition}"
    for name, error_code, condition in _INVALID_VALUE_CHECKS
)
_CONVERTED_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, (_, expr) in CONVERSIONS.items()
)

FROM_ENTRIES = f"""
bad_value AS ({_INVALID_VALUES}),
converted AS (SELECT * REPLACE ({_CONVERTED_COLUMNS}) FROM order_entries),
staged AS (
  SELECT *, 0 AS batch_id FROM converted ANTI JOIN bad_value USING (entry_id)
  WHERE order_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY entry_id) = 1)"""

# Source rows for each dimension merge, deduplicated per batch of `staged`.
DIMENSION_SOURCE_CTES = """
customer_offer AS (
  SELECT batch_id, customer_id, customer_address_line1 AS address_line1,
         customer_postal_code AS postal_code, min(customer_full_name) AS full_name,
         min(customer_city) AS city, min(customer_state_province) AS state_province
  FROM staged WHERE customer_id IS NOT NULL GROUP BY ALL),
date_offer AS (
  SELECT DISTINCT batch_id, order_datetime_utc::DATE AS calendar_date,
         month(calendar_date)::INT AS calendar_month, monthname(calendar_date) AS month_name,
         quarter(calendar_date)::INT AS calendar_quarter, year(calendar_date)::INT AS calendar_year
  FROM staged WHERE order_datetime_utc IS NOT NULL),
product_offer AS (
  SELECT batch_id, product_id, product_price AS price, min(product_description) AS description
  FROM staged WHERE product_id IS NOT NULL GROUP BY ALL)"""

# Join conditions between a staged row `s` and its dimension member `m`.
JOIN_CONDITIONS = {
    "customer": """m.customer_id = s.customer_id
      AND m.address_line1 IS NOT DISTINCT FROM s.customer_address_line1
      AND m.postal_code IS NOT DISTINCT FROM s.customer_postal_code""",
    "date": "m.calendar_date = s.order_datetime_utc::DATE",
    "product": "m.product_id = s.product_id AND m.price IS NOT DISTINCT FROM s.product_price",
}


def key_lookup_sql(table: str, dimension: str) -> str:
    """Build a subquery that looks up the surrogate key for staged row ``s`` (null if unmatched)."""
    return f"(SELECT min({dimension}_key) FROM {table} m WHERE {JOIN_CONDITIONS[dimension]})"


def _merge(
    name: str,
    xml_tag: str,
    version_columns: list[str],
    type1_columns: list[str],
    fixed: str = "",
) -> str:
    """Build the CTEs for the merged dimension ``new_<name>`` and its change log ``<name>_log``."""
    key = f"{name}_key"
    natural_id = version_columns[0]
    table = f"'Dim{name.title()}'"
    join_condition = " AND ".join(
        f"m.{column} IS NOT DISTINCT FROM o.{column}" for column in version_columns
    )
    change_condition = " OR ".join(
        f"o.{column} IS DISTINCT FROM lag(o.{column}, 1, m.{column}) OVER w"
        for column in type1_columns
    )
    update_exprs = "".join(
        f", CASE WHEN o.batch_id IS NULL THEN m.{column} ELSE o.{column} END AS {column}"
        for column in type1_columns
    )
    return f"""
last_{key} AS (
  SELECT max(k) AS last_key FROM (
    SELECT 0 AS k UNION ALL SELECT {key} FROM old_{name} UNION ALL SELECT {key} FROM old_fact
    UNION ALL SELECT row_key FROM old_audit WHERE table_name = {table})),
{name}_member AS (
  SELECT *, false AS is_new FROM old_{name}
  UNION ALL BY NAME
  SELECT (FROM last_{key}) + row_number() OVER (
           ORDER BY min(batch_id), {", ".join(f"{c} NULLS FIRST" for c in version_columns)}) AS {key},
         {", ".join(version_columns)}{fixed}, true AS is_new
  FROM {name}_offer o WHERE NOT EXISTS (FROM old_{name} m WHERE {join_condition})
  GROUP BY {", ".join(version_columns)}{fixed}),
{name}_log AS (
  SELECT o.batch_id, {table} AS table_name, m.{key} AS row_id, m.{key} AS row_key,
         '<{xml_tag}>' || m.{natural_id} || '</{xml_tag}>' AS row_data,
         CASE WHEN m.is_new AND row_number() OVER w = 1 THEN {INSERT}
              WHEN {change_condition or "false"} THEN {UPDATE} END AS change_type
  FROM {name}_member m JOIN {name}_offer o ON {join_condition}
  WINDOW w AS (PARTITION BY m.{key} ORDER BY o.batch_id)
  QUALIFY change_type IS NOT NULL),
new_{name} AS (
  SELECT m.* REPLACE (m.is_new AS is_new{update_exprs})
  FROM {name}_member m LEFT JOIN {name}_offer o ON {join_condition}
  QUALIFY row_number() OVER (PARTITION BY m.{key} ORDER BY o.batch_id DESC) = 1)"""


_CUSTOMER_VERSION_COLUMNS = ["customer_id", "address_line1", "postal_code"]
_CALENDAR_COLUMNS = ", calendar_month, month_name, calendar_quarter, calendar_year"
_FACT_CHANGED = " OR ".join(
    f"i.{column} IS DISTINCT FROM lag(i.{column}, 1, f.{column}) OVER w"
    for column in ("customer_key", "date_key", "datetime_utc", "product_key", "amount")
)

_MERGE_CTES = f"""{DIMENSION_SOURCE_CTES},
{_merge("customer", "CustomerID", _CUSTOMER_VERSION_COLUMNS, ["full_name", "city", "state_province"])},
{_merge("date", "Date", ["calendar_date"], [], fixed=_CALENDAR_COLUMNS)},
{_merge("product", "ProductID", ["product_id", "price"], ["description"])},
fact_image AS (
  SELECT batch_id, order_number,
         coalesce({key_lookup_sql("new_customer", "customer")}, 0) AS customer_key,
         coalesce({key_lookup_sql("new_date", "date")}, 0) AS date_key,
         order_datetime_utc AS datetime_utc,
         coalesce({key_lookup_sql("new_product", "product")}, 0) AS product_key,
         coalesce(order_amount, 0) AS amount
  FROM staged s),
fact_log AS (
  SELECT i.batch_id, 'FactOrder' AS table_name, i.order_number AS row_id, NULL::BIGINT AS row_key,
         '<OrderNumber>' || i.order_number || '</OrderNumber>' AS row_data,
         CASE WHEN f.order_number IS NULL AND row_number() OVER w = 1 THEN {INSERT}
              WHEN {_FACT_CHANGED} THEN {UPDATE} END AS change_type
  FROM fact_image i LEFT JOIN old_fact f ON f.order_number = i.order_number
  WINDOW w AS (PARTITION BY i.order_number ORDER BY i.batch_id)
  QUALIFY change_type IS NOT NULL),
new_fact AS (
  SELECT *, false AS is_new FROM old_fact ANTI JOIN staged USING (order_number)
  UNION ALL
  SELECT i.* EXCLUDE (batch_id), f.partition_info, f.order_number IS NULL
  FROM fact_image i LEFT JOIN old_fact f ON f.order_number = i.order_number
  QUALIFY row_number() OVER (PARTITION BY i.order_number ORDER BY i.batch_id DESC) = 1),
logged AS (
  SELECT (SELECT greatest(max(audit_seq), 0) FROM old_audit)
           + row_number() OVER (ORDER BY batch_id, table_name, row_id) AS audit_seq, *
  FROM (FROM customer_log UNION ALL FROM date_log UNION ALL FROM product_log
        UNION ALL FROM fact_log)),
new_star AS (
  SELECT * FROM (SELECT * EXCLUDE (is_new) FROM new_fact)
  LEFT JOIN (SELECT * RENAME (is_new AS customer_is_new) FROM new_customer) USING (customer_key)
  LEFT JOIN (SELECT * RENAME (is_new AS date_is_new) FROM new_date) USING (date_key)
  LEFT JOIN (SELECT * RENAME (is_new AS product_is_new) FROM new_product) USING (product_key))"""

_WAREHOUSE_TABLES = {
    "customer": "dim_customer",
    "date": "dim_date",
    "product": "dim_product",
    "fact": "fact_order",
    "audit": "change_audit",
}


def build_load_ctes(*existing_tables: str) -> str:
    """Build CTEs that load ``staged`` into a warehouse with only ``existing_tables`` populated.

    Defines ``new_customer``, ``new_date``, ``new_product`` and ``new_fact``, each with ``is_new``;
    ``logged``, the new audit entries; and ``new_star``, the facts joined to their dimensions.
    """

    def build_initial_state_cte(name: str, table: str) -> str:
        if table in existing_tables:
            return f"old_{name} AS (FROM {table})"
        seed = (
            f" UNION ALL BY NAME SELECT 0::BIGINT AS {name}_key"
            if name in JOIN_CONDITIONS
            else ""
        )
        return f"old_{name} AS (FROM {table} WHERE false{seed})"

    return ",\n".join(
        [
            *(
                build_initial_state_cte(name, table)
                for name, table in _WAREHOUSE_TABLES.items()
            ),
            _MERGE_CTES,
        ]
    )


INTO_NEW = build_load_ctes()
INTO_EXISTING = build_load_ctes(*_WAREHOUSE_TABLES.values())
INTO_EXISTING_STAR = build_load_ctes(
    "dim_customer", "dim_date", "dim_product", "fact_order"
)

STAR_CTE = """star AS (
  FROM fact_order LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_date USING (date_key)
  LEFT JOIN dim_product USING (product_key))"""

REPORT_COLUMNS = """calendar_year, month_name, datetime_utc, order_number, amount AS order_amount,
  full_name, address_line1, city, state_province, postal_code, product_id, description,
  price AS product_price"""

ORDER_DETAILS = """SELECT order_number, datetime_utc, amount, calendar_date, customer_id, full_name,
  address_line1, city, postal_code, state_province, product_id, description, price
FROM new_star"""

LOGGED_COUNTS = f"""count(*) FILTER (change_type = {INSERT}) AS inserted,
  count(*) FILTER (change_type = {UPDATE}) AS updated"""
