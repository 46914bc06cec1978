"""Reference SQL for the data quality checks."""

from starloom.jobs.common_sql import (
    FROM_ENTRIES,
    FROM_FEED,
    INSERT,
    EXCEEDS_MAX_LENGTH,
    UPDATE,
    month_start_sql,
    total,
)

QUARANTINE_FEED_ROWS = f"""
WITH {FROM_FEED},
refused AS (
  SELECT feed_seq, batch_id, order_number, deliveries,
         CASE WHEN order_number IS NULL THEN 'missing_order_number'
              WHEN {EXCEEDS_MAX_LENGTH} THEN 'too_long' ELSE 'duplicate_order' END AS reason
  FROM sent ANTI JOIN accepted USING (feed_seq))
SELECT r.feed_seq, batch_id, order_number, reason,
       if(reason = 'duplicate_order', a.feed_seq, NULL) AS kept_seq, r.deliveries
FROM refused r LEFT JOIN accepted a USING (batch_id, order_number)
"""

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM {table} t WHERE {key} IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
    for table, key in (
        ("legacy_customer", "customer_key"),
        ("legacy_product", "product_key"),
        ("legacy_fact", "order_number"),
    )
)

CHECK_VERSION_KEYS = """
SELECT 'legacy_customer' AS table_name, customer_id AS natural_id, address_line1, postal_code,
       NULL::DECIMAL(19,4) AS price, count(*) AS row_count,
       count(DISTINCT customer_key) AS distinct_keys, min(customer_key) AS lowest_key
FROM legacy_customer GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'legacy_product', product_id, NULL, NULL, price, count(*), count(DISTINCT product_key),
       min(product_key)
FROM legacy_product GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
SELECT order_number, '{key}' AS column_name, {key} AS missing_key, count(*) AS fact_rows
FROM legacy_fact ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY ALL"""
    for table, key in (
        ("legacy_customer", "customer_key"),
        ("dim_date", "date_key"),
        ("legacy_product", "product_key"),
    )
)

CHECK_REQUIRED_COLUMNS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_rows, null_rows = 0 AS passed
FROM {table}"""
    for table, columns in {
        "change_feed": ["order_number"],
        "legacy_customer": ["customer_key"],
        "legacy_product": ["product_key"],
        "legacy_fact": [
            "order_number",
            "customer_key",
            "date_key",
            "product_key",
            "amount",
        ],
    }.items()
    for column in columns
)

CHECK_ENTRY_DOMAINS = f"WITH {FROM_ENTRIES} FROM bad_value"


def _duplicate_check_sql(columns: str) -> str:
    return f"GROUP BY {columns} HAVING count(*) > 1"


def _null_check_sql(*columns: str) -> str:
    return "WHERE " + " OR ".join(f"{column} IS NULL" for column in columns)


def _length_check_sql(**widths: int) -> str:
    return "WHERE " + " OR ".join(
        f"length(rtrim({name}, ' ')) > {n}" for name, n in widths.items()
    )


_FOREIGN_KEY_CHECK = "WHERE " + " OR ".join(
    f"{name}_key NOT IN (SELECT {name}_key FROM dim_{name})"
    for name in ("customer", "date", "product")
)

_CONSTRAINT_CHECKS = {
    "dim_customer": {
        "primary_key": _duplicate_check_sql("customer_key"),
        "required": _null_check_sql("customer_key"),
        "width": _length_check_sql(
            full_name=64, address_line1=32, city=32, postal_code=16, state_province=32
        ),
        "version_key": _duplicate_check_sql("customer_id, address_line1, postal_code"),
    },
    "dim_date": {
        "primary_key": _duplicate_check_sql("date_key"),
        "required": _null_check_sql("date_key"),
        "width": _length_check_sql(month_name=32),
        "version_key": _duplicate_check_sql("calendar_date"),
    },
    "dim_product": {
        "primary_key": _duplicate_check_sql("product_key"),
        "required": _null_check_sql("product_key"),
        "width": _length_check_sql(description=64),
        "version_key": _duplicate_check_sql("product_id, price"),
    },
    "fact_order": {
        "primary_key": _duplicate_check_sql("order_number"),
        "required": _null_check_sql(
            "order_number", "customer_key", "date_key", "product_key", "amount"
        ),
        "foreign_keys": _FOREIGN_KEY_CHECK,
    },
    "stage_change_set": {
        "primary_key": _duplicate_check_sql("order_number"),
        "required": _null_check_sql("order_number"),
        "width": f"WHERE {EXCEEDS_MAX_LENGTH}",
    },
    "change_audit": {
        "primary_key": _duplicate_check_sql("audit_seq"),
        "required": _null_check_sql("audit_seq", "audit_time"),
        "width": _length_check_sql(change_type=32, table_name=128),
    },
}

VERIFY_WAREHOUSE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations, violations = 0 AS passed
FROM (SELECT 1 FROM {table} {violation_clause})"""
    for table, rules in _CONSTRAINT_CHECKS.items()
    for rule, violation_clause in rules.items()
)

RECONCILE_AUDIT_LOG = f"""
WITH stored AS (
  SELECT 'DimCustomer' AS table_name, customer_key AS row_id, true AS found FROM dim_customer
  UNION ALL SELECT 'DimDate', date_key, true FROM dim_date
  UNION ALL SELECT 'DimProduct', product_key, true FROM dim_product
  UNION ALL SELECT 'FactOrder', order_number, true FROM fact_order),
entry AS (
  SELECT table_name,
         if(table_name = 'FactOrder',
            try_cast(regexp_extract(row_data, '^<OrderNumber>(-?[0-9]+)</OrderNumber>$', 1)
                     AS BIGINT),
            row_key) AS row_id,
         count(*) FILTER (change_type = {INSERT}) AS added,
         count(*) FILTER (change_type = {UPDATE}) AS overwritten
  FROM change_audit WHERE table_name IN ('DimCustomer', 'DimDate', 'DimProduct', 'FactOrder')
  GROUP BY ALL)
SELECT table_name, row_id,
       CASE WHEN row_id IS NULL THEN 'unreadable'
            WHEN found IS NULL THEN 'row_missing'
            WHEN coalesce(added, 0) = 0 AND (row_id <> 0 OR table_name = 'FactOrder')
              THEN 'insert_not_logged'
            WHEN added > 1 THEN 'insert_logged_twice' END AS problem,
       coalesce(added, 0) AS inserts, coalesce(overwritten, 0) AS updates
FROM stored FULL JOIN entry USING (table_name, row_id) WHERE problem IS NOT NULL
"""

UNUSED_MEMBERS = """
SELECT 'date' AS dimension, date_key AS member_key, NULL::BIGINT AS natural_id, calendar_date,
       false AS id_in_use
FROM dim_date ANTI JOIN fact_order USING (date_key) WHERE date_key <> 0""" + "".join(
    f"""
UNION ALL
SELECT '{name}', {name}_key, {name}_id, NULL,
       EXISTS (FROM dim_{name} other JOIN fact_order USING ({name}_key)
               WHERE other.{name}_id = m.{name}_id)
FROM dim_{name} m ANTI JOIN fact_order USING ({name}_key) WHERE {name}_key <> 0"""
    for name in ("customer", "product")
)

_MEMBER_STATUSES = " UNION ALL ".join(
    f"""
  SELECT {month_start_sql("datetime_utc")} AS order_month, '{name}' AS dimension,
         CASE WHEN f.{name}_key = 0 THEN 'unknown' WHEN m.{name}_key IS NULL THEN 'orphan'
              WHEN ({all_columns}) IS NULL THEN 'partial' ELSE 'complete' END AS status,
         count(*) AS orders, {total("amount")} AS revenue
  FROM fact_order f LEFT JOIN dim_{name} m ON m.{name}_key = f.{name}_key GROUP BY ALL"""
    for name, all_columns in {
        "customer": "full_name || address_line1 || city || postal_code || state_province"
        " || customer_id",
        "product": "description || price || product_id",
    }.items()
)

UNKNOWN_MEMBER_EXPOSURE = f"""
SELECT *, orders / sum(orders) OVER (PARTITION BY order_month, dimension) AS order_share
FROM ({_MEMBER_STATUSES})
"""


def _candidate_violations_sql(
    candidate: str, customers: str, products: str, facts: str
) -> str:
    def exceeds_length(**widths: int) -> str:
        return " OR ".join(
            f"length(rtrim({name}, ' ')) > {width}" for name, width in widths.items()
        )

    def is_duplicate(columns: str) -> str:
        return f"count(*) OVER (PARTITION BY {columns}) > 1"

    customer_length_check = exceeds_length(
        full_name=64, address_line1=32, city=32, postal_code=16, state_province=32
    )
    rules = {
        (customers, "customer_key"): [
            customer_length_check,
            is_duplicate("customer_id, address_line1, postal_code"),
        ],
        ("dim_date", "date_key"): [
            exceeds_length(month_name=32),
            is_duplicate("calendar_date"),
        ],
        (products, "product_key"): [
            exceeds_length(description=64),
            is_duplicate("product_id, price"),
        ],
    }
    fk_checks = [
        f"NOT EXISTS (FROM {table} m WHERE m.{key} = t.{key})" for table, key in rules
    ]
    rules[facts, "order_number"] = ["amount IS NULL", *fk_checks]
    return " UNION ALL ".join(
        f"""SELECT '{candidate}' AS candidate, '{table}' AS table_name, count(*) AS offered_rows,
                   count(*) FILTER (offends) AS offending_rows
            FROM (SELECT {key} IS NULL OR {is_duplicate(key)} OR {" OR ".join(checks)} AS offends
                  FROM {table} t)"""
        for (table, key), checks in rules.items()
    )


ADOPT_TABLES_STRICTLY = f"""
WITH judged AS (
  SELECT *, sum(offending_rows) OVER (PARTITION BY candidate) = 0 AS adopted
  FROM ({_candidate_violations_sql("current", "dim_customer", "dim_product", "fact_order")}
        UNION ALL {_candidate_violations_sql("legacy", "legacy_customer", "legacy_product", "legacy_fact")}))
SELECT *, if(adopted, offered_rows, 0) AS stored_rows FROM judged
"""
