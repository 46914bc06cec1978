"""Reference SQL for the output of each individual load step."""

from starloom.jobs.common_sql import (
    FROM_ENTRIES,
    FROM_FEED,
    FROM_STAGE,
    INTO_EXISTING,
    INTO_NEW,
    JOIN_CONDITIONS,
    REPORT_COLUMNS,
    TEXT_WIDTHS,
    key_lookup_sql,
)

_LOAD_CTES = f"WITH {FROM_STAGE}, {INTO_EXISTING}"
_AUDIT_COLUMNS = "change_type, table_name, row_key, row_data"
_IS_STAGED = f"EXISTS (FROM stage_change_set s WHERE {JOIN_CONDITIONS['customer']})"

WAREHOUSE_INIT = f"""
{_LOAD_CTES}
SELECT 'dim_customer' AS table_name, count(*) AS row_count, (FROM last_customer_key) AS last_key
FROM dim_customer
UNION ALL SELECT 'dim_date', count(*), (FROM last_date_key) FROM dim_date
UNION ALL SELECT 'dim_product', count(*), (FROM last_product_key) FROM dim_product
UNION ALL SELECT 'fact_order', count(*), NULL FROM fact_order
UNION ALL SELECT 'stage_change_set', count(*), NULL FROM stage_change_set
UNION ALL SELECT 'change_audit', count(*), greatest(max(audit_seq), 0) FROM change_audit
"""

SEED_UNKNOWN_MEMBERS = """
FROM legacy_product
UNION ALL BY NAME
SELECT 0::BIGINT AS product_key WHERE NOT EXISTS (FROM legacy_product m WHERE m.product_key = 0)
"""

TABLE_WRITE_SCAN = "SELECT * FROM fact_order"

STAGE_CHANGES = f"""
WITH {FROM_ENTRIES}
FROM stage_change_set
UNION ALL BY NAME
SELECT * EXCLUDE (entry_id, batch_id) FROM staged ANTI JOIN stage_change_set USING (order_number)
"""

STAGE_CLEAR = _LOAD_CTES + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
       (SELECT count(*) FROM {after_load}) AS rows_after"""
    for table, after_load in {
        "dim_customer": "new_customer",
        "dim_date": "new_date",
        "dim_product": "new_product",
        "fact_order": "new_fact",
        "stage_change_set": "stage_change_set WHERE false",
        "change_audit": "(FROM change_audit UNION ALL BY NAME FROM logged)",
    }.items()
)

FACT_DEFAULTS = """
SELECT * REPLACE (coalesce(customer_key, 0) AS customer_key, coalesce(date_key, 0) AS date_key,
                  coalesce(product_key, 0) AS product_key),
       NULL::BLOB AS partition_info
FROM legacy_fact
"""

PROJECT_DIMENSION = """
SELECT order_number, customer_id, customer_address_line1 AS address_line1,
       customer_postal_code AS postal_code, customer_full_name AS full_name,
       customer_city AS city, customer_state_province AS state_province
FROM stage_change_set
"""

FILTER_KNOWN_IDS = f"{PROJECT_DIMENSION} WHERE customer_id IS NOT NULL"

DEDUP_CUSTOMERS = f"{_LOAD_CTES} SELECT * EXCLUDE (batch_id) FROM customer_offer"
DEDUP_PRODUCTS = f"{_LOAD_CTES} SELECT * EXCLUDE (batch_id) FROM product_offer"
DISTINCT_DATES = f"{_LOAD_CTES} SELECT * EXCLUDE (batch_id) FROM date_offer"

NULL_SAFE_MATCH = f"SELECT * FROM dim_customer m WHERE {_IS_STAGED}"

DETECT_CHANGES = f"""
{_LOAD_CTES}
SELECT customer_key, customer_key IN (SELECT row_id FROM customer_log) AS is_changed
FROM dim_customer m WHERE {_IS_STAGED}
"""

CLASSIFY_CHANGES = f"""
{_LOAD_CTES}
SELECT * EXCLUDE (is_new) REPLACE (if(is_new, NULL, m.customer_key) AS customer_key),
       CASE WHEN is_new THEN 'inserted'
            WHEN m.customer_key IN (SELECT row_id FROM customer_log) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM new_customer m WHERE {_IS_STAGED}
"""


def _inserted(entity: str) -> str:
    return f"{_LOAD_CTES} SELECT * EXCLUDE (is_new) FROM new_{entity} WHERE is_new"


def _updated_rows_sql(entity: str, key_column: str) -> str:
    return f"""{_LOAD_CTES} SELECT * EXCLUDE (is_new) FROM new_{entity}
WHERE NOT is_new AND {key_column} IN (SELECT row_id FROM {entity}_log)"""


SCD2_CUSTOMER = _inserted("customer")
SCD2_PRODUCT = _inserted("product")
FACT_INSERT = _inserted("fact")
SCD1_CUSTOMER = _updated_rows_sql("customer", "customer_key")
SCD1_PRODUCT = _updated_rows_sql("product", "product_key")
FACT_RESTATE = _updated_rows_sql("fact", "order_number")


def _lookup_stored_keys_sql(dimension: str) -> str:
    key_expr = key_lookup_sql(f"dim_{dimension}", dimension)
    return f"SELECT order_number, {key_expr} AS {dimension}_key FROM stage_change_set s"


LOOKUP_CUSTOMER_KEY = _lookup_stored_keys_sql("customer")
LOOKUP_DATE_KEY = _lookup_stored_keys_sql("date")
LOOKUP_PRODUCT_KEY = _lookup_stored_keys_sql("product")

RESOLVE_FACTS = f"""
{_LOAD_CTES}
SELECT order_number, customer_key, date_key, product_key, datetime_utc, amount FROM fact_image
"""

AUDIT_DIMENSION_CHANGES = (
    f"{_LOAD_CTES} SELECT {_AUDIT_COLUMNS} FROM logged WHERE table_name <> 'FactOrder'"
)
AUDIT_FACT_CHANGES = f"{_LOAD_CTES} SELECT {_AUDIT_COLUMNS} FROM fact_log"
AUDIT_SEQUENCE = f"{_LOAD_CTES} SELECT audit_seq, {_AUDIT_COLUMNS} FROM logged"

LOAD_BATCHES = f"WITH {FROM_FEED}, {INTO_NEW} SELECT * EXCLUDE (is_new) FROM new_fact"

RETRY_BATCH = f"{_LOAD_CTES} SELECT 1 AS attempt, count(*) AS logged FROM logged UNION ALL SELECT 2, 0"

STAR_JOIN = f"""
SELECT {REPORT_COLUMNS}
FROM fact_order JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
JOIN dim_product USING (product_key)
"""

CHECK_PRIMARY_KEY = """
SELECT batch_id, order_number, count(DISTINCT feed_seq) AS row_count
FROM change_feed GROUP BY ALL HAVING order_number IS NULL OR row_count > 1
"""

CHECK_SCD_KEY = """
SELECT customer_id, address_line1, postal_code, count(*) AS row_count,
       count(DISTINCT customer_key) AS distinct_keys, min(customer_key) AS lowest_key
FROM legacy_customer GROUP BY ALL HAVING row_count > 1
"""

CHECK_NOT_NULL = """
SELECT * FROM legacy_fact
WHERE order_number IS NULL OR customer_key IS NULL OR date_key IS NULL OR product_key IS NULL
  OR amount IS NULL
"""

CHECK_DOMAINS = " UNION ".join(
    f"""
SELECT feed_seq, '{name}' AS column_name, 'too_long' AS problem, {name} AS raw_value
FROM change_feed WHERE length(rtrim({name}, ' ')) > {width}"""
    for name, width in TEXT_WIDTHS.items()
)
