"""SQL equivalents of the end-to-end load jobs."""

from starloom.jobs.common_sql import (
    FROM_ENTRIES,
    FROM_FEED,
    FROM_STAGE,
    INTO_EXISTING,
    INTO_NEW,
    ORDER_DETAILS,
    REPORT_COLUMNS,
    double_to_money,
    key_lookup_sql,
    round_to_minute_sql,
)

BUILD_WAREHOUSE = f"""
WITH {FROM_FEED}, {INTO_NEW}
SELECT {REPORT_COLUMNS} FROM new_star ORDER BY datetime_utc NULLS FIRST, order_number
"""

WAREHOUSE_RESET = " UNION ALL ".join(
    f"""
SELECT table_name, column_name, ordinal_position::INT AS column_position,
       (SELECT count(*) FROM {table}) AS rows_before,
       starts_with(table_name, 'dim_')::BIGINT AS rows_after,
       (starts_with(table_name, 'dim_') AND ordinal_position = 1)::BIGINT AS filled_after
FROM information_schema.columns WHERE table_name = '{table}'"""
    for table in (
        "dim_customer",
        "dim_date",
        "dim_product",
        "fact_order",
        "stage_change_set",
        "change_audit",
    )
)

STAGE_ORDER_ENTRIES = f"""
WITH {FROM_ENTRIES} SELECT order_number, * EXCLUDE (order_number, batch_id) FROM staged
"""

PROCESS_CHANGE_SET = f"WITH {FROM_STAGE}, {INTO_EXISTING} {ORDER_DETAILS}"

LOAD_ORDER_ENTRIES = f"""
WITH {FROM_ENTRIES}, {INTO_EXISTING}
SELECT order_number, datetime_utc, amount, customer_id, product_id, price FROM new_star
"""

LOAD_FEED_BATCHES = f"WITH {FROM_FEED}, {INTO_EXISTING} {ORDER_DETAILS}"

LOAD_FROM_NORMALIZED_TABLES = f"""
SELECT o_orderkey AS order_number, {round_to_minute_sql("o_orderdate")} AS datetime_utc,
       year(datetime_utc)::INT AS calendar_year, monthname(datetime_utc) AS month_name,
       coalesce({double_to_money("o_totalprice")}, 0) AS order_amount,
       c_custkey AS customer_id, c_name AS full_name, n_name AS city, r_name AS state_province,
       p_partkey AS product_id, p_name AS description,
       {double_to_money("p_retailprice")} AS product_price
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
LEFT JOIN (SELECT l_orderkey, min(l_partkey) AS first_part FROM lineitem GROUP BY ALL)
  ON l_orderkey = o_orderkey
LEFT JOIN part ON p_partkey = first_part
"""

INSERT_FACTS_WITH_DEFAULTS = """
WITH defaulted AS (
  SELECT DISTINCT * REPLACE (coalesce(customer_key, 0) AS customer_key,
                             coalesce(date_key, 0) AS date_key,
                             coalesce(product_key, 0) AS product_key)
  FROM legacy_fact)
SELECT *, NULL::BLOB AS partition_info FROM defaulted
WHERE order_number IS NOT NULL AND amount IS NOT NULL
  AND (customer_key = 0 OR customer_key IN (SELECT customer_key FROM legacy_customer))
  AND (date_key = 0 OR date_key IN (SELECT date_key FROM dim_date))
  AND (product_key = 0 OR product_key IN (SELECT product_key FROM legacy_product))
QUALIFY count(*) OVER (PARTITION BY order_number) = 1
"""

CONSOLIDATE_LEGACY_MART = f"""
WITH added AS (
  FROM (SELECT DISTINCT * FROM legacy_fact) ANTI JOIN fact_order USING (order_number)
  WHERE order_number IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_number) = 1),
customer_version AS (
  FROM (SELECT DISTINCT customer_key, customer_id, address_line1 AS customer_address_line1,
               postal_code AS customer_postal_code FROM legacy_customer)
  QUALIFY count(*) OVER (PARTITION BY customer_key) = 1 AND customer_id IS NOT NULL),
product_version AS (
  FROM (SELECT DISTINCT product_key, product_id, price AS product_price FROM legacy_product)
  QUALIFY count(*) OVER (PARTITION BY product_key) = 1 AND product_id IS NOT NULL),
staged AS (
  FROM added LEFT JOIN customer_version USING (customer_key)
  LEFT JOIN product_version USING (product_key))
SELECT order_number, datetime_utc, coalesce(amount, 0) AS amount, customer_id,
       customer_address_line1 AS address_line1, customer_postal_code AS postal_code,
       product_id, product_price AS price,
       if(customer_id IS NULL, 0, {key_lookup_sql("dim_customer", "customer")}) AS known_customer_key,
       if(product_id IS NULL, 0, {key_lookup_sql("dim_product", "product")}) AS known_product_key
FROM staged s
"""
