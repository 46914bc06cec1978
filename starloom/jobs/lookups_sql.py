"""SQL equivalents of the lookup diagnostic jobs."""

from starloom.jobs.common_sql import key_lookup_sql, round_to_minute_sql


def _match(name: str) -> str:
    return f"""CASE WHEN {name}_id IS NULL THEN 'no_id' WHEN {name} IS NOT NULL THEN 'found'
       WHEN {name}_id IN (SELECT {name}_id FROM dim_{name}) THEN 'new_version'
       ELSE 'new_id' END AS {name}_match"""


LOOKUP_DIMENSION_KEYS = f"""
WITH sent AS (
  SELECT DISTINCT * REPLACE ({round_to_minute_sql("order_datetime_utc")} AS order_datetime_utc)
  FROM change_feed),
found AS (
  SELECT *, {key_lookup_sql("dim_customer", "customer")} AS customer, {key_lookup_sql("dim_date", "date")} AS day,
         {key_lookup_sql("dim_product", "product")} AS product
  FROM sent s)
SELECT feed_seq, coalesce(customer, 0) AS customer_key, coalesce(day, 0) AS date_key,
       coalesce(product, 0) AS product_key, {_match("customer")}, {_match("product")},
       coalesce(order_amount, 0) AS amount
FROM found
"""

AMBIGUOUS_CUSTOMER_LOOKUPS = """
WITH staged AS (
  SELECT order_number, customer_id, customer_address_line1 AS address_line1,
         customer_postal_code AS postal_code
  FROM stage_change_set),
version AS (
  SELECT customer_id, address_line1, postal_code, count(customer_key) > 0 AS loaded
  FROM (FROM dim_customer UNION ALL BY NAME FROM staged) GROUP BY ALL)
SELECT s.*, count(*) AS matches, count(*) FILTER (loaded) AS loaded_matches
FROM staged s JOIN version USING (customer_id, address_line1) GROUP BY ALL HAVING count(*) > 1
"""

CONFLICTING_MEMBER_VALUES = """
WITH given AS (
  SELECT 'customer' AS dimension, customer_id AS natural_id,
         customer_address_line1 AS address_line1, customer_postal_code AS postal_code,
         NULL::DECIMAL(19,4) AS price,
         unnest(['full_name', 'city', 'state_province']) AS column_name,
         unnest([customer_full_name, customer_city, customer_state_province]) AS value
  FROM stage_change_set
  UNION ALL
  SELECT 'product', product_id, NULL, NULL, product_price, 'description', product_description
  FROM stage_change_set),
judged AS (
  SELECT *, min(value) OVER (
           PARTITION BY dimension, natural_id, address_line1, postal_code, price, column_name
         ) AS kept_value
  FROM given WHERE natural_id IS NOT NULL)
SELECT dimension, natural_id, address_line1, postal_code, price, column_name,
       count(DISTINCT value) AS distinct_values, kept_value,
       count(*) FILTER (value = kept_value) AS kept_rows,
       count(*) FILTER (value <> kept_value) AS other_rows
FROM judged GROUP BY ALL HAVING distinct_values > 1
"""
