"""Reference SQL for the history reconstruction jobs."""

from starloom.jobs.common_sql import INSERT, STAR_CTE, UPDATE, total

CUSTOMER_VERSION_PERIODS = f"""
WITH version AS (
  SELECT customer_key, customer_id, min(audit_time) FILTER (change_type = {INSERT}) AS valid_from,
         count(*) FILTER (change_type = {UPDATE}) AS overwrites,
         max(audit_time) FILTER (change_type = {UPDATE}) AS last_overwritten_at
  FROM dim_customer LEFT JOIN change_audit ON table_name = 'DimCustomer' AND row_key = customer_key
  WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_key, customer_id, row_number() OVER w AS version_number, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(customer_key) OVER w IS NULL AS is_newest,
       overwrites, last_overwritten_at
FROM version WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, customer_key)
"""

CURRENT_CUSTOMER_VIEW = """
WITH newest AS (
  FROM dim_customer LEFT JOIN fact_order USING (customer_key)
  QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY datetime_utc DESC NULLS LAST, order_number DESC NULLS LAST, customer_key DESC) = 1)
SELECT m.customer_key, customer_id, m.full_name, n.customer_key AS current_key,
       n.full_name AS current_name, n.address_line1 AS current_address_line1,
       n.postal_code AS current_postal_code, m.customer_key = n.customer_key AS is_current,
       m.full_name IS DISTINCT FROM n.full_name AS name_is_stale
FROM dim_customer m JOIN newest n USING (customer_id)
"""

CUSTOMER_MOVE_FLOWS = f"""
WITH {STAR_CTE},
step AS (
  SELECT customer_id, lag(state_province) OVER w AS from_state, state_province AS to_state,
         lag(customer_key) OVER w <> customer_key AS is_move,
         row_number() OVER (PARTITION BY customer_key ORDER BY datetime_utc, order_number) > 1
           AS seen_before
  FROM star
  WHERE datetime_utc IS NOT NULL AND customer_id IS NOT NULL AND address_line1 IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY datetime_utc, order_number))
SELECT from_state, to_state, count(*) AS moves, count(*) FILTER (seen_before) AS return_moves,
       count(DISTINCT customer_id) AS customers
FROM step WHERE is_move GROUP BY ALL
"""

_PRICED_ORDERS_CTES = f"""{STAR_CTE},
priced AS (
  FROM star WHERE datetime_utc IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL)"""

PRODUCT_PRICE_CHANGES = f"""
WITH {_PRICED_ORDERS_CTES},
step AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER (
           PARTITION BY product_id ORDER BY datetime_utc, order_number) AS starts
  FROM priced),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (
           PARTITION BY product_id ORDER BY datetime_utc, order_number) AS spell_number
  FROM step)
SELECT product_id, spell_number, price,
       lag(price) OVER (PARTITION BY product_id ORDER BY spell_number) AS previous_price,
       min(datetime_utc) AS first_order_at, max(datetime_utc) AS last_order_at,
       count(*) AS orders, {total("amount")} AS revenue
FROM numbered GROUP BY product_id, spell_number, price
"""

ORDERS_OFF_NEWEST_PRICE = f"""
WITH {_PRICED_ORDERS_CTES},
known AS (
  SELECT product_id, product_key AS newest_key, price AS newest_price,
         min(audit_time) AS known_since
  FROM dim_product JOIN change_audit ON row_key = product_key
  WHERE table_name = 'DimProduct' AND change_type = {INSERT} AND price IS NOT NULL GROUP BY ALL)
SELECT order_number, product_id, price AS booked_price, newest_key, newest_price, known_since
FROM priced JOIN known USING (product_id) WHERE known_since <= datetime_utc
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY known_since DESC, newest_key DESC) = 1
  AND newest_price <> price
"""
