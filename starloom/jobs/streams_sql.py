"""Reference SQL for the output of each streaming job after it has processed all input."""

from starloom.jobs.common_sql import (
    FROM_ENTRIES,
    FROM_FEED,
    INSERT,
    UPDATE,
    seconds_between_sql,
    total,
)
from starloom.jobs.loads_sql import LOAD_FEED_BATCHES

STREAM_CHANGE_SETS = LOAD_FEED_BATCHES

STREAM_ENTRY_VALIDATION = f"""
WITH {FROM_ENTRIES},
bad AS (
  SELECT entry_id, string_agg(column_name, ',' ORDER BY column_name) AS bad_columns
  FROM (SELECT entry_id, column_name FROM bad_value
        UNION ALL SELECT entry_id, 'order_number' FROM order_entries WHERE order_number IS NULL)
  GROUP BY ALL)
SELECT entry_id, if(bad_columns IS NULL, 'inbox', 'quarantine') AS route, bad_columns, order_number
FROM converted LEFT JOIN bad USING (entry_id)
"""

STREAM_FEED_INTAKE = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS sent_rows,
       count(*) FILTER (order_number IS NULL) AS no_order_number,
       count(*) FILTER (customer_id IS NULL) AS no_customer,
       count(*) FILTER (order_datetime_utc IS NULL) AS no_time,
       count(*) FILTER (product_id IS NULL) AS no_product, {total("order_amount")} AS amount
FROM (SELECT DISTINCT * FROM change_feed) GROUP BY ALL
"""

STREAM_NET_DAILY_REVENUE = f"""
WITH {FROM_FEED},
counted AS (FROM staged QUALIFY batch_id = max(batch_id) OVER (PARTITION BY order_number))
SELECT order_datetime_utc::DATE AS order_date, count(*) AS orders,
       {total("order_amount")} AS revenue,
       count(*) FILTER (customer_id IS NULL) AS unknown_customer_orders
FROM counted GROUP BY ALL
"""

STREAM_WAITING_ORDERS = f"""
WITH opened AS (
  SELECT order_number, min(received_at) AS opened_at FROM change_feed
  WHERE order_number IS NOT NULL AND customer_id IS NULL GROUP BY ALL)
SELECT o.order_number, opened_at, received_at AS resolved_at, customer_id,
       {seconds_between_sql("opened_at", "received_at")} AS wait_seconds
FROM opened o LEFT JOIN change_feed f
  ON f.order_number = o.order_number AND customer_id IS NOT NULL AND received_at > opened_at
QUALIFY row_number() OVER (PARTITION BY o.order_number ORDER BY received_at, feed_seq) = 1
"""

STREAM_NEW_PRICE_ALERTS = """
WITH known AS (
  SELECT product_id, 'new_price' AS kind, last(price ORDER BY product_key) AS known_price
  FROM dim_product GROUP BY ALL)
SELECT product_id, product_price AS price, coalesce(kind, 'new_product') AS kind, known_price,
       min(received_at) AS first_seen_at, count(DISTINCT feed_seq) AS sent_rows
FROM change_feed f LEFT JOIN known USING (product_id)
WHERE product_id IS NOT NULL AND NOT EXISTS (
  FROM dim_product m
  WHERE m.product_id = f.product_id AND m.price IS NOT DISTINCT FROM f.product_price)
GROUP BY ALL
"""

STREAM_AUDIT_ACTIVITY = f"""
SELECT (audit_time::DATE - days::INT)::TIMESTAMP AS window_start, table_name, count(*) AS entries,
       count(*) FILTER (change_type = {INSERT}) AS inserts,
       count(*) FILTER (change_type = {UPDATE}) AS overwrites
FROM (SELECT *, unnest(range(7)) AS days FROM change_audit) GROUP BY ALL
"""
