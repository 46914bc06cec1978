"""SQL equivalents of the change feed history jobs."""

from starloom.jobs.common_sql import (
    FROM_FEED,
    INTO_NEW,
    DIMENSION_SOURCE_CTES,
    month_start_sql,
    seconds_between_sql,
    total,
)

EARLY_ARRIVING_FACTS = f"""
WITH {FROM_FEED},
image AS (
  SELECT order_number, batch_id, customer_id IS NULL AS unknown_customer,
         order_datetime_utc IS NULL AS unknown_date, product_id IS NULL AS unknown_product,
         coalesce(order_amount, 0) AS amount,
         NOT (unknown_customer OR unknown_date OR unknown_product) AS complete
  FROM accepted),
run AS (
  SELECT *, count(*) FILTER (complete) OVER (PARTITION BY order_number ORDER BY batch_id) AS repairs
  FROM image)
SELECT order_number, unknown_customer, unknown_date, unknown_product, amount,
       min(batch_id) FILTER (NOT complete) OVER (PARTITION BY order_number, repairs)
         AS since_batch_id,
       repairs > 0 AS was_complete
FROM run QUALIFY batch_id = max(batch_id) OVER (PARTITION BY order_number) AND NOT complete
"""

PARTIAL_MEMBERS = f"""
WITH {FROM_FEED}, {DIMENSION_SOURCE_CTES},
labelled AS (
  SELECT 'customer' AS dimension, customer_id AS natural_id, address_line1, postal_code,
         NULL::DECIMAL(19,4) AS price, batch_id, full_name AS label
  FROM customer_offer
  UNION ALL
  SELECT 'product', product_id, NULL, NULL, price, batch_id, description FROM product_offer)
SELECT dimension, natural_id, address_line1, postal_code, price, min(batch_id) AS created_batch_id,
       min(batch_id) FILTER (label IS NOT NULL) AS filled_batch_id,
       last(label ORDER BY batch_id) AS final_label
FROM labelled GROUP BY ALL HAVING first(label ORDER BY batch_id) IS NULL
"""

ORDER_RESTATEMENTS = f"""
WITH {FROM_FEED},
image AS (
  SELECT order_number, batch_id,
         {{'month': {month_start_sql("order_datetime_utc")}, 'amount': coalesce(order_amount, 0)}} AS now
  FROM staged),
stored AS (
  SELECT order_number, {{'month': {month_start_sql("datetime_utc")}, 'amount': amount}} AS fact
  FROM fact_order),
step AS (
  SELECT batch_id, now,
         coalesce(lag(now) OVER (PARTITION BY order_number ORDER BY batch_id), fact) AS earlier
  FROM image LEFT JOIN stored USING (order_number) QUALIFY now IS DISTINCT FROM earlier),
entry AS (
  SELECT batch_id, now.month AS order_month, now.amount, true AS books FROM step
  UNION ALL
  SELECT batch_id, earlier.month, earlier.amount, false FROM step WHERE earlier IS NOT NULL)
SELECT batch_id, order_month,
       count(*) FILTER (books) AS booked_orders, {total("amount", "books")} AS booked_amount,
       count(*) FILTER (NOT books) AS reversed_orders,
       {total("amount", "NOT books")} AS reversed_amount,
       {total("if(books, amount, -amount)")} AS net_amount
FROM entry GROUP BY ALL
"""

ARRIVAL_DELAY_BY_BATCH = f"""
WITH {FROM_FEED},
arrival AS (
  SELECT batch_id, {seconds_between_sql("order_datetime_utc", "received_at")} AS delay,
         if(batch_id > min(batch_id) OVER (PARTITION BY order_number)
            OR order_number IN (SELECT order_number FROM fact_order), 'resend', 'new') AS kind
  FROM accepted),
ranked AS (
  SELECT *, count(delay) OVER (PARTITION BY batch_id, kind ORDER BY delay) AS reached,
         count(delay) OVER (PARTITION BY batch_id, kind) AS dated
  FROM arrival)
SELECT batch_id, kind, count(*) AS row_count, count(*) FILTER (delay IS NULL) AS undated_rows,
       count(*) FILTER (delay > 86400) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
       min(delay) FILTER (reached * 100 >= dated * 50) AS p50_seconds,
       min(delay) FILTER (reached * 100 >= dated * 95) AS p95_seconds
FROM ranked GROUP BY ALL
"""

WAREHOUSE_AS_OF_BATCH = f"""
WITH cut_off AS (SELECT quantile_disc(DISTINCT batch_id, 0.5) FROM change_feed),
whole_feed AS (WITH {FROM_FEED} FROM staged),
staged AS (FROM whole_feed WHERE batch_id <= (FROM cut_off)),
{INTO_NEW}
SELECT order_number, (FROM cut_off) AS as_of_batch_id, datetime_utc, amount, customer_id,
       full_name, product_id, description
FROM new_star
"""

PRODUCT_SWAPS = f"""
WITH {FROM_FEED},
step AS (
  SELECT order_number, lag(product_id) OVER w AS from_product_id, product_id AS to_product_id,
         coalesce(order_amount, 0) - coalesce(lag(order_amount) OVER w, 0) AS difference
  FROM accepted WINDOW w AS (PARTITION BY order_number ORDER BY batch_id))
SELECT from_product_id, to_product_id, count(*) AS swaps, count(DISTINCT order_number) AS orders,
       {total("difference")} AS amount_change
FROM step WHERE from_product_id <> to_product_id GROUP BY ALL
"""
