"""SQL equivalents of the jobs that build fact tables at additional grains."""

from starloom.jobs.common_sql import (
    FROM_FEED,
    STAR_CTE,
    double_to_money,
    month_start_sql,
    total,
)

# Excludes valid_from and valid_to, which depend on when the job runs.
ORDER_REVISIONS = f"""
WITH {FROM_FEED},
image AS (
  SELECT order_number, batch_id, {{
           'datetime_utc': order_datetime_utc, 'amount': coalesce(order_amount, 0),
           'customer_id': customer_id,
           'address_line1': if(customer_id IS NULL, NULL, customer_address_line1),
           'postal_code': if(customer_id IS NULL, NULL, customer_postal_code),
           'product_id': product_id, 'price': if(product_id IS NULL, NULL, product_price)}} AS held
  FROM staged),
news AS (
  FROM image
  QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY order_number ORDER BY batch_id))
SELECT order_number, row_number() OVER w AS revision, batch_id,
       lead(batch_id) OVER w AS next_batch_id, held.*
FROM news WINDOW w AS (PARTITION BY order_number ORDER BY batch_id)
"""

# Excludes allocated amounts, whose last digit may round up or down.
ORDER_PRODUCT_WEIGHTS = f"""
WITH pair AS (
  SELECT o_orderkey AS order_number, p_partkey AS product_id, p_name AS description,
         coalesce({double_to_money("o_totalprice")}, 0) AS order_amount,
         count(l_orderkey) AS line_count,
         sum(if(isfinite(l_extendedprice) AND l_extendedprice > 0, l_extendedprice, 0)) AS price
  FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey LEFT JOIN part ON p_partkey = l_partkey
  GROUP BY ALL)
SELECT * EXCLUDE (price),
       if(sum(price) OVER w > 0, price / sum(price) OVER w, 1 / count(*) OVER w) AS weight
FROM pair WINDOW w AS (PARTITION BY order_number)
"""

BUILD_CUSTOMER_MONTH_SNAPSHOT = f"""
WITH {STAR_CTE},
taken AS (
  SELECT *, {month_start_sql("datetime_utc")} AS month FROM star
  WHERE customer_id IS NOT NULL AND datetime_utc IS NOT NULL),
calendar AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS snapshot_month
  FROM taken)
SELECT customer_id, snapshot_month,
       last(customer_key ORDER BY datetime_utc, order_number) AS customer_key,
       last(state_province ORDER BY datetime_utc, order_number) AS state_province,
       count(*) FILTER (month = snapshot_month) AS orders,
       {total("amount", "month = snapshot_month")} AS revenue,
       count(*) AS orders_to_date, {total("amount")} AS revenue_to_date,
       max(datetime_utc) AS last_order_at,
       date_diff('month', max(month), snapshot_month)::INT AS idle_months
FROM taken JOIN calendar ON month <= snapshot_month GROUP BY customer_id, snapshot_month
"""
