"""Reference SQL for the reporting jobs."""

from starloom.jobs.common_sql import REPORT_COLUMNS, STAR_CTE, month_start_sql, total

_MEASURES = f"count(*) AS orders, {total('amount')} AS revenue"

STAR_REPORT = f"""
SELECT {REPORT_COLUMNS},
       row_number() OVER (ORDER BY datetime_utc NULLS FIRST, order_number) AS line_number
FROM fact_order JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
JOIN dim_product USING (product_key)
ORDER BY line_number
"""

AUDIT_REPORT = """
SELECT *, row_number() OVER (ORDER BY table_name NULLS FIRST, audit_time, audit_seq) AS line_number
FROM change_audit ORDER BY line_number
"""

REVENUE_CALENDAR_ROLLUP = f"""
WITH {STAR_CTE}
SELECT CASE grouping(calendar_year, calendar_quarter, calendar_month)
         WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       calendar_year, calendar_quarter, calendar_month, {_MEASURES},
       count(DISTINCT customer_id) AS customers
FROM star GROUP BY ROLLUP (calendar_year, calendar_quarter, calendar_month) HAVING count(*) > 0
"""

REVENUE_BY_PLACE = f"""
WITH {STAR_CTE},
place AS (SELECT calendar_year, state_province, city, {_MEASURES} FROM star GROUP BY ALL)
SELECT p.*,
       p.revenue::DOUBLE / nullif(
         sum(p.revenue) OVER (PARTITION BY p.calendar_year, p.state_province), 0) AS state_share,
       earlier.revenue AS previous_revenue
FROM place p LEFT JOIN place earlier
  ON earlier.calendar_year = p.calendar_year - 1
  AND earlier.state_province IS NOT DISTINCT FROM p.state_province
  AND earlier.city IS NOT DISTINCT FROM p.city
"""

REVENUE_AS_WAS_AS_IS = f"""
WITH {STAR_CTE},
viewed AS (
  SELECT state_province, amount, true AS was FROM star
  UNION ALL
  SELECT if(customer_id IS NULL, state_province, first(state_province) OVER (
           PARTITION BY customer_id ORDER BY datetime_utc DESC NULLS LAST, order_number DESC)),
         amount, false
  FROM star)
SELECT state_province,
       count(*) FILTER (was) AS orders_as_was, {total("amount", "was")} AS revenue_as_was,
       count(*) FILTER (NOT was) AS orders_as_is, {total("amount", "NOT was")} AS revenue_as_is
FROM viewed GROUP BY ALL
"""

TOP_PRODUCTS_BY_QUARTER = f"""
WITH {STAR_CTE},
product AS (
  SELECT calendar_year, calendar_quarter, product_id,
         last(description ORDER BY product_key) AS description, {_MEASURES},
         count(DISTINCT product_key) AS price_versions
  FROM star
  WHERE calendar_year IS NOT NULL AND calendar_quarter IS NOT NULL AND product_id IS NOT NULL
  GROUP BY ALL)
SELECT calendar_year, calendar_quarter,
       (row_number() OVER (PARTITION BY calendar_year, calendar_quarter
                           ORDER BY revenue DESC, product_id))::INT AS revenue_rank,
       product_id, description, orders, revenue, price_versions
FROM product QUALIFY revenue_rank <= 10
"""

CUSTOMER_LIFETIME_VALUE = f"""
WITH {STAR_CTE},
buyer AS (
  SELECT customer_id, {_MEASURES}, min(datetime_utc) AS first_order_at,
         max(datetime_utc) AS last_order_at, count(DISTINCT customer_key) AS versions_used,
         count(DISTINCT product_id) AS products
  FROM star WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER w AS revenue_rank,
       (sum(revenue) OVER w)::DECIMAL(29,4) AS running_revenue
FROM buyer WINDOW w AS (ORDER BY revenue DESC, customer_id)
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {STAR_CTE},
dated AS (
  SELECT customer_id, amount, {month_start_sql("datetime_utc")} AS order_month,
         min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
  FROM star WHERE datetime_utc IS NOT NULL AND customer_id IS NOT NULL),
cohort AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL),
activity AS (
  SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
         count(DISTINCT customer_id) AS active_customers, {total("amount")} AS revenue
  FROM dated GROUP BY ALL)
SELECT *, active_customers / cohort_size AS retention FROM activity JOIN cohort USING (cohort_month)
"""

DAILY_REVENUE_TREND = f"""
WITH calendar AS (
  SELECT unnest(generate_series(min(datetime_utc)::DATE, max(datetime_utc)::DATE,
                                INTERVAL 1 DAY))::DATE AS calendar_date
  FROM fact_order),
daily AS (
  SELECT calendar_date, count(order_number) AS orders, {total("amount")} AS revenue
  FROM calendar LEFT JOIN fact_order ON datetime_utc::DATE = calendar_date GROUP BY ALL)
SELECT *,
       (sum(revenue) OVER (ORDER BY calendar_date ROWS 27 PRECEDING))::DECIMAL(29,4)
         AS revenue_28_days,
       (sum(revenue) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date))::DECIMAL(29,4)
         AS revenue_year_to_date
FROM daily
"""
