"""Reference SQL for the incremental refreshes, whose results must match a full rebuild."""

from starloom.jobs.common_sql import (
    FROM_STAGE,
    INTO_EXISTING_STAR,
    STAR_CTE,
    month_start_sql,
    total,
)

REFRESH_MONTHLY_REVENUE = f"""
WITH {FROM_STAGE}, {INTO_EXISTING_STAR}, {STAR_CTE},
moment AS (
  SELECT datetime_utc, state_province, amount, false AS loaded FROM star
  UNION ALL SELECT datetime_utc, state_province, amount, true FROM new_star)
SELECT {month_start_sql("datetime_utc")} AS order_month, state_province,
       count(*) FILTER (NOT loaded) AS orders_before,
       {total("amount", "NOT loaded")} AS revenue_before,
       count(*) FILTER (loaded) AS orders_after, {total("amount", "loaded")} AS revenue_after
FROM moment GROUP BY ALL
"""

REFRESH_STAR_EXPORT = f"""
WITH {FROM_STAGE}, {INTO_EXISTING_STAR}
SELECT order_number,
       CASE WHEN n.is_new THEN 'added'
            WHEN order_number IN (SELECT row_id FROM fact_log) THEN 'restated'
            WHEN n.customer_key IN (SELECT row_id FROM customer_log)
              OR n.product_key IN (SELECT row_id FROM product_log) THEN 'relabelled' END AS outcome,
       {month_start_sql("f.datetime_utc")} AS old_month, {month_start_sql("n.datetime_utc")} AS new_month
FROM new_fact n LEFT JOIN fact_order f USING (order_number) WHERE outcome IS NOT NULL
"""
