"""Reference SQL for the recovery drills, whose results must match a load with no failures."""

from starloom.jobs.common_sql import (
    FROM_FEED,
    FROM_STAGE,
    INTO_EXISTING,
    INTO_NEW,
    LOGGED_COUNTS,
)

RETRY_FAILED_LOAD = f"""
WITH {FROM_STAGE}, {INTO_EXISTING},
size AS (
  SELECT 'DimCustomer' AS table_name, count(*) AS rows_after FROM new_customer
  UNION ALL SELECT 'DimDate', count(*) FROM new_date
  UNION ALL SELECT 'DimProduct', count(*) FROM new_product
  UNION ALL SELECT 'FactOrder', count(*) FROM new_fact)
SELECT table_name, {LOGGED_COUNTS}, rows_after
FROM size LEFT JOIN logged USING (table_name) GROUP BY ALL
"""

RESUME_FEED_LOAD = f"""
WITH {FROM_FEED}, {INTO_NEW} SELECT batch_id, table_name, {LOGGED_COUNTS} FROM logged GROUP BY ALL
"""


def _orders_after_batches_sql(prefix: str, batch_filter: str) -> str:
    output_cols = "datetime_utc", "amount", "customer_id", "full_name", "product_id"
    select_list = ", ".join(f"{column} AS {prefix}_{column}" for column in output_cols)
    return f"""(
WITH staged AS (FROM every_batch WHERE {batch_filter}), {INTO_NEW}
SELECT order_number, {select_list} FROM new_star)"""


ROLL_BACK_LOAD = f"""
WITH {FROM_FEED}, every_batch AS (FROM staged),
last_two AS (SELECT DISTINCT batch_id FROM change_feed ORDER BY batch_id DESC LIMIT 2)
SELECT *, true AS matches_first_load
FROM {_orders_after_batches_sql("reloaded", "true")}
LEFT JOIN {_orders_after_batches_sql("undone", "batch_id NOT IN (FROM last_two)")} USING (order_number)
"""
