"""SQL equivalents of the single-table merge jobs."""

from starloom.jobs.common_sql import (
    FROM_FEED,
    FROM_STAGE,
    INTO_EXISTING_STAR,
    DIMENSION_SOURCE_CTES,
    key_lookup_sql,
    build_load_ctes,
)


def _merge_outcome_sql(key_col: str, log_table: str) -> str:
    return f"""CASE WHEN is_new THEN 'inserted'
       WHEN {key_col} IN (SELECT row_id FROM {log_table}) THEN 'updated' ELSE 'unchanged' END AS outcome"""


def _merge_dimension_sql(name: str) -> str:
    return f"""
WITH {FROM_STAGE}, {build_load_ctes(f"dim_{name}")}
SELECT * EXCLUDE (is_new), {_merge_outcome_sql(f"{name}_key", f"{name}_log")} FROM new_{name}
"""


MERGE_DIM_CUSTOMER = _merge_dimension_sql("customer")
MERGE_DIM_DATE = _merge_dimension_sql("date")
MERGE_DIM_PRODUCT = _merge_dimension_sql("product")

MERGE_FACT_ORDER = f"""
WITH {FROM_STAGE}, {INTO_EXISTING_STAR}
SELECT f.* EXCLUDE (partition_info, is_new),
       if(customer_is_new, NULL, f.customer_key) AS known_customer_key,
       if(date_is_new, NULL, f.date_key) AS known_date_key,
       if(product_is_new, NULL, f.product_key) AS known_product_key,
       {_merge_outcome_sql("order_number", "fact_log")}
FROM new_fact f JOIN new_star USING (order_number)
"""

_KEY_BACKFILLS = " UNION ALL ".join(
    f"""
SELECT order_number, '{name}' AS dimension, {natural_id} AS natural_id, {date} AS calendar_date,
       {key_lookup_sql(f"dim_{name}", name)} AS known_key, n.{name}_key AS new_key
FROM staged s JOIN fact_order f USING (order_number) JOIN new_fact n USING (order_number)
WHERE f.{name}_key = 0 AND ({natural_id} IS NOT NULL OR {date} IS NOT NULL)"""
    for name, natural_id, date in (
        ("customer", "s.customer_id", "NULL::DATE"),
        ("date", "NULL::BIGINT", "s.order_datetime_utc::DATE"),
        ("product", "s.product_id", "NULL::DATE"),
    )
)

LATE_ARRIVING_DIMENSIONS = f"WITH {FROM_STAGE}, {INTO_EXISTING_STAR} {_KEY_BACKFILLS}"

_CUSTOMER_JOIN_CONDITION = """m.customer_id = o.customer_id
  AND m.address_line1 IS NOT DISTINCT FROM o.address_line1
  AND m.postal_code IS NOT DISTINCT FROM o.postal_code"""
_PRODUCT_JOIN_CONDITION = (
    "m.product_id = o.product_id AND m.price IS NOT DISTINCT FROM o.price"
)

_OVERWRITES = " UNION ALL ".join(
    f"""
SELECT 'dim_{name}' AS table_name, {name}_key AS row_key, '{column}' AS column_name,
       m.{column} AS old_value, o.{column} AS new_value
FROM dim_{name} m JOIN {name}_offer o ON {join_condition} WHERE old_value IS DISTINCT FROM new_value"""
    for name, join_condition, column in (
        ("customer", _CUSTOMER_JOIN_CONDITION, "full_name"),
        ("customer", _CUSTOMER_JOIN_CONDITION, "city"),
        ("customer", _CUSTOMER_JOIN_CONDITION, "state_province"),
        ("product", _PRODUCT_JOIN_CONDITION, "description"),
    )
)

PREVIEW_OVERWRITES = f"WITH {FROM_STAGE}, {DIMENSION_SOURCE_CTES} {_OVERWRITES}"

ASSIGN_SURROGATE_KEYS = f"""
WITH {FROM_FEED}, {DIMENSION_SOURCE_CTES},
unseen AS (
  SELECT customer_id, address_line1, postal_code, min(batch_id) AS first_batch_id
  FROM customer_offer o WHERE NOT EXISTS (FROM dim_customer m WHERE {_CUSTOMER_JOIN_CONDITION}) GROUP BY ALL)
SELECT (SELECT greatest(max(customer_key), 0) FROM dim_customer) + row_number() OVER (
         ORDER BY first_batch_id, customer_id, address_line1 NULLS FIRST, postal_code NULLS FIRST
       ) AS customer_key, *
FROM unseen
"""

MERGE_CUSTOMER_NAME_CITY_TRIGGER = f"""
WITH {FROM_FEED}, {DIMENSION_SOURCE_CTES},
step AS (
  SELECT *, lag([full_name, city]) OVER (
           PARTITION BY customer_id, address_line1, postal_code ORDER BY batch_id
         ) IS DISTINCT FROM [full_name, city] AS is_stored
  FROM customer_offer),
member AS (
  SELECT customer_id, address_line1, postal_code,
         last(full_name ORDER BY batch_id) AS full_name, last(city ORDER BY batch_id) AS city,
         last(step.state_province ORDER BY batch_id) FILTER (is_stored) AS state_province,
         count(*) FILTER (is_stored) - 1 AS overwrites,
         last(step.state_province ORDER BY batch_id) AS last_offered_state
  FROM step GROUP BY ALL)
SELECT *, last_offered_state IS DISTINCT FROM state_province AS state_lost FROM member
"""

LOAD_CONFIGURED_DIMENSION = f"""
WITH {FROM_FEED},
offer AS (
  SELECT batch_id, customer_postal_code AS postal_code, customer_city AS city,
         min(customer_state_province) AS state
  FROM staged WHERE customer_postal_code IS NOT NULL GROUP BY ALL),
step AS (
  SELECT *, lag(state, 1, state) OVER (PARTITION BY postal_code, city ORDER BY batch_id)
              IS DISTINCT FROM state AS changed
  FROM offer),
place AS (
  SELECT postal_code, city, last(state ORDER BY batch_id) AS state_province,
         min(batch_id) AS first_batch_id, count(*) FILTER (changed) AS overwrites
  FROM step GROUP BY ALL)
SELECT row_number() OVER (ORDER BY first_batch_id, postal_code, city NULLS FIRST) AS place_key, *
FROM place
UNION ALL BY NAME SELECT 0::BIGINT AS place_key
"""

MERGE_CUSTOMER_IGNORE_CASE = f"""
WITH {FROM_FEED},
spelled AS (
  SELECT batch_id, customer_id, customer_address_line1, customer_full_name,
         lower(rtrim(customer_address_line1, ' ')) AS address_folded,
         lower(rtrim(customer_postal_code, ' ')) AS postal_folded,
         lower(rtrim(customer_full_name, ' ')) AS name,
         lower(rtrim(customer_city, ' ')) AS city,
         lower(rtrim(customer_state_province, ' ')) AS state
  FROM staged WHERE customer_id IS NOT NULL),
offer AS (
  SELECT batch_id, customer_id, address_folded, postal_folded,
         [min(name), min(city), min(state)] AS offered,
         min(customer_address_line1) AS address_line1,
         first(customer_full_name ORDER BY name NULLS LAST, customer_full_name) AS full_name
  FROM spelled GROUP BY ALL),
stored AS (
  FROM offer QUALIFY offered IS DISTINCT FROM lag(offered) OVER (
    PARTITION BY customer_id, address_folded, postal_folded ORDER BY batch_id))
SELECT customer_id, address_folded, postal_folded,
       last(offered[1] ORDER BY batch_id) AS name_folded,
       last(offered[2] ORDER BY batch_id) AS city_folded,
       last(offered[3] ORDER BY batch_id) AS state_folded, count(*) - 1 AS overwrites,
       first(address_line1 ORDER BY batch_id) AS address_line1,
       last(full_name ORDER BY batch_id) AS full_name
FROM stored GROUP BY ALL
"""
