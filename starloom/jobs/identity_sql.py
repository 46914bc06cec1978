"""SQL equivalents of the customer identity resolution jobs."""

from starloom.jobs.common_sql import folded, total

_NORMALIZED_CUSTOMERS_CTE = f"""folded AS (
  SELECT customer_key, customer_id, {folded("full_name")} AS name,
         {folded("address_line1")} AS address, {folded("postal_code")} AS postal
  FROM dim_customer WHERE customer_id IS NOT NULL)"""

COLLAPSE_SPELLING_VERSIONS = f"""
WITH {_NORMALIZED_CUSTOMERS_CTE}
SELECT customer_key AS removed_key,
       min(customer_key) OVER (PARTITION BY customer_id, address, postal) AS surviving_key,
       customer_id,
       (SELECT count(*) FROM fact_order f WHERE f.customer_key = m.customer_key) AS moved_facts
FROM folded m QUALIFY removed_key <> surviving_key
"""


def _single_byte_encode_sql(column: str) -> str:
    """Map each code point in a name pair to one byte, as DuckDB measures edit distance in bytes."""
    return f"array_to_string([chr(list_position(alphabet, c)) FOR c IN split({column}, '')], '')"


DUPLICATE_CUSTOMER_CANDIDATES = f"""
WITH {_NORMALIZED_CUSTOMERS_CTE},
resident AS (FROM folded WHERE name <> '' AND address <> '' AND postal <> ''),
pair AS (
  SELECT a.customer_id AS lower_id, b.customer_id AS higher_id, address, postal, a.name AS one,
         b.name AS other, list_distinct(split(a.name || b.name, '')) AS alphabet
  FROM resident a JOIN resident b USING (address, postal) WHERE a.customer_id < b.customer_id),
measured AS (
  SELECT *, levenshtein({_single_byte_encode_sql("one")}, {_single_byte_encode_sql("other")}) AS edits FROM pair)
SELECT lower_id, higher_id, min(edits)::INT AS name_distance,
       count(DISTINCT (address, postal)) AS shared_addresses
FROM measured WHERE edits <= 2 GROUP BY ALL
"""

MATCH_UNKNOWN_CUSTOMERS = f"""
WITH {_NORMALIZED_CUSTOMERS_CTE},
anonymous AS (
  SELECT DISTINCT feed_seq, order_number, {folded("customer_full_name")} AS name,
         {folded("customer_address_line1")} AS address, {folded("customer_postal_code")} AS postal
  FROM change_feed
  WHERE order_number IS NOT NULL AND customer_id IS NULL AND name || address || postal IS NOT NULL)
SELECT feed_seq, order_number, count(DISTINCT customer_id) AS candidates,
       if(candidates = 1, min(customer_id), NULL) AS proposed_id,
       if(candidates = 1, min(customer_key), NULL) AS proposed_key
FROM anonymous LEFT JOIN folded USING (name, address, postal) GROUP BY feed_seq, order_number
"""

CUSTOMER_HOUSEHOLDS = f"""
WITH RECURSIVE {_NORMALIZED_CUSTOMERS_CTE},
link AS (
  SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
  FROM folded a JOIN folded b USING (address, postal) WHERE address <> '' AND postal <> ''),
reach(customer_id, reached) AS (
  SELECT customer_id, customer_id FROM folded
  UNION SELECT customer_id, other FROM reach JOIN link ON one = reached),
member AS (SELECT customer_id, min(reached) AS household_id FROM reach GROUP BY ALL),
household AS (
  SELECT household_id, count(DISTINCT customer_id) AS household_size,
         {total("amount")} AS household_revenue
  FROM member JOIN dim_customer USING (customer_id) LEFT JOIN fact_order USING (customer_key)
  GROUP BY ALL)
FROM member JOIN household USING (household_id)
"""

_PII_COLUMNS = "full_name", "address_line1", "city", "postal_code", "state_province"

ERASE_LAPSED_CUSTOMERS = f"""
WITH cut_off AS (SELECT max(datetime_utc) - INTERVAL 180 DAY FROM fact_order),
active AS (
  SELECT customer_id FROM stage_change_set
  UNION SELECT customer_id FROM fact_order JOIN dim_customer USING (customer_key)
        WHERE datetime_utc >= (FROM cut_off)),
judged AS (
  SELECT *, customer_id IS NOT NULL AND (FROM cut_off) IS NOT NULL
              AND NOT EXISTS (FROM active a WHERE a.customer_id = m.customer_id) AS lapsed,
         (SELECT count(*) FROM fact_order f WHERE f.customer_key = m.customer_key) AS facts_before
  FROM dim_customer m),
moved AS (
  SELECT *, if(lapsed, min(customer_key) OVER (PARTITION BY customer_id), customer_key) AS final_key
  FROM judged)
SELECT customer_key, customer_id, final_key, facts_before,
       if(lapsed, if(final_key = customer_key, 'erased', 'removed'), 'kept') AS outcome,
       {", ".join(f"if(lapsed, NULL, {column}) AS {column}" for column in _PII_COLUMNS)},
       if(final_key = customer_key, sum(facts_before) OVER (PARTITION BY final_key), 0)::BIGINT
         AS facts_after
FROM moved
"""
