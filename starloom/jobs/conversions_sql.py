"""SQL equivalents of the scalar conversion jobs."""

from starloom.jobs.common_sql import (
    CONVERSIONS,
    FROM_STAGE,
    INTO_EXISTING,
    JOIN_CONDITIONS,
    double_to_money,
)

ORDER_TIME_TO_MINUTE = f"""
SELECT entry_id, order_datetime_utc AS typed_time,
       {CONVERSIONS["order_datetime_utc"][1]} AS staged_time
FROM order_entries
"""

CAST_TO_DATE = """
SELECT order_number, order_datetime_utc::DATE AS calendar_date FROM stage_change_set
"""

DATE_PARTS = """
SELECT order_number, month(order_datetime_utc)::INT AS calendar_month,
       quarter(order_datetime_utc)::INT AS calendar_quarter,
       year(order_datetime_utc)::INT AS calendar_year
FROM stage_change_set
"""

MONTH_NAME = """
SELECT order_number, monthname(order_datetime_utc) AS month_name FROM stage_change_set
"""

DATE_TO_TEXT = """
SELECT order_number, strftime(order_datetime_utc, '%Y-%m-%d') AS date_text FROM stage_change_set
"""

ID_TO_TEXT = "SELECT order_number, order_number::VARCHAR AS id_text FROM fact_order"

NULL_DEFAULT = """
SELECT order_number, coalesce(customer_key, 0) AS customer_key, coalesce(date_key, 0) AS date_key,
       coalesce(product_key, 0) AS product_key, coalesce(amount, 0) AS amount
FROM legacy_fact
"""

TO_MONEY = f"""
SELECT o_orderkey, o_totalprice, {double_to_money("o_totalprice")} AS amount FROM orders
"""

ACTION_LABEL = f"""
WITH {FROM_STAGE}, {INTO_EXISTING}
SELECT product_id, price, change_type
FROM new_product m LEFT JOIN product_log ON row_id = product_key
WHERE EXISTS (FROM stage_change_set s WHERE {JOIN_CONDITIONS["product"]})
"""

XML_PAYLOAD = " UNION ALL ".join(
    f"""
SELECT '{audit_name}' AS table_name, {key} AS row_id, '<{xml_tag}>' || {natural_id} || '</{xml_tag}>' AS row_data
FROM {table}"""
    for audit_name, table, key, xml_tag, natural_id in (
        ("DimCustomer", "dim_customer", "customer_key", "CustomerID", "customer_id"),
        ("DimDate", "dim_date", "date_key", "Date", "calendar_date"),
        ("DimProduct", "dim_product", "product_key", "ProductID", "product_id"),
        ("FactOrder", "fact_order", "order_number", "OrderNumber", "order_number"),
    )
)

UNKNOWN_KEY = """
SELECT order_number, customer_key, date_key, product_key FROM fact_order
WHERE 0 IN (customer_key, date_key, product_key)
"""
