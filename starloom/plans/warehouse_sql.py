"""DuckDB SQL for the expected star schema after an initial load into an empty warehouse."""

from starloom.plans.shop_sql import INITIAL_WATERMARK, with_ctes

DIM_CUSTOMER = with_ctes("FROM dim_customer")
DIM_PRODUCT = with_ctes("FROM dim_product")
DIM_DATE = with_ctes("FROM dim_date")
FACT_ORDER = with_ctes("FROM fact_order")
FACT_PAYMENT = with_ctes("FROM fact_payment")
FACT_EVENT = with_ctes("FROM fact_event")

_FACT_LOADS = "".join(f"""
    UNION ALL
    SELECT 'fact_{entity}', count(*), count(*),
        if(count(*) > 0, (SELECT max({entity}_timestamp) FROM stg_{entity}s), {INITIAL_WATERMARK})
    FROM fact_{entity}""" for entity in ("order", "payment", "event"))
INITIAL_LOAD = with_ctes(f"""
    SELECT 'dim_customer' AS table_name, count(*) - 1 AS inserted, count(*) AS row_count,
        if(count(*) > 1, (SELECT max(created_at) FROM stg_customers), {INITIAL_WATERMARK}) AS mark
    FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*) - 1, count(*), NULL FROM dim_product
    UNION ALL SELECT 'dim_date', count(*), count(*), NULL FROM dim_date
    {_FACT_LOADS}""")

STORED_WATERMARKS = f"""
    SELECT table_name, coalesce(mark, (SELECT max(export_date) FROM raw_products)) AS last_load_date,
        inserted AS rows_loaded
    FROM ({INITIAL_LOAD}) WHERE table_name <> 'dim_date' AND inserted > 0"""

CUSTOMER_HISTORY = with_ctes(
    """
    SELECT customer_id, export_date AS valid_from,
        lead(export_date) OVER (PARTITION BY customer_id ORDER BY export_date) AS valid_to,
        full_name, email, city
    FROM (
        FROM (
            FROM typed_customers WHERE customer_id IS NOT NULL
            QUALIFY src_order = min(src_order) OVER (PARTITION BY customer_id, export_date))
        QUALIFY [full_name, email, city] IS DISTINCT FROM
            lag([full_name, email, city]) OVER (PARTITION BY customer_id ORDER BY export_date))"""
)

# Each table's primary key, followed by its foreign keys.
_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_date": ["date_id"],
    "fact_order": ["order_id", "customer_id", "product_id", "date_id"],
    "fact_payment": ["payment_id", "customer_id", "date_id"],
    "fact_event": ["event_id", "customer_id", "product_id", "date_id"],
}
WAREHOUSE_INTEGRITY = with_ctes(
    " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{key}' AS column_name,
            '{"foreign_key" if index else "primary_key"}' AS rule,
            count(*) AS rows_checked, 0::BIGINT AS violations
        FROM {table}"""
        for table, keys in _KEYS.items()
        for index, key in enumerate(keys)
    )
)
