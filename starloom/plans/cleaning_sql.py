"""DuckDB reference SQL for the cleaning queries."""

from starloom.plans.shop_sql import KEYS, with_ctes

CLEAN_CUSTOMERS = with_ctes("FROM stg_customers")
CLEAN_PRODUCTS = with_ctes("FROM stg_products")
CLEAN_ORDERS = with_ctes("FROM stg_orders")
CLEAN_PAYMENTS = with_ctes("FROM stg_payments")
CLEAN_EVENTS = with_ctes("FROM stg_events")

CANONICAL_ORDER_IDS = with_ctes(
    "SELECT src_order, order_id, customer_id, product_id FROM typed_orders"
)
PARSED_ORDER_AMOUNTS = with_ctes(
    "SELECT src_order, unit_price, quantity FROM typed_orders"
)
PARSED_EVENT_TIMES = with_ctes("SELECT src_order, event_timestamp FROM typed_events")

CLEANING_COUNTS = with_ctes(" UNION ALL ".join(f"""
        SELECT *, rows_read - rows_kept AS rows_dropped
        FROM (SELECT 'raw_{name}' AS table_name, (SELECT count(*) FROM raw_{name}) AS rows_read,
            (SELECT count(*) FROM stg_{name}) AS rows_kept)""" for name in KEYS))

_MISSING_VALUE_PREDICATES = {
    "customers": "false",
    "products": "product_name IS NULL",
    "orders": "product_id IS NULL OR order_timestamp IS NULL OR unit_price IS NULL",
    "payments": "amount IS NULL OR payment_timestamp IS NULL",
    "events": "event_timestamp IS NULL",
}
REJECTED_ROWS = with_ctes(" UNION ALL ".join(f"""
        SELECT 'raw_{name}' AS table_name, src_order, {key} AS record_id,
            CASE WHEN bad THEN 'bad_id'
                 WHEN {key} IS NULL THEN 'missing_key'
                 WHEN src_order > first_order THEN 'duplicate'
                 WHEN {_MISSING_VALUE_PREDICATES[name]} THEN 'missing_value'
                 ELSE 'negative' END AS reason
        FROM (SELECT *, min(src_order) OVER (PARTITION BY {key}, bad) AS first_order
              FROM (SELECT *, {"marked" if name == "events" else "false"} AS bad FROM typed_{name}))
        ANTI JOIN kept_{name} USING (src_order)""" for name, key in KEYS.items()))

_NEGATIVE_VALUE_PREDICATES = {
    "orders": "quantity < 0 OR unit_price < 0",
    "payments": "amount < 0",
}
RECOVERABLE_KEYS = with_ctes(
    " UNION ALL ".join(
        f"""
        SELECT 'raw_{name}' AS table_name, {key} AS record_id, min(src_order) AS first_row,
            min(src_order) FILTER (NOT ({_MISSING_VALUE_PREDICATES[name]} OR {_NEGATIVE_VALUE_PREDICATES.get(name, "false")}))
                AS first_valid_row
        FROM typed_{name} ANTI JOIN stg_{name} USING ({key})
        WHERE {key} IS NOT NULL {"AND NOT marked" if name == "events" else ""}
        GROUP BY {key} HAVING first_valid_row IS NOT NULL"""
        for name, key in KEYS.items()
    )
)

DAILY_VOLUMES = with_ctes("""
    SELECT date_id,
        (SELECT count(*) FROM stg_orders WHERE order_timestamp::DATE = date_id) AS order_count,
        (SELECT count(*) FROM stg_payments WHERE payment_timestamp::DATE = date_id)
            AS payment_count,
        (SELECT count(*) FROM stg_events WHERE event_timestamp::DATE = date_id) AS event_count
    FROM dim_date""")
