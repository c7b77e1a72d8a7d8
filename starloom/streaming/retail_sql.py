"""DuckDB SQL for the final state of the retail streaming jobs that have no equivalent batch query."""

from starloom.plans.shop_sql import INITIAL_WATERMARK, payment_facts_sql, with_ctes

PAYMENTS_OF_STORED_ORDERS = with_ctes(f"""
    {payment_facts_sql("stg_payments", "fact_order", "dim_customer")}
    WHERE payment_timestamp > {INITIAL_WATERMARK}""")

MATCHED_PAYMENTS = with_ctes("""
    SELECT payment_id, p.order_id, amount, o.order_id IS NOT NULL AS matched, customer_id,
        order_timestamp
    FROM stg_payments p LEFT JOIN stg_orders o ON o.order_id = p.order_id""")

LAST_ACTIVITY = with_ctes("""
    SELECT customer_id, count(*) AS event_count, max(date_id) AS last_activity_date
    FROM fact_event GROUP BY ALL""")
