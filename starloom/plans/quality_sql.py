"""DuckDB SQL for the expected data quality results, excluding JSON payloads, log IDs and run timestamps."""

from starloom.plans.shop_sql import KEYS, column_profile_sql, with_ctes
from starloom.retail.feeds import ALL_FEEDS

ERROR_LOG = with_ctes("FROM violations")
INVALID_EMAILS = with_ctes("FROM violations WHERE table_name = 'stg_customers'")
ORPHAN_ORDERS = with_ctes("FROM violations WHERE table_name = 'stg_orders'")
ORPHAN_PAYMENTS = with_ctes("FROM violations WHERE table_name = 'stg_payments'")
ORPHAN_EVENTS = with_ctes("FROM violations WHERE table_name = 'stg_events'")

EXPORT_PROFILES = " UNION ALL ".join(
    column_profile_sql(feed.raw_name, column)
    for feed in ALL_FEEDS
    for column in feed.staging.columns
)

DUPLICATE_CUSTOMERS = with_ctes("""
    SELECT 'stg_customers' AS table_name, src_order, customer_id AS record_id,
        'Duplicate customer_id: ' || coalesce(customer_id, 'null') AS error_message
    FROM typed_customers QUALIFY count(*) OVER (PARTITION BY customer_id) > 1""")

NEGATIVE_VALUES = with_ctes(r"""
    SELECT table_name, src_order, record_id,
        prefix || regexp_replace(rtrim(amount::VARCHAR, '0'), '\.$', '.0') AS error_message
    FROM (SELECT 'stg_payments' AS table_name, src_order, payment_id AS record_id,
              'Negative amount: ' AS prefix, amount
          FROM typed_payments
          UNION ALL
          SELECT 'stg_orders', src_order, order_id, 'Negative unit_price: ', unit_price
          FROM typed_orders)
    WHERE amount < 0""")

BUSINESS_RULE_VIOLATIONS = with_ctes(
    """
    SELECT 'raw_orders' AS table_name, src_order, 'negative_quantity' AS rule,
        order_id AS record_id, quantity::VARCHAR AS bad_value
    FROM typed_orders WHERE quantity < 0
    UNION ALL
    SELECT 'raw_orders', src_order, 'invalid_status', order_id, status FROM typed_orders
    WHERE lower(coalesce(status, ''))
        NOT IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned')
    UNION ALL
    SELECT 'raw_events', src_order, 'unknown_product', event_id, product_id
    FROM typed_events ANTI JOIN stg_products USING (product_id) WHERE product_id IS NOT NULL"""
)

_MAX_LENGTHS = {
    "customers": {
        "customer_id": 50,
        "full_name": 255,
        "email": 255,
        "phone": 50,
        "city": 255,
    },
    "products": {
        "product_id": 50,
        "product_name": 255,
        "category": 100,
        "currency": 10,
    },
    "orders": {
        "order_id": 50,
        "customer_id": 50,
        "product_id": 50,
        "currency": 10,
        "status": 50,
    },
    "payments": {
        "payment_id": 50,
        "order_id": 50,
        "payment_method": 50,
        "currency": 10,
    },
    "events": {"event_id": 50, "customer_id": 50, "event_type": 50, "product_id": 50},
}
_DUPLICATE_KEY_PREDICATE = (
    "{0} IN (SELECT {0} FROM typed_{1} GROUP BY ALL HAVING count(*) > 1)"
)
_ORPHAN_KEY_PREDICATE = (
    "{0} IS NOT NULL AND {0} NOT IN (SELECT {0} FROM typed_{1} WHERE {0} IS NOT NULL)"
)
_CONSTRAINTS = [
    *((name, key, "not_null", f"{key} IS NULL") for name, key in KEYS.items()),
    *(
        (name, key, "primary_key", _DUPLICATE_KEY_PREDICATE.format(key, name))
        for name, key in KEYS.items()
    ),
    *(
        (f"{entity}s", f"{entity}_timestamp", "not_null", f"{entity}_timestamp IS NULL")
        for entity in ("order", "payment", "event")
    ),
    *(
        (
            name,
            KEYS[parent],
            "foreign_key",
            _ORPHAN_KEY_PREDICATE.format(KEYS[parent], parent),
        )
        for name in ("orders", "events")
        for parent in ("customers", "products")
    ),
    *(
        (name, column, "length", f"length({column}) > {limit}")
        for name, limits in _MAX_LENGTHS.items()
        for column, limit in limits.items()
    ),
    ("products", "price", "range", "abs(price) >= 100000000"),
    ("orders", "unit_price", "range", "abs(unit_price) >= 100000000"),
    ("payments", "amount", "range", "abs(amount) >= 100000000"),
]
CONSTRAINT_VIOLATIONS = with_ctes(
    " UNION ALL ".join(
        f"""
        SELECT 'raw_{name}' AS table_name, src_order, '{column}' AS column_name, '{rule}' AS rule
        FROM typed_{name} WHERE {condition}"""
        for name, column, rule, condition in _CONSTRAINTS
    )
)

MONTHLY_ERROR_RATES = with_ctes(" UNION ALL ".join(f"""
        SELECT 'raw_{name}' AS table_name, strftime(r.export_date, '%Y-%m') AS export_month,
            count(*) AS rows_read, count(*) - count(k.src_order) AS rows_rejected,
            count(v.record_id) AS rows_flagged,
            (rows_rejected + rows_flagged) / rows_read AS error_rate
        FROM raw_{name} r
        LEFT JOIN kept_{name} k ON k.src_order = r.src_order
        LEFT JOIN violations v ON v.table_name = 'stg_{name}' AND v.record_id = k.{key}
        GROUP BY export_month""" for name, key in KEYS.items()))
