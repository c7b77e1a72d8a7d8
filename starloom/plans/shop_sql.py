"""DuckDB SQL for the shop's tables at each pipeline stage, shared by the other SQL modules.

The logic is independent of the Spark code: numbers are parsed by shifting digits, and timestamps are
assembled from their fields.
"""

import re
from collections.abc import Mapping


def _strip_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def _clean_text_sql(column: str, case_func: str = "") -> str:
    return f"{case_func}(nullif({_strip_sql(column)}, '')) AS {column}"


def _scale_number_sql(column: str, scale: int) -> str:
    """Return SQL for the value times 10^scale, truncated toward zero; null if non-numeric or on overflow."""
    return rf"""(
        SELECT CASE
            WHEN NOT regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN NULL
            WHEN digits = '' OR width <= 0 THEN 0
            WHEN width <= 30 THEN rpad(digits, width::INT, '0')::HUGEINT * if(s[1] = '-', -1, 1)
        END
        FROM (SELECT {_strip_sql(column)} AS s,
            regexp_extract(s, '\.([0-9]*)', 1) AS fraction,
            ltrim(regexp_extract(s, '^[+-]?([0-9]*)', 1) || fraction, '0') AS digits,
            coalesce(TRY_CAST(regexp_extract(s, '[eE](.*)', 1) AS DOUBLE), 0) AS exponent,
            length(digits) - length(fraction) + exponent + {scale} AS width))"""


def _parse_decimal_sql(column: str) -> str:
    return f"""(
        SELECT TRY_CAST(((t + 5 * sign(t)) // 10)::DECIMAL(31, 0) * 0.000001 AS DECIMAL(24, 6))
        FROM (SELECT {_scale_number_sql(column, 7)} AS t))"""


def _id(column: str) -> str:
    integer_id = f"TRY_CAST({_scale_number_sql(column, 0)} AS BIGINT)::VARCHAR"
    return f"coalesce({integer_id}, {_strip_sql(column)}) AS {column}"


def _timestamp(column: str) -> str:
    return rf"""(
        SELECT CASE WHEN well_formed AND y > 0 AND h < 24 AND n < 60 AND sec < 60 THEN
            TRY(make_date(y, m, d)) + to_seconds(h * 3600 + n * 60 + sec) + to_microseconds(micro)
        END
        FROM (SELECT {_strip_sql(column)} AS s,
            regexp_full_match(s,
                '(\d\d\d\d(-\d\d?-|/\d\d?/)\d\d?|\d\d?(-\d\d?-|/\d\d?/|\.\d\d?\.)\d\d\d\d)'
                || '([ T]\d\d?:\d\d?(:\d\d?(\.\d{{1,6}})?)?(Z|[+-]\d\d:\d\d)?)?') AS well_formed,
            regexp_extract_all(regexp_replace(s, '(:.*)[+-]\d\d:\d\d$', '\1'), '\d+') AS field,
            TRY_CAST(field AS INT[]) AS f,
            length(field[1]) = 4 AS year_first,
            if(year_first, f[1], f[3]) AS y,
            if(year_first OR f[1] > 12, f[2], f[1]) AS m,
            if(year_first, f[3], if(f[1] > 12, f[1], f[2])) AS d,
            coalesce(f[4], 0) AS h, coalesce(f[5], 0) AS n, coalesce(f[6], 0) AS sec,
            coalesce(TRY_CAST(rpad(field[7], 6, '0') AS INT), 0) AS micro)) AS {column}"""


def _cast_money_sql(amount: str) -> str:
    return f"TRY_CAST(round({amount}, 2) AS DECIMAL(18, 2))"


def _resolve_key_sql(column: str, dimension: str) -> str:
    return f"if({column} IN (SELECT {column} FROM {dimension}), {column}, 'UNKNOWN') AS {column}"


def column_profile_sql(table: str, column: str) -> str:
    """Return SQL that computes one row of profiling statistics for a raw column."""
    if column in ("price", "unit_price", "amount", "quantity"):
        unparseable_count_sql = (
            f"count(*) FILTER (v <> '' AND {_parse_decimal_sql('v')} IS NULL)"
        )
    elif column == "created_at" or column.endswith("_timestamp"):
        unparseable_count_sql = f"count(*) FILTER (v <> '' AND {_timestamp('v').removesuffix(' AS v')} IS NULL)"
    else:
        unparseable_count_sql = "NULL::BIGINT"
    values_sql = f"(SELECT {_strip_sql(column)} AS v FROM {table})"
    top_value_sql = (
        f"FROM {values_sql} WHERE v <> '' GROUP BY v ORDER BY count(*) DESC, v LIMIT 1"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count(v) AS null_count, count(*) FILTER (v = '') AS blank_count,
            {unparseable_count_sql} AS unreadable_count, count(DISTINCT nullif(v, '')) AS distinct_values,
            (SELECT v {top_value_sql}) AS top_value, coalesce((SELECT count(*) {top_value_sql}), 0) AS top_count
        FROM {values_sql}"""


def deduplicate_sql(table: str, key: str, predicate: str = "true") -> str:
    return f"""(SELECT * FROM {table} WHERE {key} IS NOT NULL AND {predicate}
        QUALIFY src_order = min(src_order) OVER (PARTITION BY {key}))"""


def build_cleaning_ctes(prefix: str, predicate: str = "true") -> dict[str, str]:
    """Build one CTE per feed that deduplicates the rows matching ``predicate`` and drops invalid ones."""
    return {
        f"{prefix}_customers": f"FROM {deduplicate_sql('typed_customers', 'customer_id', predicate)}",
        f"{prefix}_products": f"""
            FROM {deduplicate_sql("typed_products", "product_id", predicate)}
            WHERE product_name IS NOT NULL""",
        f"{prefix}_orders": f"""
            FROM {deduplicate_sql("typed_orders", "order_id", predicate)}
            WHERE product_id IS NOT NULL AND order_timestamp IS NOT NULL
              AND quantity >= 0 AND unit_price >= 0""",
        f"{prefix}_payments": f"""
            FROM {deduplicate_sql("typed_payments", "payment_id", predicate)}
            WHERE payment_timestamp IS NOT NULL AND amount >= 0""",
        f"{prefix}_events": f"""
            SELECT * EXCLUDE (marked)
            FROM {deduplicate_sql("typed_events", "event_id", f"NOT marked AND {predicate}")}
            WHERE event_timestamp IS NOT NULL""",
    }


def order_facts_sql(orders: str, customers: str, products: str) -> str:
    return f"""
        SELECT order_id, {_resolve_key_sql("customer_id", customers)}, {_resolve_key_sql("product_id", products)},
            order_timestamp::DATE AS date_id, quantity, {_cast_money_sql("o.unit_price")} AS unit_price,
            {_cast_money_sql("quantity * o.unit_price::DECIMAL(38, 6)")} AS total_amount, status
        FROM {orders} o"""


def payment_facts_sql(payments: str, orders: str, customers: str) -> str:
    return f"""
        SELECT payment_id, order_id, {_resolve_key_sql("customer_id", customers)},
            payment_timestamp::DATE AS date_id, {_cast_money_sql("amount")} AS amount,
            p.currency, payment_method
        FROM {payments} p LEFT JOIN {orders} USING (order_id)"""


def event_facts_sql(events: str, customers: str, products: str) -> str:
    return f"""
        SELECT event_id, {_resolve_key_sql("customer_id", customers)}, {_resolve_key_sql("product_id", products)},
            event_timestamp::DATE AS date_id, event_type
        FROM {events}"""


INITIAL_WATERMARK = "TIMESTAMP '1900-01-01'"
KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "payments": "payment_id",
    "events": "event_id",
}

SHOP_CTES = {
    "typed_customers": f"""
        SELECT src_order, export_date, {_id("customer_id")}, {_clean_text_sql("full_name")},
            {_clean_text_sql("email", "lower")}, {_clean_text_sql("phone")}, {_clean_text_sql("city")}, {_timestamp("created_at")}
        FROM raw_customers""",
    "typed_products": f"""
        SELECT src_order, export_date, {_id("product_id")}, {_clean_text_sql("product_name")},
            {_clean_text_sql("category")}, {_parse_decimal_sql("price")} AS price, {_clean_text_sql("currency", "upper")},
            coalesce(lower(is_active) IN ('true', 't', '1'), false) AS is_active
        FROM raw_products""",
    "typed_orders": f"""
        SELECT src_order, export_date, {_id("order_id")}, {_id("customer_id")}, {_id("product_id")},
            coalesce(TRY_CAST(trunc({_parse_decimal_sql("quantity")}) AS INT), 0) AS quantity,
            {_parse_decimal_sql("unit_price")} AS unit_price, {_clean_text_sql("currency", "upper")},
            {_timestamp("order_timestamp")}, {_clean_text_sql("status")}
        FROM raw_orders""",
    "typed_payments": f"""
        SELECT src_order, export_date, {_id("payment_id")}, {_id("order_id")},
            {_clean_text_sql("payment_method")}, {_parse_decimal_sql("amount")} AS amount, {_clean_text_sql("currency", "upper")},
            {_timestamp("payment_timestamp")}
        FROM raw_payments""",
    "typed_events": f"""
        SELECT src_order, export_date, event_id IS NOT DISTINCT FROM 'BAD_ID' AS marked,
            {_id("event_id")}, {_id("customer_id")}, {_clean_text_sql("event_type", "lower")},
            {_timestamp("event_timestamp")}, {_id("product_id")}
        FROM raw_events""",
    **build_cleaning_ctes("kept"),
    **{
        f"stg_{name}": f"SELECT * EXCLUDE (src_order, export_date) FROM kept_{name}"
        for name in KEYS
    },
    "dim_customer": f"""
        SELECT * EXCLUDE (phone) FROM stg_customers
        WHERE created_at > {INITIAL_WATERMARK} AND customer_id <> 'UNKNOWN'
        UNION ALL BY NAME SELECT 'UNKNOWN' AS customer_id, 'Unknown Customer' AS full_name""",
    "dim_product": f"""
        SELECT * REPLACE ({_cast_money_sql("price")} AS price) FROM stg_products
        WHERE product_id <> 'UNKNOWN'
        UNION ALL BY NAME SELECT 'UNKNOWN' AS product_id, 'Unknown Product' AS product_name""",
    "dim_date": """
        SELECT d AS date_id, year(d)::INT AS year, quarter(d)::INT AS quarter,
            month(d)::INT AS month, day(d)::INT AS day, isodow(d)::INT AS day_of_week,
            dayname(d) AS day_name, monthname(d) AS month_name
        FROM (SELECT order_timestamp::DATE AS d FROM stg_orders
            UNION SELECT payment_timestamp::DATE FROM stg_payments
            UNION SELECT event_timestamp::DATE FROM stg_events)""",
    "fact_order": f"""{order_facts_sql("stg_orders", "dim_customer", "dim_product")}
        WHERE order_timestamp > {INITIAL_WATERMARK}""",
    "fact_payment": f"""{payment_facts_sql("stg_payments", "stg_orders", "dim_customer")}
        WHERE payment_timestamp > {INITIAL_WATERMARK}""",
    "fact_event": f"""{event_facts_sql("stg_events", "dim_customer", "dim_product")}
        WHERE event_timestamp > {INITIAL_WATERMARK}""",
    "violations": """
        SELECT 'stg_customers' AS table_name, customer_id AS record_id,
            'Invalid email: ' || coalesce(email, 'null') AS error_message
        FROM stg_customers WHERE coalesce(email, '') NOT LIKE '%@%'
        UNION ALL
        SELECT 'stg_orders', order_id, 'customer_id ' || customer_id || ' not found in customers'
        FROM stg_orders ANTI JOIN stg_customers USING (customer_id) WHERE customer_id IS NOT NULL
        UNION ALL
        SELECT 'stg_payments', payment_id, 'order_id ' || order_id || ' not found in orders'
        FROM stg_payments ANTI JOIN stg_orders USING (order_id) WHERE order_id IS NOT NULL
        UNION ALL
        SELECT 'stg_events', event_id, 'customer_id ' || customer_id || ' not found in customers'
        FROM stg_events ANTI JOIN stg_customers USING (customer_id) WHERE customer_id IS NOT NULL""",
}


def with_ctes(query: str, ctes: Mapping[str, str] = SHOP_CTES) -> str:
    """Prepend the CTEs that a query depends on. Each CTE may reference earlier ones."""
    required_ctes = []
    for name in reversed(ctes):
        if any(
            re.search(rf"(?<!['\w]){name}\b", sql) for sql in [query, *required_ctes]
        ):
            required_ctes.append(f"{name} AS MATERIALIZED ({ctes[name]})")
    return f"WITH {', '.join(reversed(required_ctes))} SELECT * FROM (\n{query}\n)"
