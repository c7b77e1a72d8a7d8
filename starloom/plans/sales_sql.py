"""DuckDB SQL for the expected results of the sales queries."""

from starloom.plans.shop_sql import with_ctes

TOP_CUSTOMERS = with_ctes("""
    SELECT customer_id, full_name, sum(total_amount)::DECIMAL(28, 2) AS total_spent
    FROM fact_order JOIN dim_customer USING (customer_id)
    GROUP BY ALL ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10""")

MONTHLY_REVENUE = with_ctes("""
    SELECT year(date_id)::INT AS year, month(date_id)::INT AS month,
        monthname(date_id) AS month_name, sum(total_amount)::DECIMAL(28, 2) AS revenue
    FROM fact_order GROUP BY ALL ORDER BY ALL""")

TOP_PRODUCTS = with_ctes("""
    SELECT product_id, product_name, category, sum(quantity)::BIGINT AS total_quantity_sold,
        count(DISTINCT order_id) AS number_of_orders
    FROM fact_order JOIN dim_product USING (product_id)
    GROUP BY ALL ORDER BY total_quantity_sold DESC, product_id LIMIT 10""")

TOP_CUSTOMER_ACTIVITY = with_ctes(
    """
    SELECT customer_id,
        (SELECT max(date_id) FROM fact_event WHERE customer_id = buyer.customer_id)
            AS last_activity_date
    FROM fact_order buyer
    GROUP BY customer_id ORDER BY sum(total_amount) DESC NULLS LAST, customer_id LIMIT 5"""
)

CUSTOMERS_WITHOUT_ORDERS = with_ctes("""
    SELECT * EXCLUDE (city) FROM dim_customer
    WHERE customer_id NOT IN (SELECT customer_id FROM fact_order UNION SELECT 'UNKNOWN')
    ORDER BY customer_id""")

ORDER_PAYMENT_RECONCILIATION = with_ctes("""
    SELECT order_id, total_amount, count(payment_id) AS payment_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid,
        (total_amount - paid)::DECIMAL(28, 2) AS balance,
        CASE WHEN balance = 0 THEN 'settled' WHEN payment_count = 0 THEN 'unpaid'
             WHEN balance > 0 THEN 'underpaid' WHEN balance < 0 THEN 'overpaid' END AS settlement
    FROM fact_order LEFT JOIN fact_payment USING (order_id)
    GROUP BY order_id, total_amount""")

CUSTOMER_SUMMARY = with_ctes("""
    SELECT customer_id, count(ordered) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spent,
        max(ordered) AS last_order_date, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_paid,
        count(active) AS event_count, max(active) AS last_activity_date
    FROM (SELECT customer_id FROM dim_customer
        UNION ALL BY NAME SELECT customer_id, date_id AS ordered, total_amount FROM fact_order
        UNION ALL BY NAME SELECT customer_id, amount FROM fact_payment
        UNION ALL BY NAME SELECT customer_id, date_id AS active FROM fact_event)
    GROUP BY customer_id""")

CATEGORY_CITY_REVENUE = with_ctes("""
    SELECT year, quarter, category, city, count(*) AS order_count, sum(quantity)::BIGINT AS units,
        sum(total_amount)::DECIMAL(28, 2) AS revenue, count(DISTINCT customer_id) AS customers
    FROM fact_order
    JOIN dim_date USING (date_id)
    JOIN dim_product USING (product_id)
    JOIN dim_customer USING (customer_id)
    GROUP BY ALL""")

PRODUCT_CONVERSION = with_ctes("""
    SELECT v.product_id, count(DISTINCT v.customer_id) AS viewers,
        count(DISTINCT o.customer_id) AS buyers, buyers / viewers AS conversion
    FROM (SELECT product_id, customer_id, min(date_id) AS first_view FROM fact_event
          WHERE event_type = 'view' AND 'UNKNOWN' NOT IN (product_id, customer_id) GROUP BY ALL) v
    LEFT JOIN fact_order o
        ON o.product_id = v.product_id AND o.customer_id = v.customer_id AND o.date_id >= first_view
    GROUP BY v.product_id""")

# Exact order totals, used to validate the approximate quantiles.
ORDER_VALUES_PER_MONTH = with_ctes("""
    SELECT year(date_id) AS year, month(date_id) AS month,
        list(total_amount ORDER BY total_amount) AS totals
    FROM fact_order WHERE total_amount IS NOT NULL GROUP BY ALL""")
