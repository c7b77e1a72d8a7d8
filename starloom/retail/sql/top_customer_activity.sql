-- The date of the last event of each of the five biggest spenders.
WITH spend AS (
    SELECT customer_id, sum(total_amount) AS total_spent
    FROM fact_order
    GROUP BY customer_id
    ORDER BY total_spent DESC NULLS LAST, customer_id
    LIMIT 5
),
activity AS (
    SELECT /*+ BROADCAST(spend) */ customer_id, max(date_id) AS last_activity_date
    FROM fact_event SEMI JOIN spend USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, last_activity_date
FROM spend LEFT JOIN activity USING (customer_id)
ORDER BY total_spent DESC NULLS LAST, customer_id
