-- The ten customers who spent the most.
WITH spend AS (
    SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_spent
    FROM fact_order
    GROUP BY customer_id
    ORDER BY total_spent DESC NULLS LAST, customer_id
    LIMIT 10
)
SELECT customer_id, full_name, total_spent
FROM spend JOIN dim_customer USING (customer_id)
ORDER BY total_spent DESC NULLS LAST, customer_id
