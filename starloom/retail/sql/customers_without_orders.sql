-- The known customers who have never ordered.
WITH buyers AS (
    SELECT DISTINCT customer_id FROM fact_order
)
SELECT customer_id, full_name, email, created_at
FROM dim_customer ANTI JOIN buyers USING (customer_id)
WHERE customer_id <> 'UNKNOWN'
ORDER BY customer_id
