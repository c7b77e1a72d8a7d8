-- Revenue per calendar month that has an order.
WITH daily AS (
    SELECT date_id, sum(total_amount) AS takings FROM fact_order GROUP BY date_id
)
SELECT year, month, month_name, CAST(sum(takings) AS DECIMAL(28, 2)) AS revenue
FROM daily JOIN dim_date USING (date_id)
GROUP BY ALL
ORDER BY year, month
