-- The ten products with the most units sold. An order is one row of the fact table.
WITH sales AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, count(*) AS number_of_orders
    FROM fact_order
    GROUP BY product_id
    ORDER BY total_quantity_sold DESC NULLS LAST, product_id
    LIMIT 10
)
SELECT product_id, product_name, category, total_quantity_sold, number_of_orders
FROM sales JOIN dim_product USING (product_id)
ORDER BY total_quantity_sold DESC NULLS LAST, product_id
