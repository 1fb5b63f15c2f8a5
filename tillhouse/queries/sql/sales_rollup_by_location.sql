SELECT
    CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
    country, city, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS buyers,
    CAST({{money total_item_cost}} AS DOUBLE) AS total_revenue
FROM fact_orders JOIN {{current_rows dim_customers}} USING (customer_id)
GROUP BY ROLLUP (country, city)
