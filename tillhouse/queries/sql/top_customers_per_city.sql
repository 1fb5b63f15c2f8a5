SELECT
    country, city,
    CAST(row_number() OVER (PARTITION BY country, city ORDER BY spend DESC, customer_id) AS INTEGER) AS place,
    customer_id, name, CAST(spend AS DOUBLE) AS total_spent
FROM (SELECT customer_id, {{money total_item_cost}} AS spend FROM fact_orders GROUP BY customer_id)
JOIN {{current_rows dim_customers}} USING (customer_id)
WHERE spend IS NOT NULL
QUALIFY place <= 10
