SELECT
    customer_id, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS city,
    CAST(NULL AS VARCHAR) AS country, true AS is_current, min(loaded_at) AS start_date,
    CAST(NULL AS TIMESTAMP) AS end_date, count(*) AS waiting_lines,
    CAST({{money total_item_cost}} AS DOUBLE) AS waiting_revenue
FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
