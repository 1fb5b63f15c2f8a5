SELECT
    coalesce(strftime(order_date, '%Y-%m'), 'undated') AS order_month, count(*) AS line_count,
    count(DISTINCT order_id) AS total_orders, CAST(sum(qty) AS BIGINT) AS units,
    CAST({{money total_item_cost}} AS DOUBLE) AS total_revenue,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fact_orders GROUP BY order_month
