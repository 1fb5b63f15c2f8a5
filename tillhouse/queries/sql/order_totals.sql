SELECT
    order_id, min(customer_id) AS customer_id, min(order_date) AS order_date, count(*) AS line_count,
    CAST(sum(qty) AS BIGINT) AS units, CAST({{money total_item_cost}} AS DOUBLE) AS order_total,
    count(DISTINCT loaded_at) AS loads, count(DISTINCT customer_id) > 1 AS customer_conflict,
    count(DISTINCT order_date) > 1 AS date_conflict, count(item_name) - count(DISTINCT item_name) AS repeated_lines
FROM fact_orders WHERE order_id IS NOT NULL
GROUP BY order_id
