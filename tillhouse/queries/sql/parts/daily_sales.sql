-- The daily figures of the fact table $1.
SELECT
    CAST(order_date AS DATE) AS sales_date,
    count(DISTINCT order_id) AS total_orders,
    CAST({{money total_item_cost}} AS DOUBLE) AS total_revenue
FROM $1 GROUP BY sales_date
