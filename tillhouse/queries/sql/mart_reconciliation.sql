WITH lines AS (
    SELECT
        CAST(order_date AS DATE) AS sales_date, customer_id, CAST(total_item_cost AS DECIMAL(38, 2)) AS amount,
        (SELECT count(*) FROM dim_customers WHERE is_current AND customer_id = line.customer_id) AS copies
    FROM fact_orders AS line
)
SELECT
    sales_date,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_revenue,
    CAST(coalesce(sum(amount) FILTER (customer_id IS NULL), 0) AS DOUBLE) AS anonymous_revenue,
    CAST(coalesce(sum(amount) FILTER (customer_id IS NOT NULL AND copies = 0), 0) AS DOUBLE) AS orphan_revenue,
    CAST(coalesce(sum(amount) FILTER (copies > 0), 0) AS DOUBLE) AS matched_revenue,
    CAST(coalesce(sum(amount * (copies - 1)) FILTER (copies > 0), 0) AS DOUBLE) AS double_counted_revenue
FROM lines GROUP BY sales_date
