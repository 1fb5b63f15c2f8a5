WITH recomputed AS (
    SELECT * FROM {{daily_sales fact_orders}}
    WHERE EXISTS (
        FROM fact_orders
        WHERE loaded_at > TIMESTAMP '2025-06-11 06:00:00' AND CAST(order_date AS DATE) IS NOT DISTINCT FROM sales_date
    )
)
SELECT *, true AS refreshed FROM recomputed
UNION ALL
SELECT *, false
FROM old_daily_sales AS stored ANTI JOIN recomputed ON stored.sales_date IS NOT DISTINCT FROM recomputed.sales_date
