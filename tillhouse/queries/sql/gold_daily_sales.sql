WITH recomputed AS {{daily_sales fact_orders}}
SELECT * FROM recomputed
UNION ALL
SELECT * FROM old_daily_sales AS stored ANTI JOIN recomputed ON stored.sales_date IS NOT DISTINCT FROM recomputed.sales_date
