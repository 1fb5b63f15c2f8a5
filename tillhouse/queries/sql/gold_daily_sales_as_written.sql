WITH recomputed AS {{daily_sales fact_orders}}
SELECT * FROM recomputed
UNION ALL
SELECT * FROM old_daily_sales ANTI JOIN recomputed USING (sales_date)
