SELECT row_number() OVER (ORDER BY sales_date NULLS LAST, total_orders, total_revenue NULLS LAST) AS position, *
FROM old_daily_sales
ORDER BY position
