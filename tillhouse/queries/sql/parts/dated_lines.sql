SELECT *, CAST(order_date AS DATE) AS sales_date FROM fact_orders WHERE order_date IS NOT NULL
