SELECT 'bronze' AS layer, 'customers_raw' AS table_name, * FROM {{column_counts customers_raw}}
UNION ALL SELECT 'bronze', 'orders_raw', * FROM {{column_counts orders_raw}}
UNION ALL SELECT 'silver', 'dim_customers', * FROM {{column_counts dim_customers}}
UNION ALL SELECT 'silver', 'fact_orders', * FROM {{column_counts fact_orders}}
UNION ALL SELECT 'gold', 'daily_sales', * FROM {{column_counts old_daily_sales}}
UNION ALL SELECT 'gold', 'customer_summary', * FROM {{column_counts old_customer_summary}}
