SELECT 'no_null_customer_ids' AS check_name, 'dim_customers' AS table_name, customer_id, name, start_date
FROM dim_customers WHERE customer_id IS NULL
UNION ALL BY NAME
SELECT 'no_duplicate_active_records' AS check_name, 'dim_customers' AS table_name, customer_id, name, start_date
FROM dim_customers WHERE is_current QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
UNION ALL BY NAME
SELECT 'no_negative_revenue' AS check_name, 'fact_orders' AS table_name, customer_id, order_id, item_name, total_item_cost
FROM fact_orders WHERE total_item_cost < 0
