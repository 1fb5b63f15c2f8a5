SELECT
    table_name, loaded_at, file_name, 'INSERT' AS action,
    CASE WHEN loaded_at <= TIMESTAMP '2025-07-04 06:00:00' THEN 1 ELSE 2 END AS start_no, count(*) AS row_count
FROM (SELECT 'customers_raw' AS table_name, * FROM customers_raw UNION ALL SELECT 'orders_raw', * FROM orders_raw)
GROUP BY table_name, loaded_at, file_name
