SELECT
    'customers_raw' AS table_name, count(*) > 0 AS has_data, count(*) AS pending_rows,
    count(DISTINCT loaded_at) AS pending_loads, min(loaded_at) AS oldest_pending
FROM customers_raw WHERE loaded_at > TIMESTAMP '2025-07-08 06:00:00'
UNION ALL
SELECT 'orders_raw', count(*) > 0, count(*), count(DISTINCT loaded_at), min(loaded_at)
FROM orders_raw WHERE loaded_at > TIMESTAMP '2025-07-04 06:00:00'
