WITH loaded AS MATERIALIZED (
    SELECT 'customers_raw' AS target_table, * FROM {{loaded_lines to_customers}}
    UNION ALL
    SELECT 'orders_raw', * FROM {{loaded_lines to_orders}}
)
SELECT target_table, file_name, loaded_at, {{to_integer id_text}} AS customer_id, raw_data
FROM (SELECT *, raw_data ->> '$.customer_id' AS id_text FROM loaded)
