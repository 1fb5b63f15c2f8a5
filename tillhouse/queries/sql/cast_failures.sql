WITH sent AS (
    SELECT
        'customers_raw' AS table_name, file_name, loaded_at, unnest(['customer_id', 'updated_at']) AS field_name,
        CAST(NULL AS INTEGER) AS line_no, CAST(raw_data AS JSON) AS holder
    FROM customers_raw
    UNION ALL
    SELECT 'orders_raw', file_name, loaded_at, unnest(['order_id', 'customer_id', 'order_date']), NULL, raw_data
    FROM orders_raw
    UNION ALL
    SELECT 'orders_raw', file_name, loaded_at, unnest(['price', 'qty']), line_no, item FROM {{items orders_raw}}
)
SELECT * FROM (SELECT * EXCLUDE (holder), holder ->> ('$.' || field_name) AS bad_value FROM sent)
WHERE bad_value IS NOT NULL AND CASE
    WHEN field_name IN ('updated_at', 'order_date') THEN {{to_time bad_value}} IS NULL
    WHEN field_name = 'price' THEN coalesce(abs(TRY_CAST({{number bad_value}} AS DECIMAL(38, 2))) >= 100000000, true)
    ELSE {{to_integer bad_value}} IS NULL
END
