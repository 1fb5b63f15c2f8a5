WITH winners AS (
    SELECT raw_data, file_name, loaded_at, {{to_integer id_text}} AS order_id
    FROM (SELECT *, raw_data ->> '$.order_id' AS id_text FROM orders_raw)
    WHERE order_id IS NOT NULL AND json_array_length(raw_data, '$.items') > 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, raw_data DESC) = 1
)
SELECT * FROM fact_orders ANTI JOIN winners USING (order_id)
UNION ALL
SELECT * EXCLUDE (line_no, file_name) FROM {{order_lines winners}}
