-- The documents of the raw table $1 as typed, priced lines.
SELECT
    order_id, customer_id, line_no, item_name, CAST(price AS DOUBLE) AS price, qty,
    CAST(CAST(CAST(price AS DECIMAL(38, 2)) * qty AS VARCHAR) AS DOUBLE) AS total_item_cost,
    order_date, file_name, loaded_at
FROM (
    SELECT
        {{to_integer order_text}} AS order_id,
        {{to_integer customer_text}} AS customer_id,
        TRY_CAST(TRY_CAST({{number price_text}} AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) AS price,
        {{to_integer qty_text}} AS qty,
        {{to_time time_text}} AS order_date,
        line_no, item_name, file_name, loaded_at
    FROM (
        SELECT
            raw_data ->> '$.order_id' AS order_text,
            raw_data ->> '$.customer_id' AS customer_text,
            raw_data ->> '$.order_date' AS time_text,
            item ->> '$.item_name' AS item_name,
            item ->> '$.price' AS price_text,
            item ->> '$.qty' AS qty_text,
            line_no, file_name, loaded_at
        FROM {{items $1}}
    )
)
