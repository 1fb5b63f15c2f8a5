WITH placed AS (
    SELECT {{to_integer order_text}} AS order_id, {{to_integer customer_text}} AS customer_id, loaded_at
    FROM (SELECT *, raw_data ->> '$.order_id' AS order_text, raw_data ->> '$.customer_id' AS customer_text FROM orders_raw)
), arrivals AS (
    SELECT customer_id, min(loaded_at) AS customer_loaded_at FROM {{parse_customers}} GROUP BY customer_id
)
SELECT
    order_id, customer_id, loaded_at AS order_loaded_at, customer_loaded_at,
    CASE
        WHEN customer_loaded_at <= loaded_at THEN 'ready'
        WHEN customer_loaded_at > loaded_at THEN 'released'
        ELSE 'waiting'
    END AS status
FROM placed
ANTI JOIN (FROM dim_customers WHERE is_current) USING (customer_id)
LEFT JOIN arrivals USING (customer_id)
WHERE customer_id IS NOT NULL
