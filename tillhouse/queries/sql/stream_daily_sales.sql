WITH facts AS {{stream_orders_merge}}
SELECT * FROM {{daily_sales facts}}
