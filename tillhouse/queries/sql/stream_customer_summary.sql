WITH facts AS {{stream_orders_merge}}, versions AS {{stream_customers_scd2}}
SELECT * FROM {{recomputed_customers facts versions}}
