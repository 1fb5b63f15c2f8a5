SELECT * FROM {{order_lines orders_raw}}
