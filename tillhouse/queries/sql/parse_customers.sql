SELECT * FROM {{customer_records customers_raw}}
