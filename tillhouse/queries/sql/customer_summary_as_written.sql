WITH open_rows AS (SELECT * FROM dim_customers WHERE is_current)
SELECT * FROM {{customer_summary fact_orders open_rows}}
