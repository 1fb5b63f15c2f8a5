SELECT * FROM {{facts_after_loads fact_orders}}
