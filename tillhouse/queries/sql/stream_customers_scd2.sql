SELECT * FROM {{dimension_after_loads dim_customers}}
