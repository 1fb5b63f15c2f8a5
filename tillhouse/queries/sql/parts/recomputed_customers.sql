-- The customer mart's source rows, from the fact table $1 and the dimension $2.
WITH current_customers AS {{current_rows $2}}
SELECT * FROM {{customer_summary $1 current_customers}}
