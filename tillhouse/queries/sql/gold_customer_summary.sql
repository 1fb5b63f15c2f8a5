WITH recomputed AS {{recomputed_customers fact_orders dim_customers}}
SELECT * FROM recomputed
UNION ALL
SELECT * FROM old_customer_summary ANTI JOIN recomputed USING (customer_id)
