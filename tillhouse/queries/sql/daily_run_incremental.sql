WITH facts AS {{facts_after_runs fact_orders orders_raw}},
versions AS {{dimension_after_runs dim_customers customers_raw}},
recomputed AS {{recomputed_customers facts versions}}
SELECT * FROM recomputed
UNION ALL
SELECT * FROM old_customer_summary ANTI JOIN recomputed USING (customer_id)
