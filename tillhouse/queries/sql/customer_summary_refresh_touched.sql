WITH touched AS (
    SELECT customer_id FROM fact_orders WHERE loaded_at > TIMESTAMP '2025-06-11 06:00:00'
    UNION
    SELECT customer_id FROM dim_customers WHERE greatest(start_date, end_date) > TIMESTAMP '2025-06-11 06:00:00'
), recomputed AS (
    SELECT * FROM {{recomputed_customers fact_orders dim_customers}} SEMI JOIN touched USING (customer_id)
)
SELECT *, true AS refreshed FROM recomputed
UNION ALL
SELECT *, false FROM old_customer_summary ANTI JOIN recomputed USING (customer_id)
