SELECT
    customer_id,
    CASE
        WHEN count(stored.customer_id) = 0 THEN 'source_only'
        WHEN count(recomputed.customer_id) = 0 THEN 'target_only'
        ELSE 'matched'
    END AS match_kind,
    count(stored.customer_id) AS stored_rows,
    max(stored.total_spent) AS old_total_spent,
    max(recomputed.total_spent) AS new_total_spent,
    match_kind = 'matched' AND bool_or(stored.name IS DISTINCT FROM recomputed.name) AS name_changes
FROM old_customer_summary AS stored
FULL JOIN {{recomputed_customers fact_orders dim_customers}} AS recomputed USING (customer_id)
GROUP BY customer_id
