SELECT *, violations = 0 AS passed FROM (
    SELECT 'no_null_customer_ids' AS check_name, count(*) - count(customer_id) AS violations FROM dim_customers
    UNION ALL
    SELECT 'no_duplicate_active_records', count(*) FILTER (open_rows > 1)
    FROM (SELECT count_if(is_current) AS open_rows FROM dim_customers GROUP BY customer_id)
    UNION ALL
    SELECT 'no_negative_revenue', count(*) FILTER (total_item_cost < 0) FROM fact_orders
)
