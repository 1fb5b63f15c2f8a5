SELECT
    customer_id, name, email, city, country,
    is_current OR coalesce(end_date > run_time, false) AS is_current, start_date,
    CASE WHEN end_date <= run_time THEN end_date END AS end_date,
    (SELECT count(*) FROM fact_orders WHERE customer_id = version.customer_id AND loaded_at <= run_time) AS kept_lines
FROM (SELECT *, TIMESTAMP '2025-06-01 06:00:00' AS run_time FROM dim_customers) AS version
WHERE start_date <= run_time
