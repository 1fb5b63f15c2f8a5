SELECT
    file_name, uploaded_at, to_customers, to_orders,
    CASE
        WHEN NOT (to_customers OR to_orders) THEN 'ignored'
        WHEN NOT seen THEN 'overwritten'
        WHEN bad_lines = 0 THEN 'loaded'
        WHEN good_lines = 0 THEN 'failed'
        ELSE 'partial'
    END AS status,
    CASE WHEN seen AND (to_customers OR to_orders) THEN run_time END AS loaded_at,
    good_lines, blank_lines, bad_lines
FROM (
    SELECT
        file_name, uploaded_at, to_customers, to_orders, seen, run_time,
        count(*) FILTER (kind = 'good') AS good_lines,
        count(*) FILTER (kind = 'blank') AS blank_lines,
        count(*) FILTER (kind = 'bad') AS bad_lines
    FROM {{classified_lines}} GROUP BY ALL
)
