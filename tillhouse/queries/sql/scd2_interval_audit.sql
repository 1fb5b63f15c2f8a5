SELECT
    customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (end_date < next_start) AS gap_count,
    count(*) FILTER (coalesce(end_date, TIMESTAMP 'infinity') > next_start) AS overlap_count,
    count(*) FILTER (end_date < start_date) AS inverted,
    count(*) FILTER (is_current != (end_date IS NULL)) AS flag_errors
FROM (
    SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, end_date NULLS LAST) AS next_start
    FROM dim_customers WHERE customer_id IS NOT NULL
)
GROUP BY customer_id
HAVING current_rows != 1 OR gap_count + overlap_count + inverted + flag_errors > 0
