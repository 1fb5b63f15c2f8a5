-- Each customer's email and city at the run_time in $1.
SELECT customer_id, email, city FROM dim_customers
WHERE customer_id IS NOT NULL
    AND start_date <= (SELECT run_time FROM $1)
    AND coalesce(end_date > (SELECT run_time FROM $1), true)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, email DESC NULLS LAST, city DESC NULLS LAST) = 1
