SELECT
    row_number() OVER (
        ORDER BY customer_id NULLS LAST, start_date, is_current, end_date NULLS LAST, city NULLS LAST
    ) AS position,
    * EXCLUDE (name, email, country)
FROM dim_customers
ORDER BY position
