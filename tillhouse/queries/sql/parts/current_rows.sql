-- One current row per customer of the dimension $1.
SELECT * FROM $1
WHERE is_current AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY start_date DESC, name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST
) = 1
