SELECT
    customer_id, name, email, city, country, coalesce(updated_at, loaded_at) AS as_of,
    count(*) OVER (PARTITION BY customer_id) AS documents
FROM {{parse_customers}}
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY as_of DESC, loaded_at DESC,
        name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST
) = 1
