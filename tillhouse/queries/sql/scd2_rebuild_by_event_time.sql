WITH kept AS (
    SELECT *, coalesce(updated_at, loaded_at) AS moment FROM {{parse_customers}}
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, moment
        ORDER BY loaded_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST
    ) = 1
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY moment)
            - row_number() OVER (PARTITION BY customer_id, city, email ORDER BY moment) AS island
    FROM kept
)
SELECT
    customer_id, last(name ORDER BY moment) AS name, email, city, last(country ORDER BY moment) AS country,
    lead(min(moment)) OVER in_order IS NULL AS is_current, min(moment) AS start_date,
    lead(min(moment)) OVER in_order AS end_date
FROM islands GROUP BY customer_id, email, city, island
WINDOW in_order AS (PARTITION BY customer_id ORDER BY min(moment))
