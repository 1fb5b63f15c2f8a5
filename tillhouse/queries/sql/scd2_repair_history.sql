WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY start_date, is_current, name NULLS FIRST, email NULLS FIRST, city NULLS FIRST, country NULLS FIRST
    ) AS place
    FROM dim_customers WHERE customer_id IS NOT NULL
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY customer_id, city, email ORDER BY place) AS island FROM numbered
), merged AS (
    SELECT
        customer_id, min(place) AS first_place, last(name ORDER BY place) AS name, email, city,
        last(country ORDER BY place) AS country, min(start_date) AS opened, bool_or(is_current) AS was_current,
        max(greatest(start_date, end_date)) AS last_mention
    FROM islands GROUP BY customer_id, email, city, island
)
SELECT
    customer_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, name, email, city, country,
    lead(opened) OVER in_order IS NULL AND bool_or(was_current) OVER whole AS is_current,
    opened AS start_date,
    coalesce(
        lead(opened) OVER in_order, CASE WHEN NOT bool_or(was_current) OVER whole THEN max(last_mention) OVER whole END
    ) AS end_date
FROM merged
WINDOW whole AS (PARTITION BY customer_id), in_order AS (PARTITION BY customer_id ORDER BY first_place)
