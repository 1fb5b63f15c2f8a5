-- The dimension $1 after the customer records $2, as one batch at the run_time in $3.
WITH entries AS (
    SELECT customer_id, name, email, city, country, start_date, 0 AS kind, start_date AS time_1, NULL AS time_2
    FROM $1 WHERE is_current AND customer_id IN (SELECT customer_id FROM $2)
    UNION ALL
    SELECT customer_id, name, email, city, country, (SELECT run_time FROM $3), 1, loaded_at, updated_at
    FROM $2 WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY kind, time_1, time_2 NULLS FIRST,
            name NULLS FIRST, email NULLS FIRST, city NULLS FIRST, country NULLS FIRST
    ) AS place
    FROM entries
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY customer_id, city, email ORDER BY place) AS island
    FROM numbered
), new_versions AS (
    SELECT
        customer_id, last(name ORDER BY place) AS name, email, city, last(country ORDER BY place) AS country,
        max(place) = max(max(place)) OVER (PARTITION BY customer_id) AS is_current,
        first(start_date ORDER BY place) AS start_date
    FROM islands GROUP BY customer_id, email, city, island
)
SELECT *, CASE WHEN NOT is_current THEN (SELECT run_time FROM $3) END AS end_date FROM new_versions
UNION ALL
SELECT * FROM $1 WHERE NOT coalesce(is_current AND customer_id IN (SELECT customer_id FROM $2), false)
UNION ALL
SELECT customer_id, name, email, city, country, true, (SELECT run_time FROM $3), NULL FROM $2 WHERE customer_id IS NULL
