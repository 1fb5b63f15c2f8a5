-- The dimension $1 after a plain update and insert of the records $2, at the one time in $3.
WITH compared AS (
    SELECT *, is_current AND EXISTS (
        FROM $2 AS sent
        WHERE sent.customer_id = stored.customer_id AND (sent.city != stored.city OR sent.email != stored.email)
    ) AS closes
    FROM $1 AS stored
)
SELECT
    customer_id, name, email, city, country, is_current AND NOT closes AS is_current, start_date,
    CASE WHEN closes THEN (FROM $3) ELSE end_date END AS end_date
FROM compared
UNION ALL
SELECT customer_id, name, email, city, country, true, (FROM $3), NULL FROM $2
