WITH earlier_run AS (SELECT TIMESTAMP '2025-04-01 06:00:00' AS run_time),
later_run AS (SELECT TIMESTAMP '2025-07-01 06:00:00' AS run_time)
SELECT
    customer_id,
    CASE WHEN earlier.customer_id IS NULL THEN 'added' WHEN later.customer_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    earlier.email AS old_email, earlier.city AS old_city, later.email AS new_email, later.city AS new_city
FROM {{customer_states earlier_run}} AS earlier FULL JOIN {{customer_states later_run}} AS later USING (customer_id)
WHERE change_kind != 'changed' OR old_email IS DISTINCT FROM new_email OR old_city IS DISTINCT FROM new_city
