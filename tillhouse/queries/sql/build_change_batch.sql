SELECT
    CASE
        WHEN stored.customer_id IS NULL THEN 'new'
        WHEN record.city IS DISTINCT FROM stored.city OR record.email IS DISTINCT FROM stored.email THEN 'changed'
        WHEN record.name IS DISTINCT FROM stored.name OR record.country IS DISTINCT FROM stored.country THEN 'untracked'
    END AS change_kind,
    record.* EXCLUDE (file_name)
FROM {{parse_customers}} AS record
LEFT JOIN {{current_rows dim_customers}} AS stored ON record.customer_id = stored.customer_id
WHERE change_kind IS NOT NULL
