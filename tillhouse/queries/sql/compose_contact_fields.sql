WITH named AS (
    SELECT DISTINCT customer_id, name, regexp_extract_all(name, '[^ ]+') AS words
    FROM dim_customers WHERE is_current AND customer_id IS NOT NULL
)
SELECT
    customer_id, name,
    CASE WHEN len(words) = 1 THEN words[1] ELSE words[1] || ' ' || words[-1] END AS display_name,
    lower(replace(display_name, ' ', '.')) || customer_id || '@mail.example' AS address
FROM named
