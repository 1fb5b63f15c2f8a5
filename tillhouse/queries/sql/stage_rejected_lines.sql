SELECT
    line_id, file_name, uploaded_at,
    row_number() OVER (PARTITION BY file_name, uploaded_at ORDER BY line_id) AS line_no, line_text
FROM {{classified_lines}}
WHERE to_customers OR to_orders
QUALIFY kind = 'bad'
