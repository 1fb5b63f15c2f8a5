-- The upload log with each line's kind, and each upload's routing, run and whether that run saw it.
WITH repeating AS (
    SELECT line_id
    FROM (SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text END AS text FROM stage_lines), json_tree(text)
    WHERE key IS NOT NULL
    GROUP BY line_id, parent, key HAVING count(*) > 1
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
        WHEN NOT json_valid(line_text) OR line_id IN (SELECT line_id FROM repeating) THEN 'bad'
        -- DuckDB tolerates trailing commas, NaN and infinities, which JSON doesn't.
        WHEN regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN 'bad'
        ELSE 'good'
    END AS kind,
    file_name LIKE '%customers%.json%' AS to_customers,
    file_name LIKE '%orders%.json%' AS to_orders,
    uploaded_at = max(uploaded_at) OVER (PARTITION BY file_name, run_time) AS seen
FROM (
    SELECT *, CASE
        WHEN uploaded_at <= TIMESTAMP '2025-07-09 06:00:00' THEN TIMESTAMP '2025-07-09 06:00:00'
        ELSE TIMESTAMP '2025-07-10 06:00:00'
    END AS run_time
    FROM stage_lines
)
