WITH RECURSIVE documents AS MATERIALIZED (
    SELECT row_number() OVER () AS document_no, *, min(loaded_at) OVER (PARTITION BY table_name) AS first_load
    FROM (
        SELECT 'customers_raw' AS table_name, raw_data, loaded_at FROM customers_raw
        UNION ALL
        SELECT 'orders_raw', raw_data, loaded_at FROM orders_raw
    )
), nodes AS (
    SELECT document_no, '$' AS path, CAST(raw_data AS JSON) AS node FROM documents
    UNION ALL
    SELECT
        document_no,
        nodes.path || CASE WHEN json_type(node) = 'ARRAY' THEN '[]' ELSE '.' || child.key END,
        coalesce(child.value, CAST('null' AS JSON))
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT
    table_name, path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(node))
        ELSE 'number'
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT document_no) AS documents,
    min(loaded_at) AS first_seen, max(loaded_at) AS last_seen, min(loaded_at) > min(first_load) AS is_new
FROM nodes JOIN documents USING (document_no)
GROUP BY ALL
