WITH received AS (
    SELECT
        loaded_at, count(*) AS documents,
        count(*) FILTER (coalesce(json_array_length(raw_data, '$.items'), 0) = 0) AS empty_documents
    FROM orders_raw GROUP BY loaded_at
)
SELECT
    loaded_at, documents, empty_documents, count(line_no) AS line_count,
    count(line_no) FILTER (order_id IS NULL OR item_name IS NULL) AS keyless_lines,
    count(line_no) FILTER (customer_id IS NULL) AS anonymous_lines,
    count(line_no) FILTER (total_item_cost IS NULL) AS unpriced_lines,
    count(line_no) FILTER (total_item_cost < 0) AS negative_lines,
    count(line_no) FILTER (CAST(order_date AS DATE) < CAST(loaded_at AS DATE) - 1) AS late_lines,
    negative_lines = 0 AS passed
FROM received LEFT JOIN {{parse_order_lines}} USING (loaded_at)
GROUP BY loaded_at, documents, empty_documents
