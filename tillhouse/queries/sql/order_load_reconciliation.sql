WITH received AS (
    SELECT
        loaded_at, file_name, count(*) AS documents,
        count(*) FILTER (coalesce(json_array_length(raw_data, '$.items'), 0) = 0) AS empty_documents
    FROM orders_raw GROUP BY ALL
), offered AS (
    SELECT *, EXISTS (
        FROM fact_orders AS stored WHERE stored.order_id = line.order_id AND stored.item_name = line.item_name
    ) AS known
    FROM {{parse_order_lines}} AS line
)
SELECT
    loaded_at, file_name, documents, empty_documents,
    count(known) AS lines_offered, count(*) FILTER (known) AS lines_known, count(*) FILTER (NOT known) AS lines_new,
    CAST(coalesce(sum(CAST(total_item_cost AS DECIMAL(38, 2))) FILTER (known), 0) AS DOUBLE) AS revenue_known,
    CAST(coalesce(sum(CAST(total_item_cost AS DECIMAL(38, 2))) FILTER (NOT known), 0) AS DOUBLE) AS revenue_new
FROM received LEFT JOIN offered USING (loaded_at, file_name)
GROUP BY ALL
