WITH lines AS {{dated_lines}}, loads AS (SELECT DISTINCT sales_date, loaded_at AS published_at FROM lines)
SELECT
    sales_date, published_at AS loaded_at,
    CAST(count(DISTINCT lines.loaded_at) AS INTEGER) AS revision,
    CAST(CAST(published_at AS DATE) - sales_date AS INTEGER) AS days_after,
    count(*) FILTER (lines.loaded_at = published_at) AS added_lines,
    CAST(
        coalesce(sum(CAST(total_item_cost AS DECIMAL(38, 2))) FILTER (lines.loaded_at = published_at), 0) AS DOUBLE
    ) AS added_revenue,
    count(DISTINCT order_id) AS total_orders,
    CAST(coalesce({{money total_item_cost}}, 0) AS DOUBLE) AS total_revenue
FROM loads JOIN lines USING (sales_date)
WHERE lines.loaded_at <= published_at
GROUP BY sales_date, published_at
