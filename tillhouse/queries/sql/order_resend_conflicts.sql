SELECT
    order_id, item_name, line.customer_id, line.price, line.qty, line.order_date, line.loaded_at,
    count(*) AS stored_lines, CAST({{money stored.total_item_cost}} AS DOUBLE) AS stored_total
FROM (SELECT row_number() OVER () AS line_id, * FROM {{parse_order_lines}}) AS line
JOIN fact_orders AS stored USING (order_id, item_name)
GROUP BY line_id, order_id, item_name, line.customer_id, line.price, line.qty, line.order_date, line.loaded_at
HAVING NOT bool_or(
    line.customer_id IS NOT DISTINCT FROM stored.customer_id
    AND line.price IS NOT DISTINCT FROM stored.price
    AND line.qty IS NOT DISTINCT FROM stored.qty
    AND line.order_date IS NOT DISTINCT FROM stored.order_date
)
