SELECT order_id, line.customer_id, item_name, order_date, total_item_cost, start_date AS version_start, city, country
FROM (SELECT row_number() OVER () AS line_id, * FROM fact_orders) AS line
LEFT JOIN dim_customers AS version
    ON line.customer_id = version.customer_id
    AND start_date <= order_date
    AND order_date < coalesce(end_date, TIMESTAMP 'infinity')
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY start_date DESC, city DESC NULLS LAST, country DESC NULLS LAST) = 1
