WITH no_facts AS (FROM fact_orders LIMIT 0), no_versions AS (FROM dim_customers LIMIT 0),
no_backlog AS (FROM orders_raw LIMIT 0),
facts AS {{facts_after_runs no_facts no_backlog}},
versions AS {{dimension_after_runs no_versions no_backlog}}
SELECT 'dim_customers' AS table_name, count(*) AS row_count, count(*) FILTER (is_current) AS current_rows, NULL AS amount
FROM versions
UNION ALL SELECT 'fact_orders', count(*), NULL, CAST({{money total_item_cost}} AS DOUBLE) FROM facts
UNION ALL SELECT 'daily_sales', count(*), NULL, CAST({{money total_revenue}} AS DOUBLE) FROM {{daily_sales facts}}
UNION ALL SELECT 'customer_summary', count(*), NULL, CAST({{money total_spent}} AS DOUBLE)
FROM {{recomputed_customers facts versions}}
UNION ALL SELECT 'customers_raw', count(*), NULL, NULL FROM {{loaded_lines to_customers}}
UNION ALL SELECT 'orders_raw', count(*), NULL, NULL FROM {{loaded_lines to_orders}}
