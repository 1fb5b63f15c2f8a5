WITH no_facts AS (FROM fact_orders LIMIT 0), no_backlog AS (FROM orders_raw LIMIT 0),
facts AS {{facts_after_runs no_facts no_backlog}}
SELECT * FROM {{daily_sales facts}}
