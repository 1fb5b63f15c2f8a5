WITH no_facts AS (FROM fact_orders LIMIT 0), no_backlog AS (FROM orders_raw LIMIT 0),
no_versions AS (FROM dim_customers LIMIT 0),
facts AS {{facts_after_runs no_facts no_backlog}},
documents AS {{loaded_lines to_customers}},
records AS MATERIALIZED {{customer_records documents}},
first_run AS (SELECT TIMESTAMP '2025-07-09 06:00:00' AS run_time),
second_run AS (SELECT TIMESTAMP '2025-07-10 06:00:00' AS run_time),
first_records AS (SELECT * FROM records WHERE loaded_at IN (FROM first_run)),
second_records AS (SELECT * FROM records WHERE loaded_at IN (FROM second_run)),
first_versions AS {{close_and_insert no_versions first_records first_run}},
open_rows AS (SELECT * FROM {{close_and_insert first_versions second_records second_run}} WHERE is_current)
SELECT * FROM {{customer_summary facts open_rows}}
