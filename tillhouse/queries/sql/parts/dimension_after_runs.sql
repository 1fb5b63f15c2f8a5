-- The dimension $1 after the two runs, the first of which also consumes the backlog $2.
WITH loaded AS MATERIALIZED {{loaded_lines to_customers}},
run_1 AS (SELECT TIMESTAMP '2025-07-09 06:00:00' AS run_time),
run_2 AS (SELECT TIMESTAMP '2025-07-10 06:00:00' AS run_time),
raw_1 AS (SELECT * FROM $2 UNION ALL SELECT * FROM loaded WHERE loaded_at IN (FROM run_1)),
raw_2 AS (SELECT * FROM loaded WHERE loaded_at IN (FROM run_2)),
records_1 AS {{customer_records raw_1}},
records_2 AS {{customer_records raw_2}},
after_1 AS {{apply_customers $1 records_1 run_1}}
SELECT * FROM {{apply_customers after_1 records_2 run_2}}
