WITH offered AS {{parse_order_lines}}, run AS (SELECT TIMESTAMP '2025-07-08 06:00:00' AS run_time)
SELECT * FROM {{merge_lines fact_orders offered run}}
