WITH records AS {{parse_customers}}, run AS (SELECT TIMESTAMP '2025-07-08 06:00:00' AS run_time)
SELECT * FROM {{apply_customers dim_customers records run}}
