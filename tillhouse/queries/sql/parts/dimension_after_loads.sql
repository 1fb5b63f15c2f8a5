-- The dimension $1 after each load of customers_raw in turn. A row without a start keeps the recursion going.
WITH RECURSIVE all_records AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY loaded_at) AS load_no FROM {{parse_customers}}
), states AS (
    SELECT * FROM (SELECT 0 AS step, * FROM $1 UNION ALL BY NAME SELECT 0 AS step)
    UNION ALL
    SELECT * FROM (
        WITH this_load AS (SELECT * FROM all_records WHERE load_no = (SELECT max(step) + 1 FROM states)),
        this_run AS (SELECT max(loaded_at) AS run_time, CAST(max(load_no) AS INTEGER) AS step FROM this_load),
        stored AS (SELECT * EXCLUDE (step) FROM states WHERE start_date IS NOT NULL)
        SELECT (SELECT step FROM this_run) AS step, * FROM {{apply_customers stored this_load this_run}}
        UNION ALL BY NAME
        SELECT step FROM this_run
    ) WHERE step IS NOT NULL
)
SELECT * EXCLUDE (step) FROM states WHERE step = (SELECT max(step) FROM states) AND start_date IS NOT NULL
