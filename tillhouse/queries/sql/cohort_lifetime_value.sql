WITH lines AS (
    SELECT
        customer_id, total_item_cost,
        CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month,
        date_diff('month', cohort_month, order_date) AS month_no,
        date_diff('month', cohort_month, max(order_date) OVER ()) AS last_month_no
    FROM {{dated_lines}} WHERE customer_id IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size, unnest(range(max(last_month_no) + 1)) AS month_no
    FROM lines GROUP BY cohort_month
), months AS (
    SELECT
        cohort_month, month_no, cohort_size, count(DISTINCT customer_id) AS active_customers,
        coalesce({{money total_item_cost}}, 0) AS takings
    FROM grid LEFT JOIN lines USING (cohort_month, month_no)
    GROUP BY ALL
)
SELECT
    cohort_month, CAST(month_no AS INTEGER) AS month_no, cohort_size, active_customers,
    active_customers / cohort_size AS retention, CAST(takings AS DOUBLE) AS revenue,
    CAST(sum(takings) OVER (PARTITION BY cohort_month ORDER BY month_no) AS DOUBLE) / cohort_size AS value_per_customer
FROM months
