WITH days AS (
    SELECT sales_date, count(loaded_at) AS line_count, coalesce({{money total_item_cost}}, 0) AS takings
    FROM {{calendar}} LEFT JOIN {{dated_lines}} USING (sales_date)
    GROUP BY sales_date
), compared AS (
    SELECT *, (
        SELECT CASE WHEN count(*) = 7 THEN quantile_disc(takings, 0.5) END
        FROM days AS earlier WHERE day.sales_date - earlier.sales_date IN (7, 14, 21, 28, 35, 42, 49)
    ) AS expected
    FROM days AS day
)
SELECT
    sales_date, line_count, CAST(takings AS DOUBLE) AS revenue, CAST(expected AS DOUBLE) AS expected_revenue,
    CASE
        WHEN line_count = 0 THEN 'missing'
        WHEN coalesce(expected, 0) <= 0 THEN 'unknown'
        WHEN takings > 2 * expected THEN 'high'
        WHEN 2 * takings < expected THEN 'low'
        ELSE 'normal'
    END AS verdict
FROM compared
