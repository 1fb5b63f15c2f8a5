WITH lines AS (
    SELECT *, min(sales_date) OVER (PARTITION BY customer_id) AS first_day FROM {{dated_lines}}
), days AS (
    SELECT
        sales_date, count(DISTINCT order_id) AS total_orders, coalesce({{money total_item_cost}}, 0) AS takings,
        count(DISTINCT customer_id) FILTER (first_day = sales_date) AS new_buyers,
        count(DISTINCT customer_id) FILTER (first_day < sales_date) AS returning_buyers
    FROM {{calendar}} LEFT JOIN lines USING (sales_date)
    GROUP BY sales_date
)
SELECT
    sales_date, total_orders, CAST(takings AS DOUBLE) AS revenue,
    CAST(sum(takings) OVER (ORDER BY sales_date ROWS 6 PRECEDING) AS DOUBLE) AS revenue_7d,
    CAST(sum(takings) OVER (PARTITION BY year(sales_date) ORDER BY sales_date) AS DOUBLE) AS revenue_ytd,
    new_buyers, returning_buyers
FROM days
