-- Every day from the first to the last order.
SELECT CAST(unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY)) AS DATE) AS sales_date
FROM {{dated_lines}}
