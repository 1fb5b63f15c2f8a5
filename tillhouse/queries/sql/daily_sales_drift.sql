WITH actual AS {{daily_sales fact_orders}}, stored AS (
    SELECT *, count(*) OVER (PARTITION BY sales_date) AS copies FROM old_daily_sales
    QUALIFY row_number() OVER (PARTITION BY sales_date ORDER BY total_orders DESC, total_revenue DESC NULLS LAST) = 1
)
SELECT
    coalesce(stored.sales_date, actual.sales_date) AS sales_date,
    CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN actual.total_orders IS NULL THEN 'unbacked'
        WHEN copies > 1 THEN 'repeated'
        WHEN stored.total_orders != actual.total_orders THEN 'outdated'
        WHEN stored.total_revenue IS DISTINCT FROM actual.total_revenue THEN 'outdated'
    END AS finding,
    coalesce(copies, 0) AS stored_rows,
    stored.total_orders AS stored_orders, stored.total_revenue AS stored_revenue,
    actual.total_orders, actual.total_revenue
FROM stored FULL JOIN actual ON stored.sales_date IS NOT DISTINCT FROM actual.sales_date
WHERE finding IS NOT NULL
