WITH months AS (
    SELECT
        CAST(date_trunc('month', order_date) AS DATE) AS sales_month, item_name,
        count(DISTINCT order_id) AS total_orders, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units,
        CAST(coalesce({{money total_item_cost}}, 0) AS DOUBLE) AS revenue
    FROM {{dated_lines}} WHERE item_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*, rank() OVER (PARTITION BY this.sales_month ORDER BY this.revenue DESC) AS revenue_rank,
    previous.revenue AS previous_revenue
FROM months AS this
LEFT JOIN months AS previous
    ON previous.item_name = this.item_name AND previous.sales_month + INTERVAL 1 MONTH = this.sales_month
