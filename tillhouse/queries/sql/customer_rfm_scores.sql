WITH buyers AS (
    SELECT
        customer_id, CAST(max(max(sales_date)) OVER () - max(sales_date) AS INTEGER) AS recency_days,
        count(DISTINCT order_id) AS total_orders,
        CAST(coalesce({{money total_item_cost}}, 0) AS DOUBLE) AS total_spent
    FROM {{dated_lines}} WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM buyers
