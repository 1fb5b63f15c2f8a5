SELECT
    customer_id, row_number() OVER in_order AS place, CAST(spend AS DOUBLE) AS total_spent,
    CAST(sum(spend) OVER in_order AS DOUBLE) AS running_spent,
    running_spent / CAST(sum(spend) OVER () AS DOUBLE) AS running_share
FROM (SELECT customer_id, {{money total_item_cost}} AS spend FROM fact_orders GROUP BY customer_id)
WHERE customer_id IS NOT NULL AND spend > 0
WINDOW in_order AS (ORDER BY spend DESC, customer_id)
