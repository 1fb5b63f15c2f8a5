WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM dim_customers WHERE customer_id IS NOT NULL AND contains(email, '@')
), reachable AS (
    SELECT customer_id, customer_id AS other FROM dim_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reachable.customer_id, theirs.customer_id
    FROM reachable
    JOIN addresses AS ours ON ours.customer_id = reachable.other
    JOIN addresses AS theirs ON theirs.address = ours.address
)
SELECT
    customer_id, cluster_id, count(*) OVER members AS cluster_size,
    CAST(coalesce(sum(spend) OVER members, 0) AS DOUBLE) AS cluster_spent
FROM (SELECT customer_id, min(other) AS cluster_id FROM reachable GROUP BY customer_id)
LEFT JOIN (SELECT customer_id, {{money total_item_cost}} AS spend FROM fact_orders GROUP BY customer_id) USING (customer_id)
WINDOW members AS (PARTITION BY cluster_id)
