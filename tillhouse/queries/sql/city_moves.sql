SELECT
    from_city, city AS to_city, count(*) AS moves, count(DISTINCT customer_id) AS customers,
    min(start_date) AS first_move, max(start_date) AS last_move
FROM (
    SELECT *, lag(city) OVER (PARTITION BY customer_id ORDER BY start_date, is_current, city) AS from_city
    FROM dim_customers WHERE customer_id IS NOT NULL AND city IS NOT NULL
)
WHERE from_city != city
GROUP BY from_city, city
