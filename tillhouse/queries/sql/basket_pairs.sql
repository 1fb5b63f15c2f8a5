WITH members AS (SELECT *, count(*) OVER (PARTITION BY item_name) AS baskets FROM {{basket_items}})
SELECT
    a.item_name AS item_a, b.item_name AS item_b, count(*) AS baskets_both, a.baskets AS baskets_a,
    b.baskets AS baskets_b, baskets_both / baskets_a AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (baskets_a * baskets_b) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.item_name < b.item_name
GROUP BY item_a, item_b, baskets_a, baskets_b
HAVING count(*) >= 5
