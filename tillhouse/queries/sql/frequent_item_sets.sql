WITH RECURSIVE members AS MATERIALIZED {{basket_items}},
total AS (SELECT count(DISTINCT order_id) AS all_baskets FROM members),
held AS (
    SELECT DISTINCT order_id, CAST([] AS VARCHAR[]) AS item_names FROM members
    UNION ALL
    SELECT order_id, list_append(item_names, item_name)
    FROM held JOIN members USING (order_id)
    WHERE len(item_names) = 0 OR item_name > item_names[-1]
    QUALIFY count(*) OVER (PARTITION BY item_names, item_name) >= (SELECT greatest(5, all_baskets / 2000) FROM total)
)
SELECT
    item_names, CAST(len(item_names) AS INTEGER) AS set_size, count(*) AS baskets,
    count(*) / (SELECT all_baskets FROM total) AS support
FROM held WHERE len(item_names) > 0
GROUP BY item_names
