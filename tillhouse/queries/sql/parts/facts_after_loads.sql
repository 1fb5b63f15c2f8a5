-- The fact table $1 after each load of orders_raw in turn.
WITH offered AS {{parse_order_lines}}
SELECT * FROM $1
UNION ALL
SELECT order_id, customer_id, item_name, price, qty, total_item_cost, order_date, loaded_at
FROM offered AS line ANTI JOIN $1 USING (order_id, item_name)
WHERE NOT EXISTS (
    FROM offered AS earlier
    WHERE earlier.order_id = line.order_id AND earlier.item_name = line.item_name AND earlier.loaded_at < line.loaded_at
)
