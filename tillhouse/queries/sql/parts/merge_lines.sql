-- The fact table $1 after the order lines $2, as one batch at the run_time in $3.
SELECT * FROM $1
UNION ALL
SELECT order_id, customer_id, item_name, price, qty, total_item_cost, order_date, (SELECT run_time FROM $3)
FROM $2 ANTI JOIN $1 USING (order_id, item_name)
