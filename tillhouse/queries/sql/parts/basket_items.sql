SELECT DISTINCT order_id, item_name FROM fact_orders WHERE order_id IS NOT NULL AND item_name IS NOT NULL
