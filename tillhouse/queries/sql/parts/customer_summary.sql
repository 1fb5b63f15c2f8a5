-- The customer figures of the fact table $1 joined to the dimension rows $2.
SELECT
    customer_id, name,
    CAST({{money total_item_cost}} AS DOUBLE) AS total_spent,
    CAST(sum(qty) AS BIGINT) AS total_items_bought,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM $1 JOIN $2 USING (customer_id) GROUP BY customer_id, name
