WITH offered AS {{parse_order_lines}}
SELECT * FROM {{daily_sales offered}}
