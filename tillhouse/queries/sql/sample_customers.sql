SELECT
    CAST(row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id) AS INTEGER) AS draw_no,
    customer_id, name, email, city, country
FROM {{current_rows dim_customers}}
QUALIFY draw_no <= 20
