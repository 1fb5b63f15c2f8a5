WITH daily AS (
    SELECT item_name, sales_date, price FROM {{dated_lines}}
    WHERE item_name IS NOT NULL AND price IS NOT NULL
    GROUP BY item_name, sales_date, price
    QUALIFY row_number() OVER (PARTITION BY item_name, sales_date ORDER BY count(*) DESC, price) = 1
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY item_name ORDER BY sales_date)
            - row_number() OVER (PARTITION BY item_name, price ORDER BY sales_date) AS island
    FROM daily
)
SELECT
    item_name, min(sales_date) AS valid_from,
    lead(min(sales_date)) OVER (PARTITION BY item_name ORDER BY min(sales_date)) AS valid_to,
    price, count(*) AS selling_days
FROM islands GROUP BY item_name, price, island
