sum(CAST($1 AS DECIMAL(38, 2)))
