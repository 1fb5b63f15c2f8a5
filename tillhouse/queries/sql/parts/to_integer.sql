TRY_CAST(TRY_CAST({{number $1}} AS DECIMAL(38, 0)) AS BIGINT)
