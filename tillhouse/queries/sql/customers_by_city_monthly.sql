WITH snapshots AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_date)) + INTERVAL 1 MONTH,
        date_trunc('month', max(start_date)) + INTERVAL 1 MONTH,
        INTERVAL 1 MONTH
    )) AS moment
    FROM dim_customers
), homes AS (
    SELECT CAST(moment AS DATE) AS snapshot_date, country, city
    FROM snapshots JOIN dim_customers ON start_date <= moment AND moment < coalesce(end_date, TIMESTAMP 'infinity')
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY moment, customer_id ORDER BY start_date DESC, city DESC NULLS LAST, country DESC NULLS LAST
    ) = 1
)
SELECT snapshot_date, country, city, count(*) AS customers FROM homes GROUP BY ALL
