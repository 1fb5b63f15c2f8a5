WITH no_facts AS (FROM fact_orders LIMIT 0), no_versions AS (FROM dim_customers LIMIT 0),
facts AS {{facts_after_loads no_facts}},
rebuilt AS {{dimension_after_loads no_versions}}
SELECT
    *,
    (SELECT count(*) FROM rebuilt WHERE rebuilt.customer_id = mart.customer_id) AS versions,
    (SELECT count(*) FROM facts WHERE facts.customer_id = mart.customer_id) AS line_count
FROM {{recomputed_customers facts rebuilt}} AS mart
