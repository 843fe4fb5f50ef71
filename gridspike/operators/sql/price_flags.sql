-- Spike, negative and extreme-price flags and demand bucket per stored row.
SELECT region, settlement_date,
       CAST(CASE WHEN rrp > 300 THEN 1 ELSE 0 END AS INTEGER) AS is_spike,
       CAST(CASE WHEN rrp < 0 THEN 1 ELSE 0 END AS INTEGER) AS is_negative,
       CAST(CASE WHEN rrp > 1000 THEN 1 ELSE 0 END AS INTEGER) AS is_extreme,
       CASE WHEN total_demand < 4500 THEN 'Low demand'
            WHEN total_demand < 6000 THEN 'Medium demand' ELSE 'High demand' END AS demand_bucket
FROM price_store
