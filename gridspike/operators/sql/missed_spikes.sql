-- Spikes the stand-in score misses, with the previous price over the full series, in time order.
WITH l AS (
  SELECT region, settlement_date, rrp, total_demand,
         lag(rrp) OVER (PARTITION BY region ORDER BY settlement_date, id) AS rrp_prev_interval
  FROM price_store
)
SELECT region, settlement_date, rrp, rrp_prev_interval, total_demand,
       CAST(least(greatest(floor((total_demand - 3000) / 50), 0), 100) AS INTEGER) / 100.0 AS score
FROM l
WHERE total_demand IS NOT NULL AND rrp > 300
  AND least(greatest(floor((total_demand - 3000) / 50), 0), 100) <= 50
ORDER BY settlement_date, region
