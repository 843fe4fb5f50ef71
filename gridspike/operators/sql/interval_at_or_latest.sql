-- Per series, the row at 2025-06-26 20:00, or else its newest scoreable row.
WITH l AS (
  SELECT id, region, settlement_date, total_demand, rrp,
         lag(rrp) OVER (PARTITION BY region ORDER BY settlement_date, id) AS rrp_prev_interval
  FROM price_store
), c AS (
  SELECT *, 'at' AS picked, 0 AS pref FROM l WHERE settlement_date = TIMESTAMP '2025-06-26 20:00:00'
  UNION ALL
  SELECT *, 'latest' AS picked, 1 AS pref FROM l WHERE rrp_prev_interval IS NOT NULL
)
SELECT region, settlement_date, total_demand, rrp, rrp_prev_interval, picked
FROM c QUALIFY row_number() OVER (PARTITION BY region ORDER BY pref, settlement_date DESC, id DESC) = 1
