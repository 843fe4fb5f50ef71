-- Stand-in score (demand steps above 3000 MW): prediction above 0.5 and risk band.
WITH scored AS (
  SELECT region, settlement_date, rrp, total_demand, id,
         CAST(CASE WHEN rrp > 300 THEN 1 ELSE 0 END AS INTEGER) AS label,
         CAST(least(greatest(floor((total_demand - 3000) / 50), 0), 100) AS INTEGER) AS k
  FROM price_store WHERE total_demand IS NOT NULL
)
SELECT region, settlement_date, label, k / 100.0 AS score,
       CAST(CASE WHEN k > 50 THEN 1 ELSE 0 END AS INTEGER) AS predicted,
       CASE WHEN k < 30 THEN 'low' WHEN k < 70 THEN 'medium' ELSE 'high' END AS risk_band
FROM scored
