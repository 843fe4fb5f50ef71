-- Confusion counts of the stand-in score at the 0.5 cut.
WITH scored AS (
  SELECT region, settlement_date, rrp, total_demand, id,
         CAST(CASE WHEN rrp > 300 THEN 1 ELSE 0 END AS INTEGER) AS label,
         CAST(least(greatest(floor((total_demand - 3000) / 50), 0), 100) AS INTEGER) AS k
  FROM price_store WHERE total_demand IS NOT NULL
)
SELECT CAST(count(*) FILTER (WHERE label = 0 AND k <= 50) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE label = 0 AND k > 50) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 1 AND k <= 50) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 1 AND k > 50) AS BIGINT) AS tp
FROM scored
