-- The ten Thursdays with the highest rounded mean price, with extreme-spike counts.
WITH g AS (
  SELECT CAST(settlement_date AS DATE) AS day,
         CAST(sum(rrp) * 100 AS HUGEINT) AS s, count(rrp) AS n,
         CAST(count(*) FILTER (WHERE rrp > 1000) AS BIGINT) AS extreme_spikes
  FROM price_store WHERE dayofweek(settlement_date) = 4 GROUP BY 1
)
SELECT day,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price,
       extreme_spikes
FROM g ORDER BY avg_price DESC NULLS FIRST, day LIMIT 10
