-- Rounded exact mean price and interval count per demand bucket; NULL demand is High.
WITH b AS (
  SELECT CASE WHEN total_demand < 4500 THEN 'Low demand'
              WHEN total_demand < 6000 THEN 'Medium demand'
              ELSE 'High demand' END AS demand_bucket, rrp
  FROM price_store
), g AS (
  SELECT demand_bucket, CAST(sum(rrp) * 100 AS HUGEINT) AS s, count(rrp) AS n,
         CAST(count(*) AS BIGINT) AS interval_count
  FROM b GROUP BY 1
)
SELECT demand_bucket,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price,
       interval_count
FROM g ORDER BY avg_price DESC NULLS FIRST, demand_bucket
